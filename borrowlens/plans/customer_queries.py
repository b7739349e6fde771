"""Named reports over the borrower export by customer, with reference SQL for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from borrowlens import spec
from borrowlens.operators import customers
from borrowlens.plans.borrower_sql import lenient_float_sql
from borrowlens.sources.tables import borrower_records


def borrower_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One clean profile per customer from all their monthly records."""
    return customers.profiles(borrower_records(spark, folder))


def credit_class_migration(spark: SparkSession, folder: str) -> DataFrame:
    """How customers move between credit classes from one month to the next."""
    return customers.class_migration(borrower_records(spark, folder))


def loan_type_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, records and share of Poor ratings per loan type."""
    return customers.loan_type_risk(borrower_records(spark, folder))


def _commonest_sql(value: str, name: str) -> str:
    counted = f"SELECT customer_id, {value} AS v, COUNT(*) AS n FROM records GROUP BY ALL HAVING v IS NOT NULL"
    return f"{name}_of AS (SELECT customer_id, v AS {name} FROM ({counted}) QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY n DESC, v) = 1)"


_DETAILS = {
    "name": "name",
    "ssn": "CASE WHEN regexp_full_match(ssn, '[0-9]{3}-[0-9]{2}-[0-9]{4}') THEN ssn END",
    "occupation": "CASE WHEN occupation IN (" + ", ".join(f"'{o}'" for o in spec.VALID_OCCUPATIONS) + ") THEN occupation END",
    **{c: f"CASE WHEN isfinite({lenient_float_sql(c)}) THEN {lenient_float_sql(c)} END" for c in ("age", "annual_income")},
}
BORROWER_PROFILES_SQL = (
    "WITH records AS (SELECT DISTINCT ON (id) * FROM borrower_records), "
    + ", ".join(_commonest_sql(value, name) for name, value in _DETAILS.items())
    + " SELECT customer_id, n_records, n_months, name, ssn, occupation, age, annual_income"
    " FROM (SELECT customer_id, COUNT(*) AS n_records, COUNT(DISTINCT month) AS n_months FROM records GROUP BY customer_id)"
    + "".join(f" LEFT JOIN {name}_of USING (customer_id)" for name in _DETAILS)
)

CREDIT_CLASS_MIGRATION_SQL = """
WITH classes AS (
    SELECT customer_id, list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August',
        'September', 'October', 'November', 'December'], month) AS m, credit_score AS class
    FROM borrower_records WHERE credit_score IN ('Good', 'Standard', 'Poor')
    QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id, month ORDER BY CAST(id AS BIGINT) DESC) = 1
), moves AS (
    SELECT a.class AS from_class, b.class AS to_class, COUNT(*) AS n
    FROM classes a JOIN classes b ON a.customer_id = b.customer_id AND b.m = a.m + 1 GROUP BY ALL
)
SELECT from_class, to_class, n, n / SUM(n) OVER (PARTITION BY from_class) AS share FROM moves
"""

LOAN_TYPE_RISK_SQL = """
WITH listed AS (
    SELECT DISTINCT id, customer_id, credit_score, regexp_replace(trim(piece, E' \\t\\n\\r'), '^and ', '') AS loan_type
    FROM (SELECT id, customer_id, credit_score, unnest(string_split(type_of_loan, ',')) AS piece FROM borrower_records)
)
SELECT loan_type, COUNT(DISTINCT customer_id) AS n_customers, COUNT(*) AS n_records,
    AVG(CASE WHEN credit_score = 'Poor' THEN 1.0 ELSE 0.0 END) AS poor_share
FROM listed WHERE loan_type <> '' GROUP BY loan_type
"""
