"""Views of the borrower export by customer: profiles, class migration and loan types.

Re-sent rows count once. Rows are partially aggregated before every shuffle on a customer,
so one with a large share of the export costs no more than its distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.functions.casts import lenient_float, strip_space

MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
SSN_PATTERN = r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\z"


def _finite(c: str) -> Column:
    value = lenient_float(c)
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def profiles(records: DataFrame) -> DataFrame:
    """One row per customer: record and month counts, and the commonest valid value of each detail.

    Details are name, ssn, occupation, age and annual_income; the smallest value wins a tie.
    """
    texts = {
        "month": F.col("month"),
        "name": F.col("name"),
        "ssn": F.when(F.col("ssn").rlike(SSN_PATTERN), F.col("ssn")),
        "occupation": F.when(F.col("occupation").isin(spec.VALID_OCCUPATIONS), F.col("occupation")),
    }
    numbers = {c: _finite(c) for c in ("age", "annual_income")}
    entry = [F.struct(F.lit(c).alias("detail"), v.alias("text"), F.lit(None).cast("float").alias("number")) for c, v in texts.items()]
    entry += [F.struct(F.lit(c).alias("detail"), F.lit(None).cast("string").alias("text"), v.alias("number")) for c, v in numbers.items()]
    details = records.dropDuplicates([spec.ID]).select("customer_id", F.inline(F.array(*entry)))
    details = details.where(F.col("text").isNotNull() | F.col("number").isNotNull())
    counts = details.groupBy("customer_id", "detail", "text", "number").agg(F.count(F.lit(1)).alias("n"))
    is_month = F.col("detail") == "month"

    def commonest(detail: str, part: str) -> Column:
        ranked = F.struct((-F.col("n")).alias("rank"), F.col(part).alias("value"))
        return F.min(F.when(F.col("detail") == detail, ranked))["value"].alias(detail)

    return counts.groupBy("customer_id").agg(
        F.sum(F.when(is_month, F.col("n"))).alias("n_records"),
        F.count(F.when(is_month, 1)).alias("n_months"),
        *[commonest(c, "text") for c in texts if c != "month"],
        *[commonest(c, "number") for c in numbers],
    )


def id_order() -> Column:
    """Orders record ids as hexadecimal numbers of any length: without leading zeros, the longer one is larger."""
    digits = F.regexp_replace(F.lower(F.col(spec.ID)), "^0x0*", "")
    return F.struct(F.length(digits).alias("size"), digits.alias("digits"))


def monthly_records(records: DataFrame) -> DataFrame:
    """Each customer's latest record of each calendar month, with ``month_number`` and ``next_class``.

    ``next_class`` is the customer's class in the month after, as ``class_migration`` reads it;
    it is NULL without one, and always for December.
    """
    kept = records.select("customer_id", "month", spec.ID, *spec.KEPT_COLUMNS)
    numbered = kept.withColumn("month_number", F.array_position(F.array(*map(F.lit, MONTHS)), F.col("month"))).where("month_number > 0")
    rated = F.when(F.col("credit_score").isin(list(spec.CREDIT_SCORE_CODES)), F.struct(id_order().alias("id_order"), "credit_score"))
    months = numbered.groupBy("customer_id", "month_number").agg(
        F.max_by(F.struct("month", spec.ID, *spec.KEPT_COLUMNS), id_order()).alias("latest"), F.max(rated)["credit_score"].alias("class")
    )
    month_after = Window.partitionBy("customer_id").orderBy("month_number").rangeBetween(1, 1)
    return months.select("customer_id", "month_number", "latest.*", F.max("class").over(month_after).alias("next_class"))


def class_migration(records: DataFrame) -> DataFrame:
    """(from_class, to_class, n, share): moves between credit classes from one month to the next.

    A month's class comes from the customer's record with the highest hexadecimal id.
    """
    rated = records.where(F.col("credit_score").isin(list(spec.CREDIT_SCORE_CODES)))
    latest = F.struct(id_order().alias("id_order"), F.col("credit_score").alias("class"))
    by_month = F.array(*[F.max(F.when(F.col("month") == m, latest))["class"] for m in MONTHS])
    pairs = F.arrays_zip(F.slice("classes", 1, 11).alias("from_class"), F.slice("classes", 2, 11).alias("to_class"))
    moves = rated.groupBy("customer_id").agg(by_month.alias("classes")).select(F.inline(pairs).alias("from_class", "to_class"))
    counts = moves.where("from_class IS NOT NULL AND to_class IS NOT NULL").groupBy("from_class", "to_class").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("from_class")))


def loan_type_risk(records: DataFrame) -> DataFrame:
    """(loan_type, n_customers, n_records, poor_share) per loan type that records list."""
    pieces = F.transform(F.split("type_of_loan", ","), lambda p: F.regexp_replace(strip_space(p), "^and ", ""))
    types = F.array_distinct(F.filter(pieces, lambda p: p != ""))
    listed = records.dropDuplicates([spec.ID]).select("customer_id", "credit_score", F.explode(types).alias("loan_type"))
    poor = F.count(F.when(F.col("credit_score") == "Poor", 1))
    per_customer = listed.groupBy("loan_type", "customer_id").agg(F.count(F.lit(1)).alias("n"), poor.alias("poor"))
    return per_customer.groupBy("loan_type").agg(
        F.count(F.lit(1)).alias("n_customers"), F.sum("n").alias("n_records"), (F.sum("poor") / F.sum("n")).alias("poor_share")
    )
