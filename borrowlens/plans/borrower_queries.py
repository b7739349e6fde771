"""Named jobs over the raw borrower export: casts, codes, statistics, fences, repairs.

Each function takes a session and the folder holding the tables and returns a
DataFrame; the work runs on Spark when the result is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.functions.casts import lenient_float
from borrowlens.functions.codes import encode, history_months_positional, history_months_units
from borrowlens.operators.columns import (
    coerce_dirty_numbers,
    drop_columns,
    encode_with_dictionary,
    numeric_columns,
    within,
)
from borrowlens.operators.outliers import fence_filter, remove_outliers
from borrowlens.operators.quantiles import approx_quartiles, exact_quantile_values, exact_quartiles, fences, with_fences
from borrowlens.operators.repair import invalid_repair, order_key, repair, sentinel_repair
from borrowlens.operators.stats import column_modes, impute_mode, top_values, value_counts
from borrowlens.sources.tables import BORROWER_RECORDS, borrower_records, code_dictionary, table_path

# Text or int columns kept by the preparation (the double columns are left out).
TEXT_OR_INT_COLUMNS = [
    "age",
    "occupation",
    "annual_income",
    "num_bank_accounts",
    "num_credit_card",
    "interest_rate",
    "num_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "changed_credit_limit",
    "outstanding_debt",
    "credit_history_age",
    "payment_of_min_amount",
    "amount_invested_monthly",
    "payment_behaviour",
    "monthly_balance",
    "credit_score",
]
INCOME_RANGE = (10000, 150000)
OUTLIER_OUTPUT = [spec.ID] + spec.NUMERIC_COLUMNS


def _cast_records(spark: SparkSession, folder: str) -> DataFrame:
    return coerce_dirty_numbers(borrower_records(spark, folder))


def drop_identity_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The export without identifying and unused columns."""
    return drop_columns(borrower_records(spark, folder))


def coerce_dirty_numbers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Record id and the eight text numbers as 32-bit floats."""
    return _cast_records(spark, folder).select(spec.ID, *spec.DIRTY_NUMBER_COLUMNS)


def numeric_columns_query(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that count as numeric for outlier removal, in table order."""
    df = coerce_dirty_numbers(drop_columns(spark.read.parquet(table_path(folder, BORROWER_RECORDS))))
    rows = [(i, name, dtype) for i, (name, dtype) in enumerate(numeric_columns(df))]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def within_range(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose annual income lies in [10000, 150000], compared as float."""
    df = _cast_records(spark, folder).select(spec.ID, "annual_income")
    return within(df, "annual_income", *INCOME_RANGE)


def _encoded(spark: SparkSession, folder: str, source: str, target: str) -> DataFrame:
    for src, dst, codes, default, _name in spec.ENCODINGS:
        if src == source:
            return borrower_records(spark, folder).select(spec.ID, encode(F.col(src), codes, default).alias(dst))
    raise KeyError(source)


def encode_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Occupation codes 1 to 15 from the fixed titles, -1 for anything else."""
    return _encoded(spark, folder, "occupation", "occupation_numeric")


def encode_min_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum-payment codes: Yes 1, No 2, NM 3, anything else 0."""
    return _encoded(spark, folder, "payment_of_min_amount", "payment_of_min_amount_numeric")


def encode_payment_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Payment-behaviour codes 1 to 6, anything else (junk and NULL) 0."""
    return _encoded(spark, folder, "payment_behaviour", "payment_behaviour_numeric")


def encode_credit_score(spark: SparkSession, folder: str) -> DataFrame:
    """Class numbers of the label: Good 1, Standard 2, Poor 3, anything else 0."""
    return _encoded(spark, folder, "credit_score", "credit_score_numeric")


def encode_with_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """The four codes from the code dictionary table instead of literal maps."""
    raw = borrower_records(spark, folder).select(spec.ID, *[src for src, *_ in spec.ENCODINGS])
    out = encode_with_dictionary(raw, code_dictionary(spark, folder))
    return out.select(spec.ID, *[dst for _src, dst, *_ in spec.ENCODINGS])


def credit_history_months(spark: SparkSession, folder: str) -> DataFrame:
    """Credit history in months by token position, as the preparation reads it."""
    return borrower_records(spark, folder).select(
        spec.ID, history_months_positional(F.col("credit_history_age")).alias("credit_history_age_numeric")
    )


def credit_history_months_units(spark: SparkSession, folder: str) -> DataFrame:
    """Credit history in months, reading each number with its unit word."""
    return borrower_records(spark, folder).select(spec.ID, history_months_units(F.col("credit_history_age")).alias("months"))


def value_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every value of the 17 text or int columns, NULL included."""
    return value_counts(borrower_records(spark, folder), TEXT_OR_INT_COLUMNS).select("column_name", "value", "n")


def column_modes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent raw value of each kept column; NULL competes."""
    return column_modes(borrower_records(spark, folder), spec.KEPT_COLUMNS).select("column_name", "mode", "n")


def column_modes_ignore_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent non-NULL raw value of each kept column."""
    return column_modes(borrower_records(spark, folder), spec.KEPT_COLUMNS, ignore_nulls=True).select("column_name", "mode", "n")


def top_values_query(spark: SparkSession, folder: str) -> DataFrame:
    """The three most frequent values of each text or int column."""
    return top_values(borrower_records(spark, folder), TEXT_OR_INT_COLUMNS, k=3)


def impute_mode_query(spark: SparkSession, folder: str) -> DataFrame:
    """Record id and the kept columns with NULLs filled by their mode."""
    df = borrower_records(spark, folder).select(spec.ID, *spec.KEPT_COLUMNS)
    return impute_mode(df, spec.KEPT_COLUMNS)


def approx_quartiles_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch quartiles (rank error 0.01) of the 16 numeric columns after the casts."""
    return approx_quartiles(_cast_records(spark, folder), spec.NUMERIC_COLUMNS)


def exact_quartiles_query(spark: SparkSession, folder: str) -> DataFrame:
    """Exact discrete quartiles of the 16 numeric columns after the casts."""
    return exact_quartiles(_cast_records(spark, folder), spec.NUMERIC_COLUMNS)


def iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and the Tukey fences derived from them."""
    q = approx_quartiles(_cast_records(spark, folder), spec.NUMERIC_COLUMNS)
    return with_fences(q).select("column_name", "q1", "q3", "lo", "hi")


def remove_outliers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sequential fences with approximate quartiles."""
    df = _cast_records(spark, folder).select(*OUTLIER_OUTPUT)
    return remove_outliers(df, spec.NUMERIC_COLUMNS, method="approx")


def remove_outliers_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Sequential fences with exact discrete quartiles."""
    df = _cast_records(spark, folder).select(*OUTLIER_OUTPUT)
    return remove_outliers(df, spec.NUMERIC_COLUMNS, method="exact")


def remove_outliers_single_pass(spark: SparkSession, folder: str) -> DataFrame:
    """All 16 fences from exact quartiles of the whole input, applied together."""
    df = _cast_records(spark, folder).select(*OUTLIER_OUTPUT)
    return remove_outliers(df, spec.NUMERIC_COLUMNS, method="exact", sequential=False)


def class_counts_after_income_fence(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per credit class after removing annual-income outliers (exact quartiles)."""
    df = borrower_records(spark, folder).select(
        lenient_float(F.col("annual_income")).alias("annual_income"),
        encode(F.col("credit_score"), spec.CREDIT_SCORE_CODES, spec.CREDIT_SCORE_DEFAULT).alias(spec.LABEL),
    )
    n, (q1, q3) = exact_quantile_values(df, ["annual_income"])["annual_income"]
    lo, hi = fences(q1, q3)
    kept = df.filter(fence_filter("annual_income", lo, hi))
    return kept.groupBy(spec.LABEL).agg(F.count(F.lit(1)).alias("n"))


def _repair_input(spark: SparkSession, folder: str) -> DataFrame:
    return borrower_records(spark, folder).select(spec.ID, "age", "occupation", "payment_behaviour")


def repair_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Placeholder occupations take the last non-NULL occupation in (age, id) order."""
    df = _repair_input(spark, folder)
    out = repair(df, [sentinel_repair()], order_key(age_is_text=True))
    return out.select(spec.ID, "occupation")


def repair_payment_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid payment behaviours take the last non-NULL value in (age, id) order."""
    df = _repair_input(spark, folder)
    out = repair(df, [invalid_repair()], order_key(age_is_text=True))
    return out.select(spec.ID, "payment_behaviour")


def repair_last_row(spark: SparkSession, folder: str) -> DataFrame:
    """The second repair pass (last row's value, NULL allowed) after the first."""
    df = _repair_input(spark, folder)
    order = order_key(age_is_text=True)
    first = repair(df, [sentinel_repair(), invalid_repair()], order)
    second = repair(first, [sentinel_repair(ignore_nulls=False), invalid_repair(ignore_nulls=False)], order)
    return second.select(spec.ID, "occupation", "payment_behaviour")


def repair_with_valid_donor(spark: SparkSession, folder: str) -> DataFrame:
    """Bad values take the last *valid* value in (age, id) order."""
    df = _repair_input(spark, folder)
    out = repair(df, [sentinel_repair(valid_donor=True), invalid_repair(valid_donor=True)], order_key(age_is_text=True))
    return out.select(spec.ID, "occupation", "payment_behaviour")
