"""Value frequencies, modes and top values over many columns in one pass.

All columns are counted together: every row is expanded into one (column, value)
pair per column and counted with a hash aggregate, whose map-side partial
aggregation collapses a hot value before the shuffle. Modes and top values are then
picked from the counts without ever gathering one column's values into one task.

Ties are fixed so that results repeat: the higher count wins, then a non-NULL value
beats NULL, then the smaller value (numbers numerically, text by code point).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Hash buckets per column for the first stage of a top-k pick: a column with billions
# of distinct values still leaves every first-stage window group small.
TOP_K_BUCKETS = 1024


def _is_numeric(dtype) -> bool:
    return isinstance(dtype, T.NumericType)


def value_counts(df: DataFrame, cols) -> DataFrame:
    """(column_name, value, num, n): how often each value occurs in each column.

    ``value`` is the stored text (numbers as decimal text), ``num`` the value as a
    double for numeric columns (NULL for text), used to order numbers numerically.
    NULL is one group per column.
    """
    pairs = []
    for c in cols:
        dtype = df.schema[c].dataType
        num = F.col(c).cast("double") if _is_numeric(dtype) else F.lit(None).cast("double")
        pairs.append(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), num.alias("num")))
    exploded = df.select(F.inline(F.array(*pairs)))
    return exploded.groupBy("column_name", "value", "num").agg(F.count(F.lit(1)).alias("n"))


def _rank_key():
    """Sort key of a counted value: higher n, then non-NULL, then the smaller value."""
    return F.struct(
        (-F.col("n")).alias("neg_n"),
        F.col("value").isNull().alias("is_null"),
        F.col("num").alias("num"),
        F.col("value").alias("value"),
    )


def column_modes(df: DataFrame, cols, ignore_nulls: bool = False) -> DataFrame:
    """(column_name, mode, num, n): each column's most frequent value.

    With ``ignore_nulls`` NULL never competes and a column with no value gets mode
    NULL and n 0; otherwise NULL can win, and then the mode is NULL.
    """
    counts = value_counts(df, cols)
    entry = F.struct(_rank_key().alias("key"), F.col("value"), F.col("num"), F.col("n"))
    if ignore_nulls:
        entry = F.when(F.col("value").isNotNull(), entry)
    best = counts.groupBy("column_name").agg(F.min(entry).alias("best"))
    return best.select(
        "column_name",
        F.col("best.value").alias("mode"),
        F.col("best.num").alias("num"),
        F.coalesce(F.col("best.n"), F.lit(0).cast("long")).alias("n"),
    )


def top_values(df: DataFrame, cols, k: int = 3) -> DataFrame:
    """(column_name, value_rank, value, n): the k most frequent values per column.

    Two stages keep every task small: the best k within each hash bucket of a
    column's values, then the best k of those per column.
    """
    counts = value_counts(df, cols).withColumn("rank_key", _rank_key())
    bucket = F.pmod(F.xxhash64("value", "num"), F.lit(TOP_K_BUCKETS))
    local = Window.partitionBy("column_name", "bucket").orderBy("rank_key")
    stage1 = (
        counts.withColumn("bucket", bucket)
        .withColumn("r", F.row_number().over(local))
        .filter(F.col("r") <= k)
        .drop("r", "bucket")
    )
    overall = Window.partitionBy("column_name").orderBy("rank_key")
    return (
        stage1.withColumn("value_rank", F.row_number().over(overall).cast("int"))
        .filter(F.col("value_rank") <= k)
        .select("column_name", "value_rank", "value", "n")
    )


def mode_fill_values(df: DataFrame, cols, ignore_nulls: bool = False) -> dict:
    """{column: typed mode} for the columns whose mode is not NULL (one small collect)."""
    fills = {}
    for r in column_modes(df, cols, ignore_nulls).collect():
        c = r["column_name"]
        if r["mode"] is None:
            continue
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.StringType):
            fills[c] = r["mode"]
        elif isinstance(dtype, (T.FloatType, T.DoubleType)):
            fills[c] = float(r["num"])
        else:
            fills[c] = int(r["num"])
    return fills


def impute_mode(df: DataFrame, cols, ignore_nulls: bool = False) -> DataFrame:
    """Fill NULLs of each column with its mode, computed once on the unfilled table.

    A column whose mode is NULL is left alone; non-NULL values never change.
    """
    return fill_values(df, mode_fill_values(df, cols, ignore_nulls))


def fill_values(df: DataFrame, fills: dict) -> DataFrame:
    """Fill NULLs with the given value of each column; columns that ``df`` lacks are left out."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in fills.items() if c in df.columns})
