"""Data-quality reports on the raw export: profile, junk values, row validation.

"Unusable" follows the preparation's own rules: a text number is unusable when the
lenient float cast gives NULL, an occupation when it is not one of the 15 titles, a
payment behaviour when it is not one of the six valid values, a credit history when
the positional reading gives NULL, a label when it is not Good, Standard or Poor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.functions.casts import lenient_float
from borrowlens.functions.codes import history_months_positional


def unusable(column: str) -> F.Column | None:
    """True for a non-NULL value the preparation cannot use; None for unchecked columns."""
    c = F.col(column)
    if column in spec.DIRTY_NUMBER_COLUMNS:
        return c.isNotNull() & lenient_float(c).isNull()
    if column == "occupation":
        return c.isNotNull() & ~c.isin(spec.VALID_OCCUPATIONS)
    if column == "payment_behaviour":
        return c.isNotNull() & ~c.isin(spec.VALID_PAYMENT_BEHAVIOURS)
    if column == "credit_history_age":
        return c.isNotNull() & history_months_positional(c).isNull()
    return None


def quality_profile(df: DataFrame, cols=None) -> DataFrame:
    """(column_name, n_rows, n_null, n_distinct, n_unparseable) per column.

    Null and unusable counts come from one aggregate. Distinct counts are exact:
    (column, value) pairs are de-duplicated with a partially aggregated shuffle and
    then counted per column, so no column's values are gathered into one task.
    """
    cols = list(cols or df.columns)
    simple = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"z{i}") for i, c in enumerate(cols)],
        *[
            (F.count(F.when(unusable(c), 1)) if unusable(c) is not None else F.lit(None).cast("long")).alias(f"u{i}")
            for i, c in enumerate(cols)
        ],
    ).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("n_rows"),
                        F.col(f"z{i}").alias("n_null"),
                        F.col(f"u{i}").alias("n_unparseable"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    )
    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]))
    ).filter(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    out = simple.join(distinct, "column_name", "left").withColumn("n_distinct", F.coalesce("n_distinct", F.lit(0).cast("long")))
    return out.select("column_name", "n_rows", "n_null", "n_distinct", "n_unparseable")


JUNK_COLUMNS = spec.DIRTY_NUMBER_COLUMNS + ["occupation", "payment_behaviour"]


def junk_values(df: DataFrame, cols=JUNK_COLUMNS) -> DataFrame:
    """(column_name, value, n): every distinct unusable value and how often it occurs."""
    pairs = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.when(unusable(c), F.col(c)).alias("value")) for c in cols]))
    ).filter(F.col("value").isNotNull())
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def validation_reasons(df: DataFrame) -> F.Column:
    """Sorted array of the rule codes a raw row breaks (empty when it breaks none)."""
    codes = [F.when(unusable(c), F.lit(f"{c}:unparseable")) for c in spec.DIRTY_NUMBER_COLUMNS]
    occ = F.col("occupation")
    codes += [
        F.when(occ == spec.OCCUPATION_SENTINEL, F.lit("occupation:sentinel")),
        F.when(occ.isNotNull() & (occ != spec.OCCUPATION_SENTINEL) & ~occ.isin(spec.VALID_OCCUPATIONS), F.lit("occupation:unknown")),
        F.when(unusable("payment_behaviour"), F.lit("payment_behaviour:invalid")),
        F.when(unusable("credit_history_age"), F.lit("credit_history_age:unparseable")),
        F.when(F.col("credit_score").isNull() | ~F.col("credit_score").isin(list(spec.CREDIT_SCORE_CODES)), F.lit("credit_score:unknown")),
    ]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*codes))))


def validate(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passed, failed): rows without reasons unchanged, and (id, reasons) for the rest."""
    checked = df.withColumn("reasons", validation_reasons(df))
    failed = checked.filter(F.size("reasons") > 0).select(spec.ID, "reasons")
    passed = checked.filter(F.size("reasons") == 0).drop("reasons")
    return passed, failed


def label_mix(df: DataFrame, group: str, label: str) -> DataFrame:
    """(group, label, n, share): label counts within each group and their share of it.

    The group totals come from a second small aggregate joined back on the group
    key; both sides are tiny after aggregation.
    """
    counts = df.groupBy(group, label).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(group).agg(F.sum("n").alias("group_n"))
    return counts.join(totals, group).select(group, label, "n", (F.col("n") / F.col("group_n")).alias("share"))
