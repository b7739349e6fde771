"""Row-level steps: drop, cast, range filters, zero fill and encodings.

All of these are narrow projections or filters: no shuffle, and Catalyst collapses
a chain of them into one whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borrowlens import spec
from borrowlens.functions.casts import lenient_cast
from borrowlens.functions.codes import encode, history_months_positional, history_months_units


def drop_columns(df: DataFrame, cols=spec.DROPPED_COLUMNS) -> DataFrame:
    """Remove the given columns; the rest keep their order, types and values."""
    return df.drop(*cols)


def coerce(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns leniently ({column: "float" | "double" | "int"}); junk becomes NULL."""
    return df.withColumns({c: lenient_cast(F.col(c), t) for c, t in types.items()})


def coerce_dirty_numbers(df: DataFrame, cols=spec.DIRTY_NUMBER_COLUMNS) -> DataFrame:
    """Cast the numbers the export holds as dirty text to 32-bit floats."""
    return coerce(df, {c: "float" for c in cols})


def numeric_columns(df: DataFrame) -> list[tuple[str, str]]:
    """(name, type) of every numeric (non-text) column, in table order."""
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def not_missing(c) -> F.Column:
    """True for a value that is neither NULL nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def within(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Keep rows with lo <= value <= hi; NULL and NaN rows go."""
    c = F.col(col)
    return df.filter(not_missing(c) & (c >= F.lit(lo).cast(df.schema[col].dataType)) & (c <= F.lit(hi).cast(df.schema[col].dataType)))


def fill_numeric(df: DataFrame, cols, value=0) -> DataFrame:
    """Replace NULL and NaN by ``value`` in the given numeric columns."""
    out = {}
    for c in cols:
        dtype = df.schema[c].dataType
        col = F.col(c)
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            col = F.nanvl(col, F.lit(value).cast(dtype))
        out[c] = F.coalesce(col, F.lit(value).cast(dtype))
    return df.withColumns(out)


def encode_categories(df: DataFrame, encodings=spec.ENCODINGS, drop_source: bool = True) -> DataFrame:
    """Append ``<column>_numeric`` codes from the fixed dictionaries; drop the text columns."""
    present = [(src, dst, codes, default) for src, dst, codes, default, _ in encodings if src in df.columns]
    df = df.withColumns({dst: encode(F.col(src), codes, default) for src, dst, codes, default in present})
    return df.drop(*[src for src, *_ in present]) if drop_source else df


def encode_with_dictionary(df: DataFrame, dictionary: DataFrame, encodings=spec.ENCODINGS) -> DataFrame:
    """Encode by joining a code table (dictionary, code_text, code) instead of literal maps.

    Each column takes the code of the row whose code_text equals the value exactly,
    else the code of its dictionary's row with NULL code_text. Adaptive execution picks
    the join by the code table's real size.
    """
    # One fallback code per dictionary: a handful of scalars, read once.
    defaults = {
        r["dictionary"]: r["code"]
        for r in dictionary.filter(F.col("code_text").isNull()).groupBy("dictionary").agg(F.min("code").alias("code")).collect()
    }
    for src, dst, _codes, _default, name in encodings:
        entries = dictionary.filter((F.col("dictionary") == name) & F.col("code_text").isNotNull()).select(
            F.col("code_text").alias(f"__{dst}_text"), F.col("code").alias(f"__{dst}_code")
        ).distinct()
        df = df.join(entries, df[src] == entries[f"__{dst}_text"], "left")
        df = df.withColumn(dst, F.coalesce(F.col(f"__{dst}_code"), F.lit(defaults.get(name))).cast("int")).drop(
            f"__{dst}_text", f"__{dst}_code"
        )
    return df


def history_months(df: DataFrame, col: str = "credit_history_age", out: str = "credit_history_age_numeric", grammar: str = "positional", drop_source: bool = True) -> DataFrame:
    """Credit history text to a month count, by token position or by unit words."""
    fn = {"positional": history_months_positional, "units": history_months_units}[grammar]
    df = df.withColumn(out, fn(F.col(col)))
    return df.drop(col) if drop_source else df


def describe_schema(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position, column name, type) of every column, vectors reported as array<double>."""
    out = []
    for i, f in enumerate(df.schema.fields):
        dtype = f.dataType.simpleString()
        out.append((i, f.name, "array<double>" if dtype == "vector" else dtype))
    return out
