"""Scoring requests: text features to model types, zero fill, and scoring.

The same steps serve the request file (batch backfill) and the message stream:
each of the 20 features is cast leniently to its scoring type (12 floats, 8 ints
that truncate a fraction), and every NULL or NaN feature becomes 0 so the assembler
never fails. The record id passes through unchanged, NULL included.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.functions.casts import is_fraction_text, lenient_cast, strip_space
from borrowlens.operators.columns import fill_numeric
from borrowlens.operators.model import score


def decode_features(df: DataFrame, types=spec.SCORING_TYPES) -> DataFrame:
    """Cast the text features to their scoring types; unreadable text becomes NULL."""
    return df.withColumns({c: lenient_cast(F.col(c), t) for c, t in types.items()})


def fill_missing_zero(df: DataFrame, features=spec.FEATURES) -> DataFrame:
    """Every NULL or NaN feature becomes 0 (0.0 for floats)."""
    return fill_numeric(df, features, 0)


def model_ready(df: DataFrame, keep=(spec.ID,)) -> DataFrame:
    """Text requests to the typed, zero-filled rows the model takes, in model order."""
    typed = fill_missing_zero(decode_features(df))
    return typed.select(*keep, *spec.FEATURES)


def score_rows(df: DataFrame, model: PipelineModel, keep=(spec.ID,)) -> DataFrame:
    """Typed rows to prediction-table rows: id, 20 features and the model columns."""
    return score(df, model).select(*keep, *spec.FEATURES, *spec.MODEL_COLUMNS)


def cast_failures(df: DataFrame, types=spec.SCORING_TYPES) -> DataFrame:
    """Per feature: rows, empty texts, texts that fail the cast, NaNs and truncated ints.

    (feature, n_rows, n_empty, n_failed, n_nan, n_truncated), from one aggregate.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, (c, t) in enumerate(types.items()):
        text = strip_space(F.col(c))
        value = lenient_cast(F.col(c), t)
        empty = F.col(c).isNull() | (text == "")
        aggs += [
            F.count(F.when(empty, 1)).alias(f"e{i}"),
            F.count(F.when(~empty & value.isNull(), 1)).alias(f"f{i}"),
            F.count(F.when(F.isnan(value) if t != "int" else F.lit(False), 1)).alias(f"x{i}"),
            F.count(F.when(is_fraction_text(F.col(c)) & value.isNotNull(), 1) if t == "int" else F.lit(None)).alias(f"t{i}"),
        ]
    row = df.agg(*aggs)
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.col("n_rows").alias("n_rows"),
                        F.col(f"e{i}").alias("n_empty"),
                        F.col(f"f{i}").alias("n_failed"),
                        F.col(f"x{i}").alias("n_nan"),
                        F.col(f"t{i}").alias("n_truncated"),
                    )
                    for i, c in enumerate(types)
                ]
            )
        )
    )
