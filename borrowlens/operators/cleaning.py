"""Cleaning new borrower records with what the training export taught.

A model's training also settles how records are cleaned: the value that fills each
column's NULLs, and the category that replaces a bad one. Both are saved in the model's
folder, so a record that arrives later is cleaned by itself, whatever arrives with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.operators.columns import coerce_dirty_numbers, encode_categories, history_months
from borrowlens.operators.repair import category_repairs, replace_bad
from borrowlens.operators.requests import fill_missing_zero
from borrowlens.operators.stats import fill_values


@dataclass(frozen=True)
class Cleaning:
    """Per column, the typed value for NULLs and the category for bad ones; a column without either is left alone."""

    fills: dict[str, object]
    donors: dict[str, str | None]


def save_cleaning(spark: SparkSession, cleaning: Cleaning, model_path: str) -> None:
    """Keep the statistics in the saved model's folder, as text by column."""
    text = lambda value: value if value is None or isinstance(value, str) else repr(value)
    columns = sorted({*cleaning.fills, *cleaning.donors})
    rows = [(c, text(cleaning.fills.get(c)), cleaning.donors.get(c)) for c in columns]
    spark.createDataFrame(rows, "name string, fill string, donor string").coalesce(1).write.parquet(f"{model_path}/cleaning")


def load_cleaning(spark: SparkSession, model_path: str) -> Cleaning:
    """The statistics saved with a model; one row for each column of the export at most."""
    rows = spark.read.schema("name string, fill string, donor string").parquet(f"{model_path}/cleaning").collect()
    return Cleaning({r["name"]: r.fill for r in rows if r.fill is not None}, {r["name"]: r.donor for r in rows})


def clean_records(records: DataFrame, cleaning: Cleaning, keep=(spec.ID,)) -> DataFrame:
    """The 20 model features of every record, after the columns ``keep``; no record is dropped.

    NULLs are filled, texts read as numbers, bad categories replaced, then all is encoded as
    in the preparation. What is still missing becomes 0. All steps are narrow.
    """
    typed = coerce_dirty_numbers(fill_values(records, cleaning.fills))
    encoded = history_months(encode_categories(replace_bad(typed, category_repairs(), cleaning.donors)))
    features = encoded.withColumns({c: F.col(c).cast(t) for c, t in spec.SCORING_TYPES.items()})
    return fill_missing_zero(features).select(*keep, *spec.FEATURES)
