"""Raw borrower export to the 20 model features and the numeric label.

The preparation runs, in order:

1. drop identifying and unused columns (the record id is kept to break ties);
2. fill each column's NULLs with its mode, before any cast;
3. cast the eight numbers held as text to float, junk becoming NULL;
4. remove interquartile outliers column after column over the 16 numeric columns;
5. repair the occupation placeholder and invalid payment behaviours from the last
   row in (age, id) order;
6. encode the categories with fixed codes and turn the credit history into months,
   dropping rows whose history cannot be read.

Statistics reach the driver only as a few literals per column (modes, fences,
donors); the rows themselves stay distributed, and the final plan is narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.operators.cleaning import Cleaning
from borrowlens.operators.columns import coerce_dirty_numbers, drop_columns, encode_categories, history_months
from borrowlens.operators.outliers import remove_outliers
from borrowlens.operators.repair import category_repairs, donors, order_key, replace_bad
from borrowlens.operators.stats import fill_values, mode_fill_values
from borrowlens.session import stored

PREPARED_COLUMNS = spec.FEATURES + [spec.LABEL]
IDENTITY_COLUMNS = [c for c in spec.DROPPED_COLUMNS if c != spec.ID]


def prepare(
    raw: DataFrame,
    keep_id: bool = False,
    method: str = "approx",
    relative_error: float = spec.QUANTILE_RELATIVE_ERROR,
    grammar: str = "positional",
    valid_donor: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Prepared rows: the 20 features in model order and ``credit_score_numeric``.

    ``method="exact"`` uses exact discrete quartiles for the fences;
    ``grammar="units"`` reads credit history by unit words; ``valid_donor`` only
    copies valid categories into bad rows. With ``keep_id`` the record id comes first;
    ``keep`` names identifying columns to carry along before it.
    """
    return prepare_and_learn(raw, keep_id, method, relative_error, grammar, valid_donor, keep)[0]


def prepare_and_learn(
    raw: DataFrame,
    keep_id: bool = False,
    method: str = "approx",
    relative_error: float = spec.QUANTILE_RELATIVE_ERROR,
    grammar: str = "positional",
    valid_donor: bool = False,
    keep: tuple[str, ...] = (),
) -> tuple[DataFrame, Cleaning]:
    """The rows of ``prepare``, and the statistics that clean later records in the same way."""
    df = drop_columns(raw, [c for c in IDENTITY_COLUMNS if c not in keep])
    fills = mode_fill_values(df, spec.KEPT_COLUMNS)
    df = fill_values(df, fills)
    # Stored, so that texts are read as numbers once and the fences reach the Parquet reader.
    df = stored(coerce_dirty_numbers(df), "typed_records")
    df = remove_outliers(df, spec.NUMERIC_COLUMNS, method=method, relative_error=relative_error)
    repairs = category_repairs(valid_donor=valid_donor)
    found = donors(df, repairs, order_key("age", spec.ID))
    rows = encoded(replace_bad(df, repairs, found), keep_id, grammar, keep).filter(F.col("credit_history_age_numeric").isNotNull())
    return rows, Cleaning(fills, found)


def encoded(df: DataFrame, keep_id: bool = False, grammar: str = "positional", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed records as features and label: categories as codes, credit history in months."""
    cols = [*keep, *([spec.ID] if keep_id else []), *PREPARED_COLUMNS]
    return history_months(encode_categories(df), grammar=grammar).select(*cols)


def write_prepared(df: DataFrame, path: str, format: str = "parquet") -> str:
    """Write the prepared table, replacing what is there."""
    df.write.mode("overwrite").format(format).save(path)
    return path


def prepare_job(
    spark: SparkSession,
    raw: DataFrame,
    output: str,
    keep_id: bool = False,
    show: int = 20,
    **options,
) -> DataFrame:
    """Prepare, write the table (overwrite), print a preview and return the written rows.

    Reading the written table back cuts the lineage, so later steps (training,
    publishing) start from the stored rows instead of repeating the preparation.
    """
    prepared = prepare(raw, keep_id=keep_id, **options)
    write_prepared(prepared, output)
    written = spark.read.schema(prepared.schema).parquet(output)
    if show:
        written.show(show)
    return written
