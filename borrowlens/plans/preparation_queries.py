"""Named preparation jobs: the prepared table, with ids, from CSV intake, and its CSV hand-off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.operators.quantiles import clean_double
from borrowlens.plans.prepare import PREPARED_COLUMNS, prepare, prepare_job
from borrowlens.session import fresh_dir, stored
from borrowlens.sources.csv_files import parse_intake, read_csv, read_csv_lines, write_csv
from borrowlens.sources.tables import borrower_csv_lines, borrower_records, prediction_history


def prepare_borrower_records(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The prepared table (20 features and the label), written and previewed."""
    output = output or fresh_dir(spark, "prepared")
    return prepare_job(spark, borrower_records(spark, folder), output)


def prepare_with_ids(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Prepared rows that keep the record id first: the producer's request file."""
    output = output or fresh_dir(spark, "prepared_with_ids")
    return prepare_job(spark, borrower_records(spark, folder), output, keep_id=True, show=0)


def prepare_with_exact_fences(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The preparation with exact discrete quartiles for every fence, ids kept.

    Deterministic: the unique answer that the sketch-based preparation approximates,
    and the one to compare other engines with.
    """
    output = output or fresh_dir(spark, "prepared_exact")
    return prepare_job(spark, borrower_records(spark, folder), output, keep_id=True, show=0, method="exact")


def intake_records(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Parse the CSV intake lines; malformed lines go to a quarantine table."""
    records, malformed = parse_intake(borrower_csv_lines(spark, folder))
    quarantine = quarantine or fresh_dir(spark, "intake_quarantine")
    malformed.write.mode("overwrite").parquet(quarantine)
    return records


def read_csv_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Typed borrower records from raw CSV lines, malformed lines set aside."""
    return intake_records(spark, folder).select(*spec.RAW_COLUMNS)


def prepare_csv_intake(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The full preparation over records parsed from CSV intake files.

    The parsed records are stored first: the preparation scans its input once per
    fence, and reading stored typed rows is cheaper than parsing every line again.
    """
    output = output or fresh_dir(spark, "prepared_intake")
    parsed = fresh_dir(spark, "intake_records")
    intake_records(spark, folder).select(*spec.RAW_COLUMNS).write.mode("overwrite").parquet(parsed)
    return prepare_job(spark, spark.read.schema(spec.RAW_SCHEMA).parquet(parsed), output, show=0)


def prepare_csv_files(spark: SparkSession, files: str, output: str, **options) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Prepare the borrower records of a folder of CSV files and hand them over as CSV in ``output``.

    Returns the prepared rows read back from there, the parsed records and the malformed lines.
    """
    records, malformed = parse_intake(*read_csv_lines(spark, files))
    records = stored(records, "csv_records")
    write_csv(prepare(records.select(*spec.RAW_COLUMNS), **options), output)
    return read_csv(spark, output), records, stored(malformed, "csv_quarantine")


def csv_roundtrip(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the prepared rows as CSV with a header, then read them back with inferred types."""
    target = target or fresh_dir(spark, "prepared_csv")
    write_csv(prepare(borrower_records(spark, folder)), target)
    return read_csv(spark, target).select(*PREPARED_COLUMNS)


def feature_drift_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of each feature for the training rows and the scored rows.

    One sketch aggregate per source; the scored side reads the stored prediction
    table as it is, repeats and zero rows included.
    """
    training = prepare(borrower_records(spark, folder))
    scored = prediction_history(spark, folder)
    out = None
    for name, df in (("training", training), ("scored", scored)):
        aggs = []
        for i, c in enumerate(spec.FEATURES):
            v = clean_double(c)
            aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, [0.25, 0.5, 0.75], 100).alias(f"q{i}")]
        rows = df.agg(*aggs).select(
            F.inline(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("feature"),
                            F.lit(name).alias("source"),
                            F.col(f"n{i}").alias("n"),
                            F.col(f"q{i}")[0].cast("double").alias("q1"),
                            F.col(f"q{i}")[1].cast("double").alias("q2"),
                            F.col(f"q{i}")[2].cast("double").alias("q3"),
                        )
                        for i, c in enumerate(spec.FEATURES)
                    ]
                )
            )
        )
        out = rows if out is None else out.unionByName(rows)
    return out
