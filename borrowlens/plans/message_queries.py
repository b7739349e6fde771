"""Named jobs over the request file, the message topic and the prediction table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.operators.model import assemble
from borrowlens.operators.predictions import class_mix, validate_table
from borrowlens.operators.quality import junk_values, label_mix, quality_profile, validate
from borrowlens.operators.requests import cast_failures, decode_features, fill_missing_zero
from borrowlens.operators.topic import parse_report, partition_offsets, rows_per_run
from borrowlens.functions.codes import encode
from borrowlens.session import fresh_dir
from borrowlens.sources.messages import publish_messages
from borrowlens.sources import predictions
from borrowlens.sources.predictions import append_predictions, preview, read_predictions
from borrowlens.sources.tables import (
    PREDICTION_HISTORY,
    borrower_records,
    prediction_history,
    score_requests,
    scoring_messages,
    scoring_runs,
    table_path,
)
from borrowlens.streaming.scoring import decode_messages as decode_topic
from borrowlens.streaming.scoring import message_text as topic_text

REQUEST_COLUMNS = [spec.ID] + spec.FEATURES


def decode_wire_features(spark: SparkSession, folder: str) -> DataFrame:
    """Request texts cast to the model's types; unreadable text is NULL."""
    return decode_features(score_requests(spark, folder)).select(*REQUEST_COLUMNS)


def fill_missing_zero_query(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded requests with every NULL or NaN feature set to 0."""
    return fill_missing_zero(decode_features(score_requests(spark, folder))).select(*REQUEST_COLUMNS)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """(id, features): the 20 zero-filled request features as one ordered vector."""
    rows = fill_missing_zero_query(spark, folder)
    return assemble(rows).select(spec.ID, "features")


def request_cast_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: requests that are empty, fail the cast, are NaN or lose a fraction."""
    return cast_failures(score_requests(spark, folder))


def publish_score_requests(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish every request as a keyless JSON message to a message folder.

    Returns the published messages as read back from the folder.
    """
    target = target or fresh_dir(spark, "published_requests")
    published = publish_messages(score_requests(spark, folder), target)
    return spark.read.schema(published.schema).parquet(target)


def message_text(spark: SparkSession, folder: str) -> DataFrame:
    """Key and value bytes of each message as UTF-8 text."""
    return topic_text(scoring_messages(spark, folder))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """(partition_id, msg_offset, id and the 20 feature texts) per message."""
    return decode_topic(scoring_messages(spark, folder))


def message_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable, incomplete, repeated and late messages on the topic, in one row."""
    return parse_report(scoring_messages(spark, folder))


def topic_partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """First and last offset, message count and missing offsets of each topic partition."""
    return partition_offsets(scoring_messages(spark, folder))


def prediction_table_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Rows each scheduled scoring run appended, per day of message time."""
    return rows_per_run(scoring_runs(spark, folder), scoring_messages(spark, folder))


def raw_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs, distinct and unusable values of every raw column."""
    return quality_profile(borrower_records(spark, folder))


def junk_value_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct unusable value of the text numbers, occupation and payment behaviour, with its count."""
    return junk_values(borrower_records(spark, folder))


def validate_raw_records(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Rows that break a rule, with the sorted reasons, written to a quarantine table.

    Rows without a reason pass on unchanged to a clean table beside it.
    """
    passed, failed = validate(borrower_records(spark, folder))
    run = run or fresh_dir(spark, "raw_validation")
    failed.write.mode("overwrite").parquet(f"{run}/quarantine")
    passed.write.mode("overwrite").parquet(f"{run}/clean")
    return spark.read.schema(failed.schema).parquet(f"{run}/quarantine")


def label_mix_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Credit class counts and shares within each occupation code (raw, unrepaired)."""
    coded = borrower_records(spark, folder).select(
        encode(F.col("occupation"), spec.OCCUPATION_CODES, spec.OCCUPATION_DEFAULT).alias("occupation_numeric"),
        encode(F.col("credit_score"), spec.CREDIT_SCORE_CODES, spec.CREDIT_SCORE_DEFAULT).alias(spec.LABEL),
    )
    return label_mix(coded, "occupation_numeric", spec.LABEL)


def prediction_class_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Stored predictions per class: count, share and mean confidence."""
    return class_mix(prediction_history(spark, folder))


def validate_prediction_table(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of stored rows that break each law of the scoring job."""
    return validate_table(prediction_history(spark, folder))


def inspect_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 20 rows of the latest snapshot of the prediction table."""
    return preview(read_predictions(spark, table_path(folder, PREDICTION_HISTORY)), 20)


def dedupe_predictions(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Replace the prediction table with its distinct rows.

    Without a ``table``, a new one is made from the history in ``folder``, which may be
    read-only.
    """
    if table is None:
        table = fresh_dir(spark, "prediction_table")
        append_predictions(prediction_history(spark, folder), table)
    predictions.dedupe_predictions(spark, table)
    return read_predictions(spark, table)
