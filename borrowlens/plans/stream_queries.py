"""Named streaming jobs over the message topic, each run to completion and read back.

The topic table of a data folder serves as the landing folder of the file source
(only ``scoring_messages.parquet`` is picked up). Each call works in a new run
folder under the shared checkpoint root, holding its table and sink checkpoints.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from borrowlens import spec
from borrowlens.operators.columns import coerce_dirty_numbers, describe_schema
from borrowlens.plans.model_queries import credit_model, model_path, train_job
from borrowlens.plans.prepare import PREPARED_COLUMNS, encoded, prepare_job
from borrowlens.session import fresh_dir
from borrowlens.sources.messages import publish_messages
from borrowlens.sources.predictions import read_predictions
from borrowlens.sources.tables import (
    BORROWER_CSV_LINES,
    BORROWER_RECORDS,
    CSV_LINES_SCHEMA,
    MESSAGES_SCHEMA,
    PREDICTIONS_SCHEMA,
    SCORING_MESSAGES,
    borrower_records,
    scoring_messages,
    table_path,
)
from borrowlens.streaming.intake import BorrowerStore, begin_store, load_arriving_files, read_store
from borrowlens.streaming.jobs import (
    MessageSource,
    Sinks,
    current_scores_job,
    decode_stream_job,
    hourly_classes_job,
    quarantine_job,
    read_current_scores,
    score_available,
    scoring_job,
)
from borrowlens.streaming.scoring import POSITION, corrupt_messages, decode_typed, run_until_stopped, score_messages, to_console

TOPIC_FILE = f"{SCORING_MESSAGES}.parquet"
# When the first scoring run over new arrivals started.
FIRST_RUN = datetime(2026, 4, 1, tzinfo=timezone.utc)


def topic_source(folder: str) -> MessageSource:
    """The topic table of a data folder as a message landing folder."""
    return MessageSource(path=folder, glob=TOPIC_FILE)


def run_sinks(spark: SparkSession, name: str) -> Sinks:
    """A new table and checkpoint folder for one run of a streaming job."""
    run = fresh_dir(spark, name)
    return Sinks(table=f"{run}/table", checkpoints=f"{run}/checkpoints")


def score_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole topic into a new prediction table (table and console sinks)."""
    sinks = run_sinks(spark, "score_stream")
    scoring_job(spark, topic_source(folder), model_path(spark, folder), sinks, console=True, bounded=True)
    return read_predictions(spark, sinks.table)


def fan_out_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """One scored stream into two independent sinks; returns the table sink's content."""
    sinks = run_sinks(spark, "fan_out")
    scoring_job(spark, topic_source(folder), model_path(spark, folder), sinks, console=True, bounded=True)
    return read_predictions(spark, sinks.table)


def console_scoring_view(spark: SparkSession, folder: str) -> DataFrame:
    """Print scored micro-batches every 10 seconds; returns the rows the view shows."""
    model = credit_model(spark, folder)
    sinks = run_sinks(spark, "console_view")
    scored = score_messages(topic_source(folder).stream(spark), model)
    query = to_console(scored, sinks.checkpoint("console"))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return score_messages(scoring_messages(spark, folder), model)


def score_available_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Two scheduled runs on one checkpoint: the first scores the topic, the second adds nothing."""
    sinks = run_sinks(spark, "daily_scoring")
    path = model_path(spark, folder)
    score_available(spark, topic_source(folder), path, sinks)
    score_available(spark, topic_source(folder), path, sinks)
    return read_predictions(spark, sinks.table)


def score_new_arrivals(spark: SparkSession, folder: str, start: str | datetime = FIRST_RUN) -> DataFrame:
    """Score only what arrives from ``start`` on, in two scheduled runs on one checkpoint.

    Returns the scores with the messages' places on the topic. The second run goes on where
    the first ended, whatever the topic's end is by then.
    """
    sinks = run_sinks(spark, "new_arrivals")
    path = model_path(spark, folder)
    for _ in range(2):
        score_available(spark, topic_source(folder), path, sinks, start, keep=POSITION)
    places = [MESSAGES_SCHEMA[c] for c in POSITION]
    return read_predictions(spark, sinks.table, schema=T.StructType(places + PREDICTIONS_SCHEMA.fields))


def current_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The newest score of every record id on the topic."""
    sinks = run_sinks(spark, "current_scores")
    current_scores_job(spark, topic_source(folder), model_path(spark, folder), sinks)
    return read_current_scores(spark, sinks.table)


def hourly_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of each hour by predicted credit class, late ones included."""
    sinks = run_sinks(spark, "hourly_classes")
    hourly_classes_job(spark, topic_source(folder), model_path(spark, folder), sinks)
    return read_predictions(spark, sinks.table, schema="hour timestamp, n_messages bigint, n_unreadable bigint, n_good bigint, n_standard bigint, n_poor bigint")


def load_borrower_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored borrower export after all raw CSV intake files have arrived as a stream."""
    store = BorrowerStore(fresh_dir(spark, "borrower_store"))
    begin_store(borrower_records(spark, folder), store)
    lines = spark.readStream.schema(CSV_LINES_SCHEMA).option("pathGlobFilter", f"{BORROWER_CSV_LINES}.parquet").parquet(folder)
    run_until_stopped([load_arriving_files(lines, store)])
    return read_store(spark, store)


def stream_decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the topic as a stream into typed, zero-filled rows (checkpointed)."""
    sinks = run_sinks(spark, "decoded_stream")
    decode_stream_job(spark, topic_source(folder), sinks)
    schema = decode_typed(scoring_messages(spark, folder)).schema
    return spark.read.schema(schema).parquet(sinks.table)


def stream_corrupt_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine messages that are not one JSON object while every message is scored."""
    sinks = run_sinks(spark, "quarantine")
    quarantine = f"{sinks.table}_quarantine"
    quarantine_job(spark, topic_source(folder), model_path(spark, folder), sinks, quarantine)
    # A clean topic leaves the quarantine without files, so the schema is given.
    schema = corrupt_messages(scoring_messages(spark, folder)).schema
    return spark.read.schema(schema).parquet(quarantine)


def raw_to_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: prepare with ids, train, publish the prepared rows, score them as a stream."""
    run = fresh_dir(spark, "raw_to_predictions")
    prepared = prepare_job(spark, borrower_records(spark, folder), f"{run}/prepared", keep_id=True, show=0)
    path = f"{run}/model"
    train_job(spark, prepared.select(*PREPARED_COLUMNS), path)
    landing = f"{run}/topic"
    publish_messages(prepared.select(*spec.MESSAGE_FIELDS), landing)
    sinks = Sinks(table=f"{run}/table", checkpoints=f"{run}/checkpoints")
    scoring_job(spark, MessageSource(path=landing), path, sinks, console=False, bounded=True)
    return read_predictions(spark, sinks.table)


def schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Names and types of the prepared table, the decoded stream and the prediction table.

    They follow from the types of the stored tables; no rows are read.
    """
    records = spark.read.parquet(table_path(folder, BORROWER_RECORDS))
    decoded = decode_typed(spark.read.parquet(table_path(folder, SCORING_MESSAGES)))
    predictions = T.StructType(decoded.drop(*POSITION).schema.fields + [PREDICTIONS_SCHEMA[c] for c in spec.MODEL_COLUMNS])
    datasets = [
        ("prepared", describe_schema(encoded(coerce_dirty_numbers(records)))),
        ("decoded", describe_schema(decoded)),
        ("predictions", describe_schema(spark.createDataFrame([], predictions))),
    ]
    rows = [(name, *column) for name, columns in datasets for column in columns]
    return spark.createDataFrame(rows, "dataset string, position int, column_name string, data_type string")
