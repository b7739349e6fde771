"""Streaming jobs: score the topic into the prediction table, watch it, quarantine bad messages.

A source is described by a ``MessageSource`` (Kafka options, or a landing folder of
message files), so the same job runs against a broker or offline. Every sink has its
own checkpoint under the run's checkpoint folder, and restarting a job with the same
folders resumes where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowlens.operators.model import load_model
from borrowlens.operators.topic import start_positions
from borrowlens.sources.messages import message_stream, read_messages
from borrowlens.sources.predictions import read_predictions
from borrowlens.streaming.scoring import (
    corrupt_messages,
    decode_typed,
    fan_out,
    hourly_classes,
    newest_scores,
    run_until_stopped,
    score_messages,
    to_console,
    to_current_rows,
    to_predictions,
    to_table,
)

CONSOLE_TRIGGER = "10 seconds"
CURRENT_SCORES_SCHEMA = (
    "id string, partition_id int, msg_offset bigint, msg_ts timestamp, n_messages bigint, probability array<double>, prediction double"
)
POSITIONS_SCHEMA = "partition_id int, start_offset bigint"


def kept_positions(spark: SparkSession, path: str, delivered: DataFrame, since: datetime | None) -> DataFrame:
    """(partition_id, start_offset) of the first run, chosen and stored by it and read by all later ones.

    The row without a partition is written with the others, in one file. So a folder without
    it was left by a run that crashed before its choice was complete, and the choice is made anew.
    """
    try:
        known = spark.read.schema(POSITIONS_SCHEMA).parquet(path)
        if not known.isEmpty():
            return known
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    complete = spark.createDataFrame([(None, 0)], POSITIONS_SCHEMA)
    start_positions(delivered, since).union(complete).coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(POSITIONS_SCHEMA).parquet(path)


@dataclass(frozen=True)
class MessageSource:
    """Where messages come from: ``format="kafka"`` with options, or files under ``path``."""

    path: str | None = None
    format: str = "parquet"
    glob: str | None = None
    options: dict = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        return message_stream(spark, self.path, self.format, self.glob, **self.options)

    def stream_from(self, spark: SparkSession, start: str | datetime, positions: str) -> DataFrame:
        """The stream from ``start``: "earliest", "latest" or a moment.

        Only the first run chooses: Kafka's start goes into the checkpoint, and for message
        files the start offsets are kept in the folder ``positions``.
        """
        if start == "earliest":
            return self.stream(spark)
        moment = None if start == "latest" else start
        if self.format == "kafka":
            where = {"startingOffsets": "latest"} if moment is None else {
                "startingTimestamp": str(int(moment.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"
            }
            return replace(self, options={**self.options, **where}).stream(spark)
        delivered = read_messages(spark, self.path, self.format, self.glob, **self.options)
        rows = self.stream(spark).join(kept_positions(spark, positions, delivered, moment), "partition_id", "left")
        return rows.where(F.col("msg_offset") >= F.coalesce("start_offset", F.lit(0))).drop("start_offset")


@dataclass(frozen=True)
class Sinks:
    """Output table and checkpoint folder of a scoring job."""

    table: str
    checkpoints: str
    format: str = "parquet"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints.rstrip('/')}/{name}"


def start_scoring(
    spark: SparkSession,
    source: MessageSource,
    model_path: str,
    sinks: Sinks,
    console: bool = True,
    table_trigger: str | None = None,
    console_trigger: str | None = CONSOLE_TRIGGER,
    start: str | datetime = "earliest",
    keep=(),
):
    """Load the model once and start the table sink and, optionally, the console view.

    Returns the started queries. Each sink is an independent query that reads and
    scores every message for itself. ``start`` is where a first run begins; ``keep`` names
    message columns to store with the scores.
    """
    model = load_model(model_path)
    scored = score_messages(source.stream_from(spark, start, sinks.checkpoint("start_positions")), model, keep)
    spark.streams.resetTerminated()
    outputs = [lambda s: to_predictions(s, sinks.table, sinks.checkpoint("table"), sinks.format, table_trigger)]
    if console:
        outputs.append(lambda s: to_console(s, sinks.checkpoint("console"), console_trigger))
    return fan_out(scored, outputs)


def scoring_job(spark: SparkSession, source: MessageSource, model_path: str, sinks: Sinks, console: bool = True, bounded: bool = False, start: str | datetime = "earliest") -> None:
    """Run the scoring stream until either sink stops; a failure stops both.

    ``bounded`` scores and shows what is available now, then stops: the shape of a
    scheduled run.
    """
    triggers = ("availableNow", "availableNow") if bounded else (None, CONSOLE_TRIGGER)
    run_until_stopped(start_scoring(spark, source, model_path, sinks, console, *triggers, start), all_of_them=bounded)


def score_available(spark: SparkSession, source: MessageSource, model_path: str, sinks: Sinks, start: str | datetime = "earliest", keep=()) -> None:
    """One scheduled run: score every message since the last run, append, stop."""
    queries = start_scoring(spark, source, model_path, sinks, console=False, table_trigger="availableNow", start=start, keep=keep)
    run_until_stopped(queries, all_of_them=True)


def current_scores_job(spark: SparkSession, source: MessageSource, model_path: str, sinks: Sinks, bounded: bool = True) -> None:
    """Keep the newest score of every record id, updated as messages arrive.

    Each batch replaces the rows of the ids it touched.
    """
    scored = score_messages(source.stream(spark), load_model(model_path), keep=("partition_id", "msg_offset", "msg_ts"))
    trigger = "availableNow" if bounded else None
    run_until_stopped([to_current_rows(newest_scores(scored), sinks.table, sinks.checkpoint("current"), trigger)])


def read_current_scores(spark: SparkSession, table: str) -> DataFrame:
    """One row per record id, as of the last batch."""
    return read_predictions(spark, table, schema=CURRENT_SCORES_SCHEMA)


def hourly_classes_job(spark: SparkSession, source: MessageSource, model_path: str, sinks: Sinks, bounded: bool = True) -> None:
    """Keep the counts of each hour's messages by predicted class, updated as messages arrive."""
    counts = hourly_classes(source.stream(spark), load_model(model_path))
    run_until_stopped([to_current_rows(counts, sinks.table, sinks.checkpoint("hourly"), "availableNow" if bounded else None, key="hour")])


def decode_stream_job(spark: SparkSession, source: MessageSource, sinks: Sinks, bounded: bool = True) -> None:
    """Decode the topic into typed, zero-filled feature rows, appended to a table."""
    decoded = decode_typed(source.stream(spark))
    query = to_table(decoded, sinks.table, sinks.checkpoint("decoded"), sinks.format, "availableNow" if bounded else None)
    if bounded:
        query.awaitTermination()


def quarantine_job(spark: SparkSession, source: MessageSource, model_path: str, sinks: Sinks, quarantine: str, bounded: bool = True) -> None:
    """Score every message into the table and copy unreadable ones to a quarantine table.

    The quarantine is its own query with its own checkpoint; scoring never waits for it.
    """
    model = load_model(model_path)
    stream = source.stream(spark)
    trigger = "availableNow" if bounded else None
    spark.streams.resetTerminated()
    queries = [
        to_predictions(score_messages(stream, model), sinks.table, sinks.checkpoint("table"), sinks.format, trigger),
        to_table(corrupt_messages(stream), quarantine, sinks.checkpoint("quarantine"), sinks.format, trigger),
    ]
    run_until_stopped(queries, all_of_them=bounded)
