"""Structured Streaming scoring of the message topic.

The scoring stream is stateless: decode each message, cast and zero-fill its
features, and apply the forest; one output row per message, replays and unreadable
payloads included (an unreadable message is scored as all zeros with a NULL id).
There is no shuffle, so every micro-batch is a single narrow stage.

Each sink is its own query with its own checkpoint. The table sink adds each
micro-batch exactly once: after a stop or crash the query resumes from its
checkpoint, and a batch that is tried again replaces its own rows. Triggers are arguments: a
continuous run, a 10-second console view, or ``availableNow`` for a scheduled run
that scores what has arrived and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from borrowlens import spec
from borrowlens.functions.messages import bytes_text, fields_of, is_json_object, number_text, parsed_message
from borrowlens.operators.requests import model_ready, score_rows
from borrowlens.sources.predictions import BATCH, append_predictions, write_partitions

POSITION = ("partition_id", "msg_offset")
#: Partitions of a table of current scores.
SCORE_BUCKETS = 64


def message_text(messages: DataFrame, keep=POSITION) -> DataFrame:
    """Key and value bytes as UTF-8 text (key_text, value_text); invalid bytes become U+FFFD."""
    return messages.select(*keep, bytes_text(F.col("msg_key")).alias("key_text"), bytes_text(F.col("msg_value")).alias("value_text"))


def decode_messages(messages: DataFrame, keep=POSITION) -> DataFrame:
    """(partition_id, msg_offset, id, 20 features as text) per message; a number without quotes keeps its text."""
    value = F.col("msg_value")
    parsed = messages.select(*keep, parsed_message(value).alias("parsed_message"), number_text(value).alias("number_text"))
    return parsed.select(*keep, *fields_of(F.col("parsed_message"), F.col("number_text")))


def decode_typed(messages: DataFrame, keep=POSITION) -> DataFrame:
    """Decoded messages cast to scoring types, NULL and NaN features set to 0."""
    return model_ready(decode_messages(messages, keep), keep=(*keep, spec.ID))


def score_messages(messages: DataFrame, model: PipelineModel, keep=()) -> DataFrame:
    """Prediction-table rows for every message: id, 20 features, model columns."""
    return score_rows(decode_typed(messages, keep), model, keep=(*keep, spec.ID))


def newest_scores(scored: DataFrame) -> DataFrame:
    """One row per record id: its newest message's place and score, and how many messages named it.

    ``scored`` carries partition_id, msg_offset and msg_ts. The newest message has the latest
    time, then the highest partition and offset, so arrival order doesn't matter. Works on a
    stream too, whose state then holds one row per id. Rows without an id are left out.
    """
    newest = F.max(F.struct("msg_ts", "partition_id", "msg_offset", "probability", "prediction"))
    per_id = scored.where(F.col(spec.ID).isNotNull()).groupBy(spec.ID).agg(newest.alias("newest"), F.count(F.lit(1)).alias("n_messages"))
    place = [F.col(f"newest.{c}") for c in ("partition_id", "msg_offset", "msg_ts")]
    return per_id.select(spec.ID, *place, "n_messages", "newest.probability", "newest.prediction")


def hourly_classes(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Per UTC hour of message time: all messages, unreadable ones, and the others by predicted class.

    Works on a stream too, whose state then holds one row per hour; late messages count in their own hour.
    """
    flagged = messages.withColumn("unreadable", ~is_json_object(F.col("msg_value")))
    scored = score_messages(flagged, model, keep=("msg_ts", "unreadable"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("msg_ts") / 3600) * 3600).alias("hour")
    of_class = lambda c: F.count_if(~F.col("unreadable") & (F.col("prediction") == spec.CREDIT_SCORE_CODES[c])).alias(f"n_{c.lower()}")
    return scored.groupBy(hour).agg(F.count(F.lit(1)).alias("n_messages"), F.count_if("unreadable").alias("n_unreadable"), *map(of_class, ("Good", "Standard", "Poor")))


def update_rows(updates: DataFrame, path: str, key: str = spec.ID, buckets: int = SCORE_BUCKETS) -> None:
    """Put one row per key into a table of current values, in place of the key's earlier row.

    The table has one partition for each bucket of keys, and only those with updates are
    written anew. Doing it twice changes nothing. More buckets mean less to write for a few updates.
    """
    updates = updates.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")).persist()
    touched = [r.bucket for r in updates.select("bucket").distinct().collect()]
    before = updates.sparkSession.read.schema(updates.schema).parquet(path).where(F.col("bucket").isin(touched))
    kept = before.join(updates.select(key), key, "left_anti").select(*updates.columns)
    write_partitions(kept.union(updates).repartition("bucket"), path, "bucket")
    updates.unpersist()


def corrupt_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not one JSON object, with the payload as text."""
    return messages.filter(~is_json_object(F.col("msg_value"))).select(
        "partition_id", "msg_offset", "msg_ts", bytes_text(F.col("msg_value")).alias("raw_text")
    )


def _trigger(writer, trigger):
    if trigger is None:
        return writer
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def to_table(stream: DataFrame, path: str, checkpoint: str, format: str = "parquet", trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append the stream to a table (Parquet files or Delta), exactly once per batch."""
    writer = stream.writeStream.format(format).outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start(path)


def to_predictions(stream: DataFrame, path: str, checkpoint: str, format: str = "parquet", trigger: str | None = None) -> StreamingQuery:
    """Append the stream to a prediction table that other writers may share, exactly once per batch.

    A batch is named by the stream's own id, which its checkpoint keeps over restarts, so a
    batch tried again after a crash replaces its rows.
    """
    if format != "parquet":
        return to_table(stream, path, checkpoint, format, trigger)
    context = stream.sparkSession.sparkContext

    def append(rows: DataFrame, number: int) -> None:
        append_predictions(rows, path, batch=f"stream-{context.getLocalProperty('sql.streaming.queryId')}-{number}")

    return to_batches(stream, append, path, BATCH, checkpoint, trigger)


def to_current_rows(stream: DataFrame, path: str, checkpoint: str, trigger: str | None = None, key: str = spec.ID) -> StreamingQuery:
    """Keep the stream's newest row of each key in a table that always shows one row per key."""
    return to_batches(stream, lambda rows, _number: update_rows(rows, path, key), path, "bucket", checkpoint, trigger, mode="update")


def to_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], path: str, by: str, checkpoint: str, trigger: str | None = None, mode: str = "append") -> StreamingQuery:
    """Hand each micro-batch to ``write``; the table, partitioned by ``by``, can be read from the start."""
    nothing = stream.sparkSession.createDataFrame([], stream.schema).withColumn(by, F.lit(None).cast("string"))
    write_partitions(nothing, path, by)
    return _trigger(stream.writeStream.foreachBatch(write).outputMode(mode).option("checkpointLocation", checkpoint), trigger).start()


def to_console(stream: DataFrame, checkpoint: str, trigger: str | None = "10 seconds", rows: int = 20, name: str | None = None) -> StreamingQuery:
    """Print each micro-batch to the console in update mode (append, for a stateless stream)."""
    writer = (
        stream.writeStream.format("console")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .option("numRows", rows)
        .option("truncate", True)
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def fan_out(stream: DataFrame, sinks: list[Callable[[DataFrame], StreamingQuery]]) -> list[StreamingQuery]:
    """Start one independent query per sink on the same stream definition."""
    return [sink(stream) for sink in sinks]


def run_until_stopped(queries: list[StreamingQuery], all_of_them: bool = False) -> None:
    """Block until one of the queries stops, then stop the others; re-raise a query's failure.

    With ``all_of_them``, for queries that end by themselves once all input is read, wait
    for each, however many batches that takes; only a failure stops the others.
    """
    try:
        while active := [q for q in queries if q.isActive]:
            ended = [q for q in queries if not q.isActive]
            if ended and (not all_of_them or any(q.exception() is not None for q in ended)):
                break
            active[0].awaitTermination(1)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
