"""The scoring topic: publishing requests as messages and reading them back.

Messages carry the columns of the project's topic table: msg_key, msg_value (binary),
topic, partition_id, msg_offset, msg_ts and ts_type. With ``format="kafka"`` the
Kafka source's columns are renamed to these; any file format (Parquet by default)
reads a landing folder of message files with the same columns, which is how the
jobs run where no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.functions.messages import message_json
from borrowlens.sources.tables import MESSAGES_SCHEMA

KAFKA_RENAMES = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "partition_id",
    "offset": "msg_offset",
    "timestamp": "msg_ts",
    "timestampType": "ts_type",
}


def encode_messages(df: DataFrame, fields=spec.MESSAGE_FIELDS) -> DataFrame:
    """(msg_key, msg_value): a keyless UTF-8 JSON object of strings per row."""
    return df.select(
        F.lit(None).cast("binary").alias("msg_key"),
        F.encode(message_json(fields), "UTF-8").alias("msg_value"),
    )


def publish_messages(df: DataFrame, path: str | None = None, format: str = "parquet", fields=spec.MESSAGE_FIELDS, **options) -> DataFrame:
    """Publish each row as one message; returns the published (msg_key, msg_value) rows.

    ``format="kafka"`` writes to the topic named in ``options`` (``topic``,
    ``kafka.bootstrap.servers``); any other format appends files to ``path``.
    """
    messages = encode_messages(df, fields)
    if format == "kafka":
        messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value")).write.format("kafka").options(**options).save()
    else:
        messages.write.mode("append").format(format).options(**options).save(path)
    return messages


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(k).alias(v) for k, v in KAFKA_RENAMES.items()])


# Per-micro-batch limits, so a backlog (a long-stopped stream, a first run over a full
# landing folder) is scored in bounded batches; ``availableNow`` runs honour them too.
MAX_OFFSETS_PER_TRIGGER = 5_000_000
MAX_FILES_PER_TRIGGER = 1_000


def message_stream(spark: SparkSession, path: str | None = None, format: str = "parquet", glob: str | None = None, **options) -> DataFrame:
    """The topic as a stream, from the earliest offset, in bounded micro-batches.

    For Kafka, pass ``subscribe`` and ``kafka.bootstrap.servers``; offsets lost to
    retention are skipped rather than failing the query. For files, ``path`` is the
    landing folder and ``glob`` an optional file-name filter. Options override the
    defaults, batch limits included.
    """
    if format == "kafka":
        opts = {
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(MAX_OFFSETS_PER_TRIGGER),
            # Split large offset ranges over all cores without a shuffle.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **options,
        }
        return _from_kafka(spark.readStream.format("kafka").options(**opts).load())
    opts = {"maxFilesPerTrigger": str(MAX_FILES_PER_TRIGGER), **options}
    reader = spark.readStream.schema(MESSAGES_SCHEMA).format(format).options(**opts)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def read_messages(spark: SparkSession, path: str | None = None, format: str = "parquet", glob: str | None = None, **options) -> DataFrame:
    """The topic as a batch, for reports over everything delivered so far."""
    if format == "kafka":
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest", **options}
        return _from_kafka(spark.read.format("kafka").options(**opts).load())
    reader = spark.read.schema(MESSAGES_SCHEMA).format(format).options(**options)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)
