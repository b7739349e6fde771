"""Parquet tables of the credit project, read with declared schemas.

A table is ``<folder>/<name>.parquet`` (a file or a folder of part files). Reading
with a declared schema skips the footer merge and keeps types fixed whatever the
files say; Catalyst then prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from borrowlens import spec

BORROWER_RECORDS = "borrower_records"
BORROWER_CSV_LINES = "borrower_csv_lines"
SCORE_REQUESTS = "score_requests"
SCORING_MESSAGES = "scoring_messages"
PREDICTION_HISTORY = "prediction_history"
CODE_DICTIONARY = "code_dictionary"
SCORING_RUNS = "scoring_runs"

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
REQUESTS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in spec.MESSAGE_FIELDS])
MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_ts", T.TimestampType()),
        T.StructField("ts_type", T.IntegerType()),
    ]
)
_SCORING_SPARK_TYPES = {"float": T.FloatType(), "int": T.IntegerType()}
PREDICTIONS_SCHEMA = T.StructType(
    [T.StructField(spec.ID, T.StringType())]
    + [T.StructField(c, _SCORING_SPARK_TYPES[spec.SCORING_TYPES[c]]) for c in spec.FEATURES]
    + [
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("raw_prediction", T.ArrayType(T.DoubleType())),
        T.StructField("probability", T.ArrayType(T.DoubleType())),
        T.StructField("prediction", T.DoubleType()),
    ]
)
CODE_DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("dictionary", T.StringType()),
        T.StructField("code_text", T.StringType()),
        T.StructField("code", T.IntegerType()),
    ]
)

SCHEMAS = {
    BORROWER_RECORDS: spec.RAW_SCHEMA,
    BORROWER_CSV_LINES: CSV_LINES_SCHEMA,
    SCORE_REQUESTS: REQUESTS_SCHEMA,
    SCORING_MESSAGES: MESSAGES_SCHEMA,
    PREDICTION_HISTORY: PREDICTIONS_SCHEMA,
    CODE_DICTIONARY: CODE_DICTIONARY_SCHEMA,
    SCORING_RUNS: "run_id bigint, started_at timestamp, partition_id int, first_offset bigint, last_offset bigint",
}


def table_path(folder: str, name: str) -> str:
    """Path of a project table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one project table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def borrower_records(spark: SparkSession, folder: str) -> DataFrame:
    """The raw monthly borrower export."""
    return read_table(spark, folder, BORROWER_RECORDS)


def borrower_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV intake files, one row per physical line."""
    return read_table(spark, folder, BORROWER_CSV_LINES)


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The request file the message producer replays."""
    return read_table(spark, folder, SCORE_REQUESTS)


def scoring_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The message topic as delivered, one row per message."""
    return read_table(spark, folder, SCORING_MESSAGES)


def prediction_history(spark: SparkSession, folder: str) -> DataFrame:
    """The prediction table as earlier scoring runs appended it."""
    return read_table(spark, folder, PREDICTION_HISTORY)


def scoring_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The offsets that each scheduled scoring run took from the topic."""
    return read_table(spark, folder, SCORING_RUNS)


def code_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed category code table."""
    return read_table(spark, folder, CODE_DICTIONARY)
