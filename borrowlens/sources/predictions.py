"""The prediction table: appended by streams and backfills, cleaned up, read at any time.

The table is a Parquet folder with one partition for each write. A write that is tried again
after a crash replaces its own partition, so it adds nothing twice, and the cost of a write
doesn't depend on how many there were before. Any Parquet reader sees the right rows.

``format="delta"`` appends to a Delta table instead, whose log also makes clean-ups atomic.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borrowlens.session import stored
from borrowlens.sources.tables import PREDICTIONS_SCHEMA

#: Partition column that names the write a row came with.
BATCH = "batch"


def write_partitions(df: DataFrame, path: str, by: str) -> None:
    """Replace the partitions (by column ``by``) that ``df`` has rows for, each in one step; keep all others."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def read_predictions(spark: SparkSession, path: str, format: str = "parquet", schema: T.StructType | str = PREDICTIONS_SCHEMA) -> DataFrame:
    """The rows of a prediction table, or of a plain Parquet file or folder."""
    if format != "parquet":
        return spark.read.format(format).load(path)
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def append_predictions(df: DataFrame, path: str, format: str = "parquet", batch: str | None = None) -> None:
    """Add ``df``'s rows to the table, which is made if need be.

    ``batch`` names a write that may be tried again; its last try is the one that counts.
    """
    if format != "parquet":
        df.write.format(format).mode("append").save(path)
        return
    write_partitions(df.withColumn(BATCH, F.lit(batch or f"write-{uuid.uuid4().hex}")), path, BATCH)


def dedupe_predictions(spark: SparkSession, path: str, format: str = "parquet", schema: T.StructType | str = PREDICTIONS_SCHEMA) -> None:
    """Replace the table's content with its distinct rows, in a single partition.

    The distinct rows are stored apart first. Let no other job write to a Parquet table
    meanwhile, and don't read it: its files are replaced one after the other. A stream may go
    on afterwards. If it has to repeat its last batch, the rows of that batch are there twice
    until the next clean-up.
    """
    rows = read_predictions(spark, path, format, schema).distinct()
    if format != "parquet":
        rows.write.format(format).mode("overwrite").save(path)
        return
    distinct = stored(rows, "distinct_predictions").withColumn(BATCH, F.lit(f"clean-{uuid.uuid4().hex}"))
    distinct.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(BATCH).parquet(path)


def preview(df: DataFrame, n: int = 20, order_by=None) -> DataFrame:
    """Up to ``n`` rows: unordered (no sort, no shuffle), or the first ``n`` in ``order_by``
    (a top-n sort that keeps only ``n`` rows per task)."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
