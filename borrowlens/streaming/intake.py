"""Keeping the stored borrower export complete while raw CSV intake files arrive.

The store has one partition for the export it began with and one for each batch of files.
Nothing in it is ever changed: a batch tried again after a crash replaces its own partition.
Which record of an id counts depends only on the record's file and line, so neither the
order of arrival nor a file that comes twice makes a difference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from borrowlens import spec
from borrowlens.session import stored
from borrowlens.sources.csv_files import parse_intake
from borrowlens.sources.predictions import BATCH, append_predictions, read_predictions
from borrowlens.sources.tables import CSV_LINES_SCHEMA
from borrowlens.streaming.scoring import to_batches

#: Columns that every record of the export has.
REQUIRED = (spec.ID, "customer_id", "month")
FIRST_BATCH = "export"
LINE = ["file_name", "line_no"]
STORE_SCHEMA = T.StructType([*CSV_LINES_SCHEMA.fields[:2], *spec.RAW_SCHEMA.fields])
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string"


@dataclass(frozen=True)
class BorrowerStore:
    """Folders of the stored export, its quarantined lines and the stream's checkpoint."""

    folder: str

    @property
    def records(self) -> str:
        return f"{self.folder}/records"

    @property
    def quarantine(self) -> str:
        return f"{self.folder}/quarantine"

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"


def begin_store(export: DataFrame, store: BorrowerStore) -> None:
    """Put the export into the store, one row per id; doing it again changes nothing."""
    origin = [F.lit(None).cast(f.dataType).alias(f.name) for f in CSV_LINES_SCHEMA.fields[:2]]
    append_predictions(export.dropDuplicates([spec.ID]).select(*origin, *spec.RAW_COLUMNS), store.records, batch=FIRST_BATCH)


def add_lines(lines: DataFrame, store: BorrowerStore, batch: str) -> None:
    """Add the records of whole intake files; malformed lines and incomplete records go to quarantine."""
    records, malformed = parse_intake(lines)
    records = stored(records, "arrived_records")
    missing = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED])
    checked = records.withColumn("missing", missing)
    incomplete = checked.where("missing != ''").select(*LINE, F.concat(F.lit("missing "), "missing").alias("reason"))
    incomplete = lines.join(incomplete, LINE).select(*LINE, "line", "reason")
    append_predictions(malformed.unionByName(incomplete), store.quarantine, batch=batch)
    append_predictions(checked.where("missing = ''").select(*STORE_SCHEMA.names), store.records, batch=batch)


def load_arriving_files(lines: DataFrame, store: BorrowerStore, trigger: str | None = "availableNow") -> StreamingQuery:
    """Add intake files to the store as their lines arrive; a file's lines come in one batch."""
    context = lines.sparkSession.sparkContext

    def add(rows: DataFrame, number: int) -> None:
        add_lines(rows, store, f"stream-{context.getLocalProperty('sql.streaming.queryId')}-{number}")

    return to_batches(lines, add, store.quarantine, BATCH, store.checkpoint, trigger)


def read_store(spark: SparkSession, store: BorrowerStore) -> DataFrame:
    """The complete export: one row per id, the one from the highest file name and line number.

    Only records that arrived later are grouped by id. The first export, by far the larger
    part, is then only rid of the ids among them.
    """
    rows = spark.read.schema(T.StructType([*STORE_SCHEMA.fields, T.StructField(BATCH, T.StringType())])).parquet(store.records)
    arrived = rows.where(F.col(BATCH) != FIRST_BATCH).groupBy(spec.ID).agg(F.max_by(F.struct(*spec.RAW_COLUMNS), F.struct(*LINE)).alias("newest"))
    first = rows.where(F.col(BATCH) == FIRST_BATCH).join(arrived.select(spec.ID), spec.ID, "left_anti")
    return first.select(*spec.RAW_COLUMNS).unionByName(arrived.select("newest.*"))


def read_quarantine(spark: SparkSession, store: BorrowerStore) -> DataFrame:
    """(file_name, line_no, line, reason) of every line set aside; a file that came twice counts once."""
    return read_predictions(spark, store.quarantine, schema=QUARANTINE_SCHEMA).distinct()
