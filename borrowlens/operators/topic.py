"""Health of the message topic: unreadable, incomplete, repeated and late messages.

A message is late when an earlier offset of the same topic partition carries a later
timestamp. A topic has few partitions, so a window over each whole partition would
put a large share of the topic into one task. Instead offsets are cut into fixed
blocks: the running maximum inside a block comes from a window over that block, and
the maximum of all earlier blocks from a small per-block aggregate, joined back by
(partition, block). Every task then holds at most one block.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.functions.messages import fields_of, is_readable, parsed_message

OFFSET_BLOCK = 1 << 20
RUN_BLOCK = 1 << 14


def with_late_flag(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """The messages with a boolean ``late`` column."""
    rows = messages.withColumn("__block", F.floor(F.col("msg_offset") / block))
    block_max = rows.groupBy("partition_id", "__block").agg(F.max("msg_ts").alias("__block_max"))
    earlier = Window.partitionBy("partition_id").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select("partition_id", "__block", F.max("__block_max").over(earlier).alias("__before_block"))
    inside = Window.partitionBy("partition_id", "__block").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    flagged = rows.withColumn("__before_in_block", F.max("msg_ts").over(inside)).join(prefix, ["partition_id", "__block"], "left")
    latest_before = F.greatest(F.col("__before_block"), F.col("__before_in_block"))
    late = F.coalesce(latest_before > F.col("msg_ts"), F.lit(False))
    return flagged.withColumn("late", late).drop("__block", "__before_block", "__before_in_block")


def parse_report(messages: DataFrame) -> DataFrame:
    """One row: n_messages, n_corrupt, n_null_id, n_incomplete, n_repeated_payload, n_late.

    Repeated payloads are counted by SHA-256 digest and length, which keeps the
    shuffle to a fixed 40 bytes per message whatever the payload size. All counts
    come from one aggregate over the flagged messages.
    """
    fields = fields_of(F.col("parsed_message"))
    is_obj = is_readable(F.col("parsed_message"))
    by_name = {f: col for f, col in zip(spec.MESSAGE_FIELDS, fields)}
    incomplete = F.lit(False)
    for f in spec.FEATURES:
        incomplete = incomplete | by_name[f].isNull() | (by_name[f] == "")
    checked = with_late_flag(
        messages.withColumn("parsed_message", parsed_message(F.col("msg_value"))).select(
            "partition_id",
            "msg_offset",
            "msg_ts",
            is_obj.alias("is_obj"),
            by_name[spec.ID].isNull().alias("no_id"),
            incomplete.alias("incomplete"),
            F.sha2(F.col("msg_value"), 256).alias("digest"),
            F.length("msg_value").alias("size"),
        )
    )
    return checked.agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(~F.col("is_obj"), 1)).alias("n_corrupt"),
        F.count(F.when(F.col("is_obj") & F.col("no_id"), 1)).alias("n_null_id"),
        F.count(F.when(F.col("is_obj") & F.col("incomplete"), 1)).alias("n_incomplete"),
        (F.count("digest") - F.count_distinct("digest", "size")).alias("n_repeated_payload"),
        F.count(F.when(F.col("late"), 1)).alias("n_late"),
    )


def start_positions(messages: DataFrame, since: datetime | None = None) -> DataFrame:
    """(partition_id, start_offset): where scoring starts in each topic partition.

    That is the first message stamped at or after ``since``; without one, or without
    ``since``, the end of the partition.
    """
    first = F.min(F.when(F.col("msg_ts") >= F.lit(since).cast("timestamp"), F.col("msg_offset")))
    return messages.groupBy("partition_id").agg(F.coalesce(first, F.max("msg_offset") + 1).alias("start_offset"))


def rows_per_run(runs: DataFrame, messages: DataFrame, block: int = RUN_BLOCK) -> DataFrame:
    """(run_id, started_at, message_day, rows_appended): what each scoring run appended, by UTC day.

    A run's offset ranges are cut into blocks, so a message only meets the runs that touched
    its block. A message in several runs counts in each; a run that appended nothing has one
    row without a day.
    """
    started = runs.groupBy("run_id").agg(F.min("started_at").alias("started_at"))
    ranges = runs.where(F.col("first_offset") <= F.col("last_offset"))
    blocks = F.sequence(F.floor(F.col("first_offset") / block), F.floor(F.col("last_offset") / block))
    ranges = ranges.select("run_id", "partition_id", "first_offset", "last_offset", F.explode(blocks).alias("block"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("msg_ts") / 86_400).cast("int"))
    placed = messages.select("partition_id", "msg_offset", day.alias("message_day"), F.floor(F.col("msg_offset") / block).alias("block"))
    scored = placed.join(ranges, ["partition_id", "block"]).where(F.col("msg_offset").between(F.col("first_offset"), F.col("last_offset")))
    appended = scored.groupBy("run_id", "message_day").agg(F.count(F.lit(1)).alias("rows_appended"))
    return started.join(appended, "run_id", "left").select(
        "run_id", "started_at", "message_day", F.coalesce("rows_appended", F.lit(0).cast("long")).alias("rows_appended")
    )


def partition_offsets(messages: DataFrame) -> DataFrame:
    """Per topic partition: first and last offset, messages, and offsets missing in between.

    A dense partition has n_missing 0; gaps point at messages lost to retention or
    compaction before the stream read them.
    """
    per_partition = messages.groupBy("topic", "partition_id").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("n_messages"),
        F.count_distinct("msg_offset").alias("n_offsets"),
    )
    return per_partition.select(
        "topic",
        "partition_id",
        "first_offset",
        "last_offset",
        "n_messages",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_offsets")).alias("n_missing"),
    )
