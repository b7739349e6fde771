"""Shards of near-equal size by histogram sort.

Documents are ordered by a hash of their text, then by id. The splitters between shards are
found from exact counts: each pass counts the bytes between evenly spaced candidate
boundaries and narrows down to the interval that holds the wanted boundary, until it is met
within a tolerance. Boundaries are sought among texts first; only a group of copies that is
too large by itself is divided by id. Only then are the rows exchanged, once.
"""

from __future__ import annotations

import functools
import operator
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borrowlens.llm.common import numbered, stored, text_or_empty

TEXT_BITS = 62
CELL_BITS = 16
PROBES = 256


class _Gap(NamedTuple):
    """An interval of keys that a wanted boundary lies in, with the bytes before it and in it."""

    within: int | Decimal  # the cell or text that all its rows belong to
    low: int | Decimal
    high: int | Decimal
    below: int
    size: int

    def nearest(self, target: float) -> tuple[float, int | Decimal]:
        """Distance in bytes from the nearer end to the target, and the key that a shard begins with there."""
        return min((target - self.below, self.low), (self.below + self.size - target, self.high + 1))


def _narrowed(keys: DataFrame, group: str, column: str, gaps: dict[int, _Gap], targets: dict[int, float], slack: float) -> dict[int, _Gap]:
    """Narrow the gaps by ``column`` until an end is close enough to the target or one value is left."""
    kinds = {field.name: field.dataType.simpleString() for field in keys.schema}
    schema = f"shard int, within {kinds[group]}, low {kinds[column]}, high {kinds[column]}, step {kinds[column]}"
    gaps = dict(gaps)
    while open_ := {shard: gap for shard, gap in gaps.items() if gap.low < gap.high and gap.nearest(targets[shard])[0] > slack}:
        rows = [(shard, gap.within, gap.low, gap.high, (gap.high - gap.low) // PROBES + 1) for shard, gap in open_.items()]
        wanted = F.broadcast(keys.sparkSession.createDataFrame(rows, schema))
        inside = keys.join(wanted, (F.col(group) == F.col("within")) & F.col(column).between(F.col("low"), F.col("high")))
        probes = inside.groupBy("shard", F.expr(f"({column} - low) div step").alias("probe")).agg(F.min(column), F.max(column), F.sum("size"))
        counted = probes.orderBy("shard", "probe").collect()
        for shard, gap in open_.items():
            below = gap.below
            for _, _, low, high, size in (row for row in counted if row.shard == shard):
                gaps[shard] = _Gap(gap.within, low, high, below, size)
                below += size
                if below >= targets[shard]:
                    break
    return gaps


def _splitters(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, Decimal | None]]:
    """(text key, id) at which each shard but the first begins; without id it begins with the text."""
    cells = keys.groupBy("cell").agg(F.min("text_key"), F.max("text_key"), F.sum("size")).orderBy("cell").collect()
    total = sum(row[3] for row in cells)
    if not cells:
        return []
    targets = {shard: shard * total / shards for shard in range(1, shards)}
    slack = tolerance * total / shards
    gaps: dict[int, _Gap] = {}
    below = 0
    for cell, low, high, size in cells:
        gaps |= {shard: _Gap(cell, low, high, below, size) for shard, target in targets.items() if below < target <= below + size}
        below += size
    gaps = _narrowed(keys, "cell", "text_key", gaps, targets, slack)

    # What is still too far from both ends is one group of copies.
    large = {shard: gap for shard, gap in gaps.items() if gap.nearest(targets[shard])[0] > slack}
    texts = keys.where(F.col("text_key").isin(sorted({gap.low for gap in large.values()})))
    ids = {row[0]: row[1:] for row in texts.groupBy("text_key").agg(F.min("order_id"), F.max("order_id")).collect()} if large else {}
    copies = {shard: _Gap(gap.low, *ids[gap.low], gap.below, gap.size) for shard, gap in large.items()}
    copies = _narrowed(keys, "text_key", "order_id", copies, targets, slack)
    return [(copies[s].within, copies[s].nearest(targets[s])[1]) if s in copies else (gaps[s].nearest(targets[s])[1], None) for s in targets]


def _from(splitter: tuple[int, Decimal | None]) -> Column:
    text_key, order_id = splitter
    if order_id is None:
        return F.col("text_key") >= text_key
    return (F.col("text_key") > text_key) | ((F.col("text_key") == text_key) & (F.col("order_id") >= F.lit(order_id)))


def shard_documents(docs: DataFrame, shards: int = 16, tolerance: float = 0.002) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot), one row for each document.

    ``size`` is the text's UTF-8 length plus 1. Shards differ from an equal share by the
    tolerance, or by one document where a single one is larger than that. Equal texts lie
    side by side; a shard boundary runs between two groups of copies unless the nearest
    such place is outside the tolerance. ``slot`` numbers a shard's documents from 0.

    A null text counts as empty, a null id as 0 in the order. Rows that repeat an id and a
    text stay in one shard. An empty table gives an empty result.
    """
    text = text_or_empty()
    keys = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS).alias("text_key"),
            F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).cast("decimal(20,0)").alias("order_id"),
        ).withColumn("cell", F.shiftright("text_key", TEXT_BITS - CELL_BITS)),
        "shard-keys",
    )
    begun = [_from(s).cast("int") for s in _splitters(keys, shards, tolerance)]
    placed = keys.withColumn("shard", functools.reduce(operator.add, begun, F.lit(0)))
    return numbered(placed, ["shard"], ["text_key", "order_id"], "slot", "shards").select("doc_id", "size", "text_crc32", "shard", "slot")
