"""Packing token sequences into rows of fixed length, shortest pack first.

Only the histogram of lengths is packed. Lengths are placed longest first, each into the
packs with most free room, or into new ones. Packs with equal contents are handled as one
run of sequence numbers, and a run that is only partly filled is split. What comes out is
a short list of placements: "the pieces of this length with these ranks go to these
sequences at this offset". Pieces look themselves up there by length and rank.

A run's free room at least halves whenever something is put into it, and each length
splits at most two runs, so the list has at most some 12 entries for each run: it depends
on the capacity, never on the number of documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borrowlens.llm.common import numbered, slices, stored, text_or_empty
from borrowlens.llm.word_codec import text_encoder

CAPACITY = 4096


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, start, length, doc_tokens, token_ids): each document's ids, cut at every ``capacity``.

    ``token_ids`` are little-endian unsigned 32-bit integers. A document ends with
    ``end_id``, so an empty or null text still gives one piece of length 1.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(vocabulary, False)
        for part in slices(batches):
            rows = [
                (doc_id, at // 4, len(piece := ids[at : at + 4 * capacity]) // 4, len(ids) // 4, piece)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True)
                for ids in (encode(text) + end,)
                for at in range(0, len(ids), 4 * capacity)
            ]
            columns = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(next(columns), kind) for kind in (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())], ["doc_id", "start", "length", "doc_tokens", "token_ids"])

    schema = "doc_id long, start long, length long, doc_tokens long, token_ids binary"
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(run, schema)


def placements(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Pack a histogram of lengths; (length, first rank, pieces per sequence, first sequence, offset) each.

    Sorted by length and first rank. From its first rank on, a placement fills one sequence
    after the other with so many pieces each, until the next placement of the length begins.
    """
    out = []
    free: list[tuple[int, int, int]] = []  # (-room, first sequence, number of sequences)
    opened = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if free and -free[0][0] >= length:
                room, first, count = heapq.heappop(free)
                room = -room
            else:
                room, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            each = room // length
            full = min(count, left // each)
            last = min(count - full, 1) * (left - full * each)
            for run, copies in ((full, each), (min(last, 1), last)):
                if run:
                    out.append((length, rank, copies, first, capacity - room))
                    if rest := room - copies * length:
                        heapq.heappush(free, (-rest, first, run))
                    rank, left = rank + copies * run, left - copies * run
                    first, count = first + run, count - run
            if count:
                heapq.heappush(free, (-room, first, count))
    return sorted(out)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    Every piece keeps its columns and gets a place of its own; in a sequence, offsets run
    from 0 without gaps and end at ``capacity`` at most. Lengths must lie between 1 and
    ``capacity``. Pieces of one length are ranked by document and start. Only these keys are
    sorted; the other columns are stored once and exchanged once, to meet their places.
    """
    columns = pieces.columns
    pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces", compression="zstd")
    ranked = numbered(pieces.select("piece", "length", "doc_id", "start"), ["length"], ["doc_id", "start"], "length_rank", "packing").select("piece", "length", "length_rank")
    histogram = dict(map(tuple, ranked.groupBy("length").count().collect()))
    if histogram and not 1 <= min(histogram) <= max(histogram) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    table = np.array(placements(histogram, capacity), np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, each, first, offset = shared.value.T
        keys = (lengths << 48) | ranks
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "length_rank"))
            at = np.searchsorted(keys, (length << 48) | rank, "right") - 1
            nth = rank - ranks[at]
            places = [pa.array(first[at] + nth // each[at]), pa.array(offset[at] + nth % each[at] * length)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *places], ["piece", "sequence_id", "offset"])

    placed = ranked.mapInArrow(run, "piece long, sequence_id long, offset long")
    return pieces.join(placed.hint("shuffle_hash"), "piece").select(*columns, "sequence_id", "offset")
