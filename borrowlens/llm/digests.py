"""Digests of improbable features, which tell how much of two texts is the same.

A feature is a window of 64 bytes. Its entropy says how evenly its bytes are spread, and
the fewer windows of the corpus have that entropy, the rarer the feature. In every run of
64 neighbouring features the rarest one scores (the leftmost on a tie); features that
score at least 16 times are selected. They are entered, in the order of the text, into
Bloom filters of 2,048 bits, and after 160 features the next filter is begun. Two digests
are as similar as their filters overlap beyond chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borrowlens.llm.common import slices, text_or_empty

WINDOW = 64
SCORES = 16
FILTER_BITS = 2048
FEATURES = 160
HASHES = 5
GROUP_BYTES = 1 << 19

#: c * log2(c) for each count c of a byte in a window, in 65,536ths, and its increase from c - 1.
_SUMMAND = np.array([round(c * np.log2(c) * 65536) if c else 0 for c in range(WINDOW + 1)], np.int32)
_INCREASE = np.diff(_SUMMAND, prepend=np.int32(0))
#: Entropy levels: 64 * 6 bits in halves.
LEVELS = WINDOW * 6 * 2 + 1
ODD = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xBF58476D1CE4E5B9)


def _grouped(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Texts in groups of limited size; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _levels(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts laid out with gaps; each window's entropy level; first windows and number of windows.

    A gap is as wide as a window, so no run of windows touches two texts and what a text
    gives doesn't depend on its neighbours. A text shorter than a window has one window,
    filled up with the gap; an empty one has none.
    """
    gap = bytes(WINDOW)
    laid = np.frombuffer(gap + b"".join(t + gap for t in texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = WINDOW + np.cumsum(sizes + WINDOW) - sizes - WINDOW
    ahead, behind = np.ones(len(laid), np.uint8), np.ones(len(laid), np.uint8)
    for step in range(1, WINDOW):
        same = (laid[step:] == laid[:-step]).view(np.uint8)
        ahead[:-step] += same
        behind[step:] += same
    # Moving a window on by one byte takes out its first byte and lets in the next.
    change = _INCREASE[behind[WINDOW:]] - _INCREASE[ahead[:-WINDOW]]
    spread = np.cumsum(np.concatenate([_SUMMAND[WINDOW:], change]), dtype=np.int32)
    return laid, spread >> 15, starts, np.where(sizes, np.maximum(sizes - WINDOW + 1, 1), 0)


def _inside(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions of all windows that belong to texts."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def digests(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    """The digest of each text: its filters of 256 bytes in a row; ``ranks`` by entropy level, 0 is rarest."""
    out: list[bytes] = []
    for group in _grouped(texts):
        laid, levels, starts, counts = _levels(group)
        inside = _inside(starts, counts)
        keys = np.full(len(levels) + 2 * WINDOW, np.iinfo(np.int64).max)
        keys[inside + WINDOW] = (ranks[levels[inside]].astype(np.int64) << 40) | inside
        for step in (1, 2, 4, 8, 16, 32):
            keys = np.minimum(keys[:-step], keys[step:])
        rarest = keys[keys < np.iinfo(np.int64).max] & ((1 << 40) - 1)
        chosen = np.flatnonzero(np.bincount(rarest, minlength=1) >= SCORES)
        words = np.lib.stride_tricks.sliding_window_view(laid, WINDOW)[chosen].view("<u8")
        hashed = np.zeros(len(chosen), np.uint64)
        for i in range(words.shape[1]):
            hashed = (hashed ^ words[:, i]) * ODD
            hashed ^= hashed >> np.uint64(32)
        hashed *= MIXER
        hashed ^= hashed >> np.uint64(31)
        owner = np.searchsorted(starts, chosen, "right") - 1
        order = np.lexsort((chosen, hashed, owner))
        repeated = np.zeros(len(chosen), bool)
        repeated[order[1:]] = (hashed[order[1:]] == hashed[order[:-1]]) & (owner[order[1:]] == owner[order[:-1]])
        hashed, owner = hashed[~repeated], owner[~repeated]
        features = np.bincount(owner, minlength=len(group))
        filters = -(-features // FEATURES)
        first = np.cumsum(filters) - filters
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(features) - features, features)
        bits = np.zeros((filters.sum(), FILTER_BITS), bool)
        for i in range(HASHES):
            bits[first[owner] + nth // FEATURES, (hashed >> np.uint64(11 * i)) & np.uint64(FILTER_BITS - 1)] = True
        packed = np.packbits(bits, axis=1)
        out += [packed[a : a + n].tobytes() for a, n in zip(first.tolist(), filters.tolist())]
    return out


def likeness(one: bytes, other: bytes) -> float:
    """From 0 (no more in common than by chance) to 1 (equal digests, empty ones included).

    Each filter of the shorter digest is held against its best match in the longer one;
    filters count by the bits they have set.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.frombuffer(x, np.uint64).reshape(-1, FILTER_BITS // 64) for x in sorted((one, other), key=lambda x: (len(x), x)))
    size_a, size_b = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (a, b))
    total = 0.0
    for filter_, size in zip(a, size_a):
        common = np.bitwise_count(b & filter_).sum(1, dtype=np.int64)
        chance, most = size * size_b / FILTER_BITS, np.minimum(size, size_b)
        total += size * max(0.0, float(((common - chance) / np.maximum(most - chance, 1)).max()))
    return min(1.0, total / float(size_a.sum()))


def rarity(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy level by how many windows of all texts have it, the rarest first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEVELS, np.int64)
        for part in slices(batches):
            for group in _grouped([t.encode() for t in part.column(0).to_pylist()]):
                _, levels, starts, windows = _levels(group)
                counts += np.bincount(levels[_inside(starts, windows)], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS), pa.int32()), pa.array(counts)], ["level", "windows"])

    counts = np.zeros(LEVELS, np.int64)
    for level, windows in docs.select(text_or_empty().alias("text")).mapInArrow(run, "level int, windows long").groupBy("level").agg(F.sum("windows")).collect():
        counts[level] = windows
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(LEVELS)
    return ranks


def _dealt(ids: DataFrame, blocks: int) -> Callable[[Column], Column]:
    """Deal ids into ranges: a function from an id to the ranges that need its document.

    That is its own range and, for the largest id of a range, also the range above, given as
    -1 - range: there the document follows the last one. The range above the top one is the
    lowest. Only one id a range is held in memory.
    """
    cuts = np.array(ids.approxQuantile("place", [i / blocks for i in range(1, blocks)], 0.2 / blocks), np.float64)

    @F.pandas_udf("int")
    def range_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, place.to_numpy().astype(np.float64), "right").astype(np.int32))

    heads = sorted(map(tuple, ids.groupBy(range_of("place")).agg(F.max("place")).collect()))
    above = {head: -1 - heads[(i + 1) % len(heads)][0] for i, (_, head) in enumerate(heads)}

    @F.pandas_udf("array<int>")
    def ranges(place: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, place.to_numpy().astype(np.float64), "right").tolist()
        return pd.Series([[r, above[p]] if p in above else [r] for r, p in zip(own, place.tolist())])

    return ranges


def digest_with_edits(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Digests of all texts, of edited texts and of the next documents, with their likeness.

    Documents follow each other by descending id, and the first follows the last. In the
    edited text the last third of the code points (rounded down) is replaced by as many from
    the start of the next document, or by all of it if that has fewer.

    Returns doc_id, n_chars, edited (the edited text), fingerprint and edited_fingerprint
    (hexadecimal), near_edited and near_next. A null text counts as empty; a null id comes
    last; rows that repeat an id follow each other in the order of their texts. Equal texts
    have equal digests. ``blocks`` is the number of id ranges worked on separately.
    """
    spark = docs.sparkSession
    placed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("place"))
    schema = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    if placed.isEmpty():
        return spark.createDataFrame([], schema)
    ranks = rarity(docs)
    ranges = _dealt(placed.select("place"), blocks or 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))

    def compare(rows: list[tuple]) -> Iterator[tuple]:
        """Rows are (range, follows, doc_id, text, digest); each but the last is held against the one after it."""
        pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[1]]
        edited = [a[3][: len(a[3]) - len(a[3]) // 3] + b[3][: len(a[3]) // 3] for a, b in pairs]
        for (a, b), text, digest in zip(pairs, edited, digests([t.encode() for t in edited], ranks)):
            yield a[2], len(a[3]), text, a[4].hex(), digest.hex(), likeness(a[4], digest), likeness(a[4], b[4])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
        names = ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        last: list[tuple] = []
        for part in slices(batches):
            columns = [c.to_pylist() for c in part.columns]
            rows = last + list(zip(*columns, digests([t.encode() for t in columns[3]], ranks), strict=True))
            done = list(compare(rows))
            last = rows[-1:]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], kind) for i, kind in enumerate(kinds)], names)

    needed = placed.withColumn("at", F.explode(ranges(F.col("place"))))
    block, follows = F.when(F.col("at") < 0, -1 - F.col("at")).otherwise(F.col("at")), F.col("at") < 0
    dealt = needed.withColumns({"block": block, "follows": follows}).repartition("block").sortWithinPartitions("block", "follows", F.desc("place"), "text")
    return dealt.select("block", "follows", "doc_id", "text").mapInArrow(run, schema)
