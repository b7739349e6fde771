"""Near duplicates by fast similarity sketches, banding and exact verification.

1. Each text becomes the set of its distinct five-word shingles. Texts with equal sets
   form a class at once; one document stands for it from here on.
2. A sketch of 128 coordinates is filled in rounds. Each round throws every shingle into
   one coordinate, and a coordinate keeps the smallest value of the first round that
   reached it. After 128 rounds, round 128 + i throws everything into coordinate i, so no
   coordinate stays empty, however few shingles there are. Two sketches agree in a
   coordinate as often as their sets are similar.
3. Four coordinates make a band. Classes that share a band are candidates. A pair at
   similarity 0.75 misses all 32 bands with a probability of 5 in a million.
4. The whole sketches of candidates are compared. Only those that agree in half of their
   coordinates stay linked; at similarity 0.75 fewer do with a probability below one in a
   hundred million. So texts that merely share boilerplate aren't joined into chains. What is
   still connected makes a neighbourhood.
5. In a neighbourhood every pair is compared on its full sets by counting common shingles
   with matrix products.

Large groups are dealt into blocks in both comparisons, and each pair of blocks is compared
in a task of its own. A task returns who is connected, not pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borrowlens.llm.common import Remembered, slices, stored, text_or_empty
from borrowlens.llm.components import components

WORDS = 5
SIMILAR_PERCENT = 75
COORDINATES = 128
BAND = 4
#: Coordinates in which two sketches must agree to be compared on their full sets.
LEAST_AGREEING = COORDINATES // 2
BLOCK_SKETCHES = 1024
BLOCK_DOCS = 512
BLOCK_SHINGLES = 1 << 20
COLUMNS = 4096

ODD = np.uint64(0x9E3779B97F4A7C15)
MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * MIXERS[0]
    x = (x ^ (x >> np.uint64(27))) * MIXERS[1]
    return x ^ (x >> np.uint64(31))


HASHES = Remembered(lambda word: int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little"), 64 << 20)


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct five-word shingles.

    A-Z count as a-z; words are separated by ASCII white space. A text of one to four words
    has one shingle, the whole sequence; a text without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    rolled = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        rolled = rolled * ODD + hashes[i : len(hashes) - size + 1 + i]
    return np.unique(_mix(rolled))


def sketch(items: np.ndarray) -> np.ndarray:
    """The 128 coordinates of a non-empty set, 16 bits each."""
    filled = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    begin, per_pass = 0, max(1, 1024 // len(items))
    while begin < 2 * COORDINATES and (not begin or filled.max() == np.iinfo(np.uint64).max):
        rounds = np.arange(begin, min(begin + per_pass, 2 * COORDINATES), dtype=np.uint64)[:, None]
        thrown = _mix(items + rounds * ODD)
        place = np.where(rounds < COORDINATES, thrown % np.uint64(COORDINATES), rounds % np.uint64(COORDINATES))
        np.minimum.at(filled, place.ravel().astype(np.intp), ((rounds << np.uint64(55)) | (thrown >> np.uint64(9))).ravel())
        begin += per_pass
    return (_mix(filled) & np.uint64(0xFFFF)).astype("<u2")


def _features(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key, bands) of each document; key and bands are null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes, keys, bands = [], [], []
            for text in part.column(1).to_pylist():
                found = shingles(text)
                sizes.append(len(found))
                keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                bands.append(sketch(found).view("<i8") if len(found) else None)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_key", "bands"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(run, "doc_id long, n_shingles long, set_key binary, bands array<long>")


def _lowest(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric matrix of links, the lowest node it is connected with."""
    n = len(linked)
    lowest = np.full(n, -1)
    for start in range(n):
        if lowest[start] < 0:
            reached = np.zeros(n, bool)
            edge = np.array([start])
            while len(edge):
                reached[edge] = True
                edge = np.flatnonzero(linked[edge].any(0) & ~reached)
            lowest[reached] = start
    return lowest


def _alike(sketches: list[list[int]], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which sketches of ``left`` agree with which of ``right`` in enough coordinates?"""
    coordinates = np.array(sketches, "<i8").view("<u2")
    rows = max(1, (1 << 23) // (COORDINATES * len(right)))
    parts = [left[i : i + rows] for i in range(0, len(left), rows)]
    return np.concatenate([(coordinates[part][:, None] == coordinates[right]).sum(2) >= LEAST_AGREEING for part in parts])


def _similar(texts: list[str], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which texts of ``left`` are similar to which of ``right``, by their full sets?"""
    sets = list(map(shingles, texts))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    columns = np.cumsum(shared) - 1
    inside = shared[column]
    owners, column = owners[inside], columns[column[inside]]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    common = np.zeros((len(left), len(right)), np.int64)
    for begin in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [begin, begin + COLUMNS])
        present, rows = np.unique(owners[a:b], return_inverse=True)
        has = np.zeros((len(present), COLUMNS), np.float32)
        has[rows, column[a:b] - begin] = 1
        in_left, in_right = np.isin(present, left), np.isin(present, right)
        both = has[in_left] @ has[in_right].T
        common[np.ix_(np.searchsorted(left, present[in_left]), np.searchsorted(right, present[in_right]))] += both.astype(np.int64)
    union = sizes[left][:, None] + sizes[right] - common
    return 100 * common >= SIMILAR_PERCENT * union


def _in_tasks(members: DataFrame) -> DataFrame:
    """Deal each ``group`` of classes into its number of ``blocks``; one task for each pair of blocks.

    A class comes back once for each task that it belongs to.
    """
    placed = members.withColumn("block", F.pmod(F.xxhash64("class_id"), "blocks").cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = F.xxhash64("group", F.least("block", "other"), F.greatest("block", "other")).alias("task")
    return paired.select(task, "block", (F.col("block") != F.col("other")).alias("crossed"), "class_id")


def _compare(members: DataFrame, content: str, linked: Callable[[list, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Links (a, b) that connect whatever is ``linked`` among the members of each task.

    Members have task, block, crossed (compare blocks with each other only), class_id and the column ``content``.
    """

    def links(rows: list[tuple]) -> tuple[list[int], list[int]]:
        ids = [r[3] for r in rows]
        blocks = np.array([r[1] for r in rows])
        everyone = np.arange(len(rows))
        left, right = (np.flatnonzero(blocks == blocks.min()), np.flatnonzero(blocks != blocks.min())) if rows[0][2] else (everyone, everyone)
        if len(rows) < 2 or not len(right):
            return [], []
        matrix = np.zeros((len(rows), len(rows)), bool)
        matrix[np.ix_(left, right)] = linked([r[4] for r in rows], left, right)
        lowest = _lowest(matrix | matrix.T)
        moved = np.flatnonzero(lowest != everyone)
        return [ids[i] for i in moved], [ids[i] for i in lowest[moved]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for part in slices(batches):
            found: tuple[list[int], list[int]] = ([], [])
            for row in zip(*(c.to_pylist() for c in part.columns), strict=True):
                if rows and rows[0][0] != row[0]:
                    for own, more in zip(found, links(rows)):
                        own += more
                    rows = []
                rows.append(row)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["a", "b"])
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in links(rows)], ["a", "b"])

    dealt = members.select("task", "block", "crossed", "class_id", content).repartition("task").sortWithinPartitions("task", "class_id")
    return dealt.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept), one row for each document.

    Documents are linked when their shingle sets have a Jaccard similarity of 0.75 or more;
    ``component_id`` is the smallest id that a document reaches over links, its own
    included, and the document with that id is kept. Documents without words, null texts
    among them, are linked with nothing. Rows with a null id and words take part like any
    other, but can't name a component; alone in one, they have a null component and are kept.
    Rows that repeat an id are the same document and are marked alike.
    """
    features = stored(_features(docs), "sketches")
    classes = stored(features.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("class_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "classes")
    named = classes.where("class_id IS NOT NULL")
    banded = named.select("class_id", F.posexplode("bands").alias("band", "value"))
    # A group of near copies fills many buckets with the same members; one of them is enough.
    members = [F.min("class_id").alias("first"), F.max("class_id").alias("last"), F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("class_id")).alias("mixed")]
    buckets = banded.groupBy("band", "value").agg(*members).where("first != last")
    buckets = buckets.groupBy("first", "last", "size", "mixed").agg(F.min(F.struct("band", "value")).alias("bucket"))
    buckets = buckets.select("bucket.*", F.ceil(F.col("size") / BLOCK_SKETCHES).cast("int").alias("blocks"))
    candidates = banded.join(buckets, ["band", "value"]).select("class_id", F.xxhash64("band", "value").alias("group"), "blocks")
    # What is compared grows with the corpus, so it is never broadcast: one plan for every size.
    sketches = named.select("class_id", "bands").join(_in_tasks(candidates).hint("merge"), "class_id")
    near = components(_compare(sketches, "bands", _alike)).withColumnsRenamed({"node": "class_id", "component": "group"})

    # Blocks of a neighbourhood: few enough documents and shingles for one task to hold two.
    sized = stored(near.join(named.select("class_id", "n_shingles"), "class_id"), "neighbourhoods")
    needed = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    tasks = _in_tasks(sized.join(sized.groupBy("group").agg(needed.alias("blocks")), "group"))
    texts = docs.select(F.col("doc_id").cast("long").alias("class_id"), text_or_empty().alias("text"))
    links = _compare(texts.join(tasks.hint("merge"), "class_id"), "text", _similar)
    found = components(links)

    classed = features.select("doc_id", "n_shingles", "set_key").join(classes.select("set_key", "class_id"), "set_key", "left")
    component = F.coalesce("component", "class_id", "doc_id")
    return classed.join(found, F.col("class_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    kept = near_duplicates(docs.select("doc_id", "text")).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
