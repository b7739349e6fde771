"""Helpers shared by the operators of this package."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from borrowlens import session

SLICE_ROWS = 256


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint folder and read it back.

    Later steps then start from stored rows: a lost executor costs no recomputation of
    what came before, and values that depend on how rows were dealt out stay fixed.
    """
    path = session.fresh_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of a few rows, so that working memory follows the texts in hand."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def numbered(df: DataFrame, group: list[str], order: list[str], into: str, name: str, few_groups: bool = True) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in ``order``, and store the result.

    One range exchange sorts the rows by group and order, so a hot group spreads over many
    partitions. A group's rows lie side by side there: its number of spans is bounded by the
    number of partitions, and adding up span sizes turns places in a partition into numbers.
    Equal rows get numbers in any order; null sorts first and forms a group like any value.
    The spans are broadcast, unless ``few_groups`` is false because groups grow with the data.
    """
    keys = [*group, *order]
    row, part, place = f"{into}_row", f"{into}_part", f"{into}_place"
    sorted_rows = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(row, F.monotonically_increasing_id())
    rows = stored(sorted_rows, name).withColumn(part, F.shiftright(row, 33)).withColumn(place, F.col(row).bitwiseAND((1 << 33) - 1)).drop(row)
    spans = rows.groupBy(*group, part).agg(F.min(place).alias("first_place"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(*(F.col(g).alias(f"span_{g}") for g in group), F.col(part).alias("span_part"), (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first_place")).alias("shift"))
    same = F.col(part) == F.col("span_part")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"span_{g}"))
    return rows.join(F.broadcast(spans) if few_groups else spans, same).select(*df.columns, (F.col(place) + F.col("shift")).alias(into))


#: Bytes of a key and its value; larger ones aren't remembered.
LARGE = 1024


def memory_of(key, value) -> int:
    """Bytes that an entry takes in a dictionary."""
    return 100 + sys.getsizeof(key) + sys.getsizeof(value)


class Remembered(dict):
    """Values of a function, remembered up to ``most_bytes`` of memory; then all are forgotten.

    What is large by itself is computed again each time.
    """

    def __init__(self, function: Callable, most_bytes: int = 128 << 20):
        self._function = function
        self._most_bytes = most_bytes
        self.held_bytes = 0

    def __missing__(self, key):
        value = self._function(key)
        size = memory_of(key, value)
        if size <= LARGE:
            if self.held_bytes + size > self._most_bytes:
                self.clear()
                self.held_bytes = 0
            self[key] = value
            self.held_bytes += size
        return value


LONG_RUN = re.compile(r"\s (?!\S)").search
SPACE_BEFORE_WORD = re.compile(r" (?=\S)").split


def cut_at_spaces(text: str) -> tuple[str, list[str]]:
    """The start of a text and the words after it, each of which follows a single space.

    Byte-level vocabularies encode a word together with the space before it, so a text's ids
    are those of its parts in a row. Of a longer run of white space, all but the last space
    stays with the word before it.
    """
    first, *rest = SPACE_BEFORE_WORD(text) if LONG_RUN(text) else text.split(" ")
    return first, rest


class WordIds:
    """Token ids of texts, put together from the ids of their space-separated words.

    Each distinct word is encoded once, many at a time, and remembered, in ``most_bytes`` of
    memory at most. ``encode_words`` maps a list of strings to a list of ids as bytes. When
    half of the memory is used, words not met since the last time are forgotten. Long words,
    such as texts in scripts without spaces, are encoded anew each time.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], most_bytes: int = 128 << 20):
        self._encode_words = encode_words
        self._most_bytes = most_bytes
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._size = self._older_size = 0

    @property
    def held_bytes(self) -> int:
        """Memory in use between calls."""
        return self._size + self._older_size

    @staticmethod
    def _cut(text: str) -> list[str]:
        """Keys of a text's words; a key that starts with a space stands for text with none before it."""
        first, rest = cut_at_spaces(text)
        return [" " + first, *rest]

    def __call__(self, texts: list[str]) -> list[bytes]:
        cut = [self._cut(t) for t in texts]
        missing = set().union(*cut) - self._known.keys()
        again = missing & self._older.keys()
        added = {k: self._older[k] for k in again}
        missing = list(missing - again)
        plain = [k[1:] if k[:1] == " " else " " + k for k in missing]
        added.update(zip(missing, self._encode_words(plain), strict=True))
        self._known.update(added)
        out = [b"".join(map(self._known.__getitem__, keys)) for keys in cut]
        self._keep(added)
        return out

    def _keep(self, added: dict[str, bytes]) -> None:
        """Account for words just added; start anew with them where they would take more than half of the memory."""
        sizes = {key: memory_of(key, ids) for key, ids in added.items()}
        for key in [key for key, size in sizes.items() if size > LARGE]:
            del self._known[key], sizes[key]
        size = sum(sizes.values())
        if 2 * (self._size + size) > self._most_bytes:
            for key in sizes:
                del self._known[key]
            self._older, self._older_size = self._known, self._size
            fits = 2 * size <= self._most_bytes
            self._known, self._size = ({key: added[key] for key in sizes}, size) if fits else ({}, 0)
        else:
            self._size += size
