"""URL rules as a cascade of Bloom filters.

A rule names a host and the start of a path. A URL has few keys that a rule could match:
its host and parent domains, each with the path prefixes of the lengths that rules have.
The distinct keys of all URLs are the complete universe of what will ever be asked. The
first filter holds the listed keys; the second holds the unlisted keys of the universe
that the first lets through by mistake; the third the listed keys that the second lets
through, and so on until no mistake is left. The first level that rejects a key then gives
its exact answer, and judging URLs needs no join with the rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borrowlens.llm.common import stored

HASHES = 7
#: Share of unlisted keys that a level lets through at most.
MISTAKES = 0.01
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keys(host: Column, path: Column, labels: int, lengths: list[int]) -> Column:
    """Hashed keys of a URL, longest host and then longest path first."""
    parts = F.split(host, "[.]")
    n = F.least(F.size(parts), F.lit(labels))
    domains = F.transform(F.sequence(n, F.lit(1), F.lit(-1)), lambda i: F.array_join(F.slice(parts, -i, i), "."))
    prefixes = F.array_compact(F.array(*(F.when(F.char_length(path) >= k, F.substring(path, 1, k)) for k in sorted(lengths, reverse=True))))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(prefixes, lambda p: F.concat(d, p))))
    return F.transform(keys, lambda k: F.struct(k.alias("key"), F.xxhash64(k).alias("first"), F.xxhash64(k, F.lit(1)).alias("second")))


def _places(first: np.ndarray, second: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
    """Bit positions of each key in one level, from its 128 bits of hash."""
    first, second = first.astype(np.uint64), second.astype(np.uint64) | np.uint64(1)
    for i in range(level * HASHES, (level + 1) * HASHES):
        mixed = first + np.uint64(i) * second
        mixed ^= mixed >> np.uint64(29)
        yield (mixed * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(20)) % np.uint64(bits)


def _passes(filters: list[np.ndarray], level: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    words = filters[level]
    out = np.ones(len(first), bool)
    for at in _places(first, second, level, 64 * len(words)):
        out &= (words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
    return out


def contains(filters: list[np.ndarray], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Exact membership of keys of the universe: odd levels hold listed keys, even ones mistakes."""
    answer, asked = np.zeros(len(first), bool), np.arange(len(first))
    for level in range(len(filters)):
        asked = asked[_passes(filters, level, first[asked], second[asked])]
        answer[asked] = level % 2 == 0
    return answer


def _let_through(filters: list[np.ndarray], level: int) -> Callable[..., Column]:
    """A column function of both hashes: does the level let the key through?"""

    @F.pandas_udf("boolean")
    def passes(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(_passes(filters, level, first.to_numpy(), second.to_numpy()))

    return passes


def filter_words(inside: int, outside: int) -> int:
    """Size, in 64-bit words, of a filter that lets through fewer of the keys outside than it holds inside."""
    share = min(MISTAKES, inside / (2 * max(outside, 1)))
    bits_per_key = -HASHES / math.log(1 - share ** (1 / HASHES))
    return max(16, math.ceil(inside * bits_per_key / 64))


def build_cascade(keys: DataFrame, most_keys: int) -> list[np.ndarray]:
    """Filters, as arrays of 64-bit words, over distinct keys with columns first, second and listed.

    At most ``most_keys`` keys may be listed, which bounds what is sent to every executor; a
    longer list raises an error. Later levels hold fewer keys than the list, however many
    keys the universe has.
    """
    filters: list[np.ndarray] = []
    inside, outside = keys.where("listed"), keys.where(~F.col("listed"))
    others = None
    while size := inside.count():
        if not filters and size > most_keys:
            raise ValueError(f"{size} listed keys; the limit is {most_keys}")
        others = outside.count() if others is None else others
        level, words = len(filters), filter_words(size, others)

        def bits(batches: Iterator[pa.RecordBatch], level: int = level, words: int = words) -> Iterator[pa.RecordBatch]:
            own = np.zeros(64 * words, bool)
            for batch in batches:
                for at in _places(batch.column(0).to_numpy(), batch.column(1).to_numpy(), level, 64 * words):
                    own[at] = True
            packed = np.packbits(own, bitorder="little").view("<i8")
            used = np.flatnonzero(packed)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(packed[used])], ["word", "bits"])

        filled = inside.select("first", "second").mapInArrow(bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits")).collect()
        array = np.zeros(words, np.int64)
        for word, value in filled:
            array[word] = value
        filters.append(array.view(np.uint64))

        inside, outside, others = outside.where(_let_through(filters[:], level)("first", "second")), inside, size
    return filters


def judge_urls(urls: DataFrame, rules: list[tuple[str, str, str]], otherwise: str = "allow", most_keys: int = 50_000_000) -> DataFrame:
    """Add host, path, rule and verdict to a table with a column ``url``.

    ``rules`` are (verdict, host, start of path) with verdict ``allow`` or ``block``. A rule
    fits its host and all subdomains; of several, the one with the longest host and then the
    longest path wins. Without a fitting rule, ``rule`` is null and the verdict is
    ``otherwise``. A URL that is null or has no ``://`` has an empty host and path.
    Columns of these names in ``urls`` are replaced.
    """
    lengths = sorted({len(path) for _, _, path in rules})
    labels = max((host.count(".") + 1 for _, host, _ in rules), default=1)
    split = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    if not rules:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    keys = _keys(F.col("host"), F.col("path"), labels, lengths)
    listed = urls.sparkSession.createDataFrame([(host + path, verdict) for verdict, host, path in rules], "key string, verdict string")
    asked = split.select(F.explode(keys).alias("k")).select("k.*", F.lit(None).cast("string").alias("verdict"))
    named = listed.select("key", F.xxhash64("key").alias("first"), F.xxhash64("key", F.lit(1)).alias("second"), "verdict")
    universe = stored(asked.unionByName(named).groupBy("first", "second").agg(F.max("verdict").alias("verdict")), "url-keys")
    verdicts = ["allow", "block"]
    cascades = [build_cascade(universe.select("first", "second", F.coalesce(F.col("verdict") == v, F.lit(False)).alias("listed")), most_keys) for v in verdicts]
    shared = urls.sparkSession.sparkContext.broadcast(cascades)

    @F.pandas_udf("int")
    def winner(first: pd.Series, second: pd.Series) -> pd.Series:
        """Twice the place of the first listed key, plus 1 if it blocks; -1 without one."""
        sizes = first.map(len).to_numpy()
        if not sizes.sum():
            return pd.Series(np.full(len(first), -1, np.int32))
        flat = [np.concatenate(column.to_list()).astype(np.int64) for column in (first, second)]
        allow, block = (contains(filters, *flat) for filters in shared.value)
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out = np.full(len(sizes), -1, np.int32)
        hits = np.flatnonzero(allow | block)[::-1]
        out[row[hits]] = 2 * place[hits] + block[hits]
        return pd.Series(out)

    # Spark would copy the function into filters on the verdict, where it can't run it.
    winner = winner.asNondeterministic()
    won = F.col("winner")
    return (
        split.withColumn("url_keys", keys)
        .withColumn("winner", winner("url_keys.first", "url_keys.second"))
        .withColumn("rule", F.when(won >= 0, F.get(F.col("url_keys.key"), F.shiftright(won, 1))))
        .withColumn("verdict", F.when(won < 0, otherwise).when(won % 2 == 1, "block").otherwise("allow"))
        .drop("url_keys", "winner")
    )
