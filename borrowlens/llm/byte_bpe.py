"""Byte-level BPE by a segment tree, with token ranks from a public rank file.

Each match of the split pattern is merged on its own: again and again the adjacent pair
of lowest rank is joined, the leftmost one on a tie. A segment tree over the byte
positions holds at each node the lowest pair below it, so its root names the next merge,
and a merge updates only the paths above the joined pair and its live neighbour. The
trees of many distinct pieces are kept side by side in arrays and advance together.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borrowlens.llm.common import WordIds, slices, text_or_empty

#: Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
NONE = np.int64(1) << 40
CELLS = 1 << 19


class ByteBpe:
    """Encoder and decoder for one rank file (lines of base64 bytes and rank)."""

    def __init__(self, path: str):
        import regex

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.pieces_of = regex.compile(SPLIT_PATTERN).findall
        self.token_bytes = {i: t for t, i in ranks.items()}
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            (ranks[t[:i]] << 32) | ranks[t[i:]]: rank
            for t, rank in ranks.items()
            for i in range(1, len(t))
            if t[:i] in ranks and t[i:] in ranks
        }
        self._pair_keys = np.array(sorted(pairs), np.int64)
        self._pair_ranks = np.array([pairs[k] for k in self._pair_keys.tolist()], np.int64)
        self.word_ids = WordIds(self.encode_words)

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, ``NONE`` where there is no such token or no right side."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        return np.where((right >= 0) & (self._pair_keys[at] == keys), self._pair_ranks[at], NONE)

    def _merge_side_by_side(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Ids of pieces of at most ``width`` bytes (a power of two), as 32-bit little-endian."""
        n = len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        places = np.arange(width)
        inside = places < sizes[:, None]
        # One more column stands for "no neighbour" on either side.
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width] = np.where(inside, self._byte_ids[raw], -1)
        after = np.where(places + 1 < sizes[:, None], places + 1, width)
        after = np.hstack([after, np.full((n, 1), width)])
        before = np.tile(np.concatenate([[width], places[:-1], [width]]), (n, 1))
        ranks = self._pair_rank(ids[:, :width].ravel(), np.take_along_axis(ids, after[:, :width], 1).ravel()).reshape(n, width)
        tree = [np.where(inside & (ranks < NONE), ranks * width + places, NONE)]
        while tree[-1].shape[1] > 1:
            tree.append(np.minimum(tree[-1][:, ::2], tree[-1][:, 1::2]))

        def update(rows: np.ndarray, at: np.ndarray, rank: np.ndarray) -> None:
            tree[0][rows, at] = np.where(rank < NONE, rank * width + at, NONE)
            for below, level in zip(tree, tree[1:]):
                at = at >> 1
                level[rows, at] = np.minimum(below[rows, 2 * at], below[rows, 2 * at + 1])

        while len(rows := np.flatnonzero(tree[-1][:, 0] < NONE)):
            lowest = tree[-1][rows, 0]
            left, merged = lowest % width, lowest // width
            right = after[rows, left]
            following = after[rows, right]
            ids[rows, left], ids[rows, right] = merged, -1
            after[rows, left], before[rows, following] = following, left
            update(rows, right, np.full(len(rows), NONE))
            update(rows, left, self._pair_rank(merged, ids[rows, following]))
            previous = before[rows, left]
            some = previous < width
            rows, previous, merged = rows[some], previous[some], merged[some]
            update(rows, previous, self._pair_rank(ids[rows, previous], merged))
        live = ids[:, :width] >= 0
        flat = ids[:, :width][live].astype("<u4").tobytes()
        ends = (np.cumsum(live.sum(1)) * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, merged by pair rank; pieces of similar length go together."""
        widths = [1 << max(0, len(p) - 1).bit_length() for p in pieces]
        order = sorted(range(len(pieces)), key=widths.__getitem__)
        out: list[bytes] = [b""] * len(pieces)
        start = 0
        while start < len(order):
            width = widths[order[start]]
            stop = start
            while stop < len(order) and widths[order[stop]] == width and (stop - start) * width < CELLS:
                stop += 1
            group = order[start:stop]
            for i, ids in zip(group, self._merge_side_by_side([pieces[i] for i in group], width)):
                out[i] = ids
            start = stop
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each string, every match of the split pattern merged separately."""
        cut = [[p.encode() for p in self.pieces_of(w)] for w in words]
        distinct = list(set().union(*cut))
        ids = dict(zip(distinct, self.merge(distinct)))
        return [b"".join(map(ids.__getitem__, pieces)) for pieces in cut]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return self.word_ids(texts)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that a text's ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def codec(path: str) -> ByteBpe:
    """The codec of a rank file, built once per Python worker."""
    return ByteBpe(path)


def rank_file(tokenizer_dir: str | None = None) -> str:
    """Path of the rank file in ``tokenizer_dir`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, token_ids): every text's ids as little-endian unsigned 32-bit integers.

    A null text counts as empty and gives no ids; rows are kept one for one, repeats and
    null ids included, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ids = codec(path).encode(part.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(run, "doc_id long, token_ids binary")


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded`` (the bytes behind ``token_ids``) to the rows of ``encode_texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            decoded = [codec(path).decode(ids) for ids in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], ["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids binary, decoded binary")
