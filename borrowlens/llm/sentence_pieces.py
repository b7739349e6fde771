"""SentencePiece encoding of merge-type (BPE) models by backtracking, and decoding.

Merging pair by pair looks at a text again for each merge. This encoder goes through it
once, from left to right:

1. The longest piece is looked up at each position that is reached.
2. That piece is taken if merging it and the piece before it anew would leave both as they
   are. Merges are taken back from the end for this, the latest first; if the pieces that
   touch the boundary could ever have merged earlier, the two don't go together.
3. If not, the next shorter piece is tried. Where none fits, the position is marked as
   failed, and the piece before it has to be a shorter one. No position is tried twice.

Exactly one row of pieces has only neighbours that go together: the one that merging gives.
"""

from __future__ import annotations

import functools
import itertools
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borrowlens.llm.common import Remembered, slices, text_or_empty

MODEL_FILE = "piece_bpe_32k.model"
#: Stands for a space in pieces.
SPACE = "▁"
#: Letters of most texts in Latin script.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: What else stands between spaces.
MARKS = f"^{LETTERS}{SPACE}"


class PieceEncoder:
    """Encoder and decoder for a model file whose pieces arise by merging.

    The model must keep texts as they are (no Unicode normalisation), and pieces must have
    scores of their own. Only the pieces that merge last may share one; here those are runs
    of spaces. Anything else raises an error.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self._library = SentencePieceProcessor(model_file=path)
        model = sentencepiece_model_pb2.ModelProto.FromString(self._library.serialized_model_proto())
        normal = {p.piece: (i, p.score) for i, p in enumerate(model.pieces) if p.type == p.NORMAL}
        bytes_ = {p.piece: i for i, p in enumerate(model.pieces) if p.type == p.BYTE}
        spec = model.normalizer_spec
        if model.trainer_spec.model_type != model.trainer_spec.BPE or spec.name != "identity" or spec.remove_extra_whitespaces or not spec.escape_whitespaces or len(bytes_) != 256:
            raise ValueError(f"{path} isn't a merge-type model that keeps texts as they are")
        self._prefix = SPACE if spec.add_dummy_prefix else ""
        self._ids = {piece: i.to_bytes(4, "little") for piece, (i, _) in normal.items()}
        self._byte_ids = [bytes_[f"<0x{b:02X}>"].to_bytes(4, "little") for b in range(256)]

        lowest = min(score for _, score in normal.values())
        merged = sorted((-score, piece) for piece, (_, score) in normal.items() if len(piece) > 1)
        #: Pieces that merge after all others, leftmost first.
        self._last = {piece for score, piece in merged if -score == lowest}
        merged = [(score, piece) for score, piece in merged if piece not in self._last]
        if len({score for score, _ in merged}) < len(merged) or any(last in piece for _, piece in merged for last in self._last):
            raise ValueError(f"pieces of {path} share a score")

        letters = {letter for piece in self._ids for letter in piece}
        if not letters <= self._ids.keys():
            raise ValueError(f"{path} has letters inside of pieces only")
        self._order = dict.fromkeys(letters, -1)
        self._halves: dict[str, tuple[str, str]] = {}
        for order, (_, piece) in enumerate(merged):
            for at in range(1, len(piece)):
                left, right = piece[:at], piece[at:]
                if left in self._order and right in self._order and self.go_together(left, right):
                    self._halves[piece] = left, right
                    self._order[piece] = order
                    break
        self._shorter = {piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self._order), None) for piece in self._order}
        #: Length of the longest piece that starts with the same four letters.
        self._reach: dict[str, int] = {}
        for piece in self._order:
            self._reach[piece[:4]] = max(self._reach.get(piece[:4], 3), len(piece))
        self._pairs = Remembered(lambda pair: self.go_together(*pair))
        self._words = Remembered(self._encode_word)
        # No piece holds a space after another letter, so words merge on their own. Neither do
        # letters merge with the marks around them, if no piece holds both.
        within = lambda pattern: any(map(re.compile(pattern).search, self._ids))
        word = f"[^{SPACE}]+" if within(f"[{LETTERS}][{MARKS}]|[{MARKS}][{LETTERS}]") else f"(?:[{LETTERS}]+|[{MARKS}]+)"
        self._cut = re.compile("(?s).+" if within(f"[^{SPACE}]{SPACE}") else f"{SPACE}*{word}|{SPACE}+").findall
        self._merges_last = re.compile("|".join(map(re.escape, self._last)) or "(?!)").search

    def go_together(self, left: str, right: str) -> bool:
        """Would merging ``left + right`` anew give these two pieces?

        A merge on the left wins against an equal one across the boundary, and that one
        against an equal one on the right.
        """
        before_left = before_right = math.inf
        while True:
            across = self._order.get(left + right)
            if across is not None and across < before_left and across <= before_right:
                return False
            last_left, last_right = self._order[left], self._order[right]
            if last_left < 0 and last_right < 0:
                return True
            if last_left > last_right:
                before_left, left = last_left, self._halves[left][1]
            else:
                before_right, right = last_right, self._halves[right][0]

    def _longest_at(self, word: str, at: int) -> str:
        """The longest piece at a position before the word's end."""
        piece = word[at : at + self._reach.get(word[at : at + 4], 3)]
        while piece not in self._order:
            piece = piece[:-1]
        return piece

    def _pieces(self, word: str) -> list[str]:
        """The pieces of a word, all of whose letters occur in pieces."""
        if word in self._order:
            return [word]
        pairs, shorter, size = self._pairs, self._shorter, len(word)
        failed = bytearray(size + 1)
        taken: list[str] = []
        at, piece = 0, self._longest_at(word, 0)
        while True:
            while piece and (failed[at + len(piece)] or (taken and not pairs[taken[-1], piece])):
                piece = shorter[piece]
            if piece:
                taken.append(piece)
                at += len(piece)
                if at == size:
                    break
                piece = self._longest_at(word, at)
            else:
                failed[at] = 1
                piece = taken.pop()
                at -= len(piece)
        return self._merge_last(taken) if self._merges_last(word) else taken

    def _merge_last(self, pieces: list[str]) -> list[str]:
        """Merge what merges after everything else, leftmost first."""
        out: list[str] = []
        for piece in pieces:
            out.append(piece)
            while len(out) > 1 and out[-2] + out[-1] in self._last:
                out[-2:] = [out[-2] + out[-1]]
        return out

    def _encode_word(self, word: str) -> bytes:
        if self._order.keys() >= set(word):
            return b"".join([self._ids[piece] for piece in self._pieces(word)])
        parts = []
        for known, letters in itertools.groupby(word, self._order.__contains__):
            part = "".join(letters)
            parts += [self._ids[piece] for piece in self._pieces(part)] if known else [self._byte_ids[b] for b in part.encode()]
        return b"".join(parts)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, as the library gives them."""
        if not text:
            return np.empty(0, "<i4")
        words = self._cut(self._prefix + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self._words.__getitem__, words)), "<i4")

    def decode(self, ids: list[int]) -> str:
        """The text behind ids."""
        return self._library.decode(ids)


@functools.lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, built once per Python worker."""
    return PieceEncoder(path)


def model_file(tokenizer_dir: str | None = None) -> str:
    """Path of the model file in ``tokenizer_dir`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, token_ids): every whole text's ids, without ids for its beginning or end.

    A null text counts as empty and gives no ids. Rows are kept one for one, repeats and
    null ids included; other columns are ignored, and an empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = piece_encoder(path).encode
        for part in slices(batches):
            ids = [encode(text) for text in part.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], ["doc_id", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(run, "doc_id long, token_ids array<int>")


def decode_ids(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the text behind ``token_ids``, to the rows of ``encode_texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = piece_encoder(path).decode
        for part in slices(batches):
            ids, ends = part.column(1).values.to_numpy(), part.column(1).offsets.to_numpy()
            texts = [decode(ids[start:end].tolist()) for start, end in itertools.pairwise(ends)]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "token_ids", "decoded"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids array<int>, decoded string")
