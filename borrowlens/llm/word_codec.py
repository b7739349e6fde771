"""Token ids of whole texts from vocabulary files of the ``tokenizers`` library."""

from __future__ import annotations

import functools
import os
import re

import numpy as np

from borrowlens.llm.common import Remembered, cut_at_spaces

#: A word of Latin letters, perhaps with punctuation after it. Both vocabularies encode the two
#: parts separately, and no letter among these is changed by Unicode normalisation.
PLAIN_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)").fullmatch
#: The characters that stand for bytes in byte-level vocabularies, where they aren't the same as in Latin-1.
BYTE_CHARACTERS = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}
SPACE = chr(BYTE_CHARACTERS[ord(" ")])
#: Memory for words in each worker.
WORD_BYTES = 160 << 20


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Path of a vocabulary file in ``tokenizer_dir`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encoder of texts to little-endian unsigned 32-bit ids, equal to the library's for the whole text.

    ``spaces`` says whether the vocabulary keeps white space and capitals. A text's ids are
    its words' ids in a row, so each distinct word is encoded once. Plain words go straight
    to the vocabulary's merge model; all others take the library's whole way. Strings of
    special tokens in a text are ordinary text.
    """

    def __init__(self, path: str, spaces: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._merge = self._tokenizer.model.tokenize
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._spaces = spaces
        self._id_bytes = [i.to_bytes(4, "little") for i in range(self.vocabulary_size)]
        self._words = Remembered(self._encode_spaced if spaces else self._encode_word, WORD_BYTES)

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_letters(self, letters: str) -> bytes:
        if letters.isascii():
            characters = letters.replace(" ", SPACE)
        else:
            characters = letters.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return b"".join([self._id_bytes[token.id] for token in self._merge(characters)])

    def _encode_word(self, word: str) -> bytes:
        plain = PLAIN_WORD(word)
        if not plain:
            return self._encode_whole(word)
        letters, marks = plain.groups()
        known = letters if self._spaces else letters.lower()
        if known == word or (self._spaces and known[0] != " "):
            ids = self._encode_letters(known)
        else:
            ids = self._words[known.removeprefix(" ")]
        return ids + self._marks(marks) if marks else ids

    @functools.lru_cache(maxsize=1000)
    def _marks(self, marks: str) -> bytes:
        return self._encode_whole(marks)

    def _encode_spaced(self, word: str) -> bytes:
        return self._encode_word(" " + word)

    def __call__(self, text: str) -> bytes:
        if not self._spaces:
            return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))
        first, rest = cut_at_spaces(text)
        return self._encode_word(first) + b"".join(map(self._words.__getitem__, rest))


@functools.lru_cache(maxsize=2)
def text_encoder(path: str, spaces: bool) -> TextEncoder:
    """The encoder of a vocabulary file, built once per Python worker."""
    return TextEncoder(path, spaces)
