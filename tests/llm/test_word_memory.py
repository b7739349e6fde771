"""What workers remember of words stays within its size, whatever the texts are like."""

from __future__ import annotations

import random

from borrowlens.llm.common import LARGE, Remembered, WordIds
from borrowlens.llm.word_codec import text_encoder, vocabulary_file


def words(n: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghijklmnop", k=9)) for _ in range(n)]


def code(seed: int) -> str:
    """A made-up text with indented lines."""
    return "\n".join("    " * (i % 4 + 1) + w for i, w in enumerate(words(200, seed)))


def test_indented_texts_and_texts_without_spaces_stay_small():
    encoded = []
    ids = WordIds(lambda ws: encoded.extend(ws) or [w.encode() for w in ws], most_bytes=1 << 20)
    for seed in range(300):
        text = code(seed)
        assert ids([text, text]) == [text.encode()] * 2
        assert ids.held_bytes <= 1 << 20
        long = "".join(words(2000, seed))
        assert ids([long]) == [long.encode()] and ids.held_bytes <= 1 << 20
    assert max(map(len, (w for w in encoded if "\n" in w))) < 40


def test_remembered_values_stay_small():
    calls = []
    lengths = Remembered(lambda w: calls.append(w) or len(w), most_bytes=100_000)
    assert lengths["one"] == lengths["one"] == 3 and calls == ["one"]
    for word in words(5000, 1):
        assert lengths[word] == 9 and lengths.held_bytes <= 100_000
    assert lengths["x" * 2 * LARGE] == 2 * LARGE and "x" * 2 * LARGE not in lengths


def test_ids_of_indented_texts_equal_the_library():
    from tokenizers import Tokenizer

    path = vocabulary_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    encode = text_encoder(path, True)
    for text in (code(1), "a  b", "  a", "a  ", " \n  b \n\n c", "\t  x   y"):
        ids = library.encode(text, add_special_tokens=False).ids
        assert [int.from_bytes(encode(text)[i : i + 4], "little") for i in range(0, 4 * len(ids), 4)] == ids
