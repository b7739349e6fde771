"""Word-by-word ids against the library's ids of the whole text."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from borrowlens.llm.word_codec import text_encoder, vocabulary_file

# Made up for the test: pieces at which words, marks and white space meet in odd ways.
PIECES = ["Hello", "naïve", "Ünï", "ÿ", "ß", "É", "I'm", "'s", "<|endoftext|>", "12", "3a", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", ".", ",", "!?", "|", "́", "İ", "ª", "漢字", "🙂", "-"]


@pytest.mark.parametrize(("name", "spaces"), [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_ids_equal_those_of_the_whole_text(name, spaces):
    path = vocabulary_file(name)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    encode = text_encoder(path, spaces)

    @settings(max_examples=3000, deadline=None)
    @given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
    def check(text):
        assert np.frombuffer(encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids

    check()
