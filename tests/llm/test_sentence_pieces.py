"""Backtracking against the library's merging, and texts that no table would hold."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from borrowlens.llm import queries
from borrowlens.llm.sentence_pieces import decode_ids, encode_texts, model_file, piece_encoder
from tests_data import FOLDERS, read

# Made up for the test: letters that merge in many ways, unknown ones, and runs of spaces.
PIECES = ["a", "e", "t", "th", "he", "in", "s", "ing", " ", "  ", " " * 15, " " * 17, "▁", "\n", "\t", "\0", "é", "日本", "🙂", "==", "-", "--", "10", "0", ".", "<s>", "<0x41>", "​"]


def test_ids_equal_those_of_the_library():
    library = SentencePieceProcessor(model_file=model_file())
    encoder = piece_encoder(model_file())

    @settings(max_examples=5000, deadline=None)
    @given(st.lists(st.sampled_from(PIECES), max_size=20).map("".join))
    def check(text):
        ids = encoder.encode(text).tolist()
        assert ids == library.encode(text)
        assert encoder.decode(ids) == text.replace("▁", " ")

    check()


@pytest.mark.parametrize("folder", FOLDERS)
def test_whole_tables_match_the_library(spark, folder):
    library = SentencePieceProcessor(model_file=model_file())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for doc_id, text in read(folder, "documents", "doc_id, text"):
        ids = library.encode(text or "")
        want.append((doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))))
    assert sorted(map(tuple, queries.sentence_piece_round_trip(spark, folder).collect()), key=repr) == sorted(want, key=repr)


def test_odd_rows_and_columns(spark):
    long = "naïve " * 50_000 + "x" * 100_000
    rows = [(1, "to be", 5), (1, "to be", 5), (None, "to be", 5), (2, None, 5), (3, "", 5), (4, long, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    got = {(r.doc_id, r.decoded) for r in decode_ids(encode_texts(docs, model_file()), model_file()).collect()}
    assert got == {(1, "to be"), (None, "to be"), (2, ""), (3, ""), (4, long)}
    assert encode_texts(docs, model_file()).count() == len(rows)
    assert decode_ids(encode_texts(docs.limit(0), model_file()), model_file()).count() == 0
