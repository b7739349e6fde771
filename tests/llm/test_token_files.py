"""Token files: rows by number without a copy, and vocabularies of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from borrowlens.llm import token_files
from borrowlens.llm.token_files import SEQUENCE, TokenRows, read_documents, write_token_files
from borrowlens.llm.word_codec import vocabulary_file


def test_rows_are_read_from_the_mapped_file(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i} " * 3000) for i in range(40)], "doc_id long, text string").coalesce(1)
    files = write_token_files(docs, str(tmp_path), vocabulary_file("byte_bpe_50k.json"), 2)
    documents = sorted(read_documents(spark, files).collect(), key=lambda r: r.start)
    begin = 0
    for path, tokens in files:
        stream = np.frombuffer(b"".join(r.token_ids for r in documents), "<u4")[begin : begin + tokens]
        begin += tokens
        rows = TokenRows(path)
        assert len(rows) == -(-tokens // SEQUENCE)
        before = pa.total_allocated_bytes()
        for row in reversed(range(len(rows))):
            ids, mask = rows[row]
            own = stream[row * SEQUENCE : (row + 1) * SEQUENCE]
            assert ids[: len(own)].tolist() == own.tolist() and len(ids) == SEQUENCE
            assert not ids.flags.owndata and not ids.flags.writeable and mask.true_count == len(own)
        assert pa.total_allocated_bytes() == before


def test_ids_of_large_vocabularies_are_kept(spark, tmp_path):
    assert [token_files.id_type(n) for n in (50_257, 65_536, 65_537)] == ["<u2", "<u2", "<u4"]
    docs = spark.createDataFrame([(1, "to be"), (2, None)], "doc_id long, text string")
    files = write_token_files(docs, str(tmp_path), vocabulary_file("byte_bpe_50k.json"), 70_000)
    last = {r.doc_id: np.frombuffer(r.token_ids, "<u4")[-1] for r in read_documents(spark, files).collect()}
    assert last == {1: 70_000, 2: 70_000}


def test_odd_rows_and_columns(spark, tmp_path):
    rows = [(None, "a"), (1, "a"), (1, "a"), (2, None), (3, "word " * 100_000)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, start int")
    vocabulary = vocabulary_file("byte_bpe_50k.json")
    found = read_documents(spark, write_token_files(docs, str(tmp_path / "odd"), vocabulary, 2)).collect()
    assert sorted((r.doc_id or 0, min(len(r.token_ids), 12)) for r in found) == [(0, 8), (1, 8), (1, 8), (2, 4), (3, 12)]
    assert read_documents(spark, write_token_files(docs.limit(0), str(tmp_path / "none"), vocabulary, 2)).count() == 0
