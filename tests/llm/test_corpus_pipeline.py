"""The corpus pipeline keeps what it should and passes it on."""

from __future__ import annotations

import os
from collections import defaultdict
from itertools import accumulate

import corpus_pipeline


def test_stages_pass_documents_on(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        left.append(docs.count())
    assert left == sorted(left, reverse=True) and len(set(left)) == len(left) and left[-1] > 0.7 * left[0]
    texts = [r.text for r in docs.select("text").collect()]
    assert len(set(texts)) == len(texts)
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
    sequences = defaultdict(dict)
    for r in packed.collect():
        assert len(r.token_ids) == 4 * r.length
        sequences[r.sequence_id][r.offset] = bytes(r.token_ids)
    for pieces in sequences.values():
        ends = list(accumulate(len(pieces[at]) // 4 for at in sorted(pieces)))
        assert sorted(pieces) == [0, *ends[:-1]] and ends[-1] <= 4096
