"""Near duplicates in corpora made up for the test: shared boilerplate, chains, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from borrowlens.llm import near_dedup
from borrowlens.llm.near_dedup import near_duplicates, shingles, sketch, without_near_duplicates


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=6)) for _ in range(n)]


def groups(spark, texts: list[str]) -> list[int]:
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r.component_id for r in sorted(rows, key=lambda r: r.doc_id)]


def test_boilerplate_makes_no_neighbourhood(spark, monkeypatch):
    sizes = []
    compare = near_dedup._compare

    def counted(members, content, linked):
        if content == "text":
            sizes.append(members.groupBy("task").count().agg({"count": "max"}).first()[0] or 0)
        return compare(members, content, linked)

    monkeypatch.setattr(near_dedup, "_compare", counted)
    shared = words(0, 60)
    texts = [" ".join(shared + words(i, 60)) for i in range(1, 400)]
    copy = texts[5].rsplit(" ", 3)[0]
    assert groups(spark, [*texts, copy]) == [*range(399), 5]
    # Such texts share bands, but only the copy and its original are compared in full.
    own = [set(sketch(shingles(t)).view("<i8").tolist()) for t in texts]
    assert sum(bool(a & b) for i, a in enumerate(own) for b in own[:i]) > 399
    assert max(sizes) <= 10


def test_chains_and_blocks_equal_all_pairs(spark, monkeypatch):
    base = words(1, 440)
    chain = [" ".join(base[i * 20 : i * 20 + 200]) for i in range(12)]  # each similar to the next one only
    crowd = [" ".join([*words(2, 100), f"w{i}"]) for i in range(1300)]  # more than a block of either kind
    texts = [*chain, *crowd, *(" ".join(words(i, 40)) for i in range(12, 42))]
    sets = [set(shingles(t).tolist()) for t in texts[:12]]
    assert all(100 * len(a & b) >= 75 * len(a | b) for a, b in zip(sets, sets[1:])) and not sets[0] & sets[-1]
    assert groups(spark, texts) == [0] * 12 + [12] * 1300 + list(range(1312, 1342))


def test_sketches_of_similar_sets_agree():
    pick = np.random.default_rng(0)
    for size in (4, 40, 4000):
        for _ in range(100):
            items = pick.integers(0, 1 << 63, size * 5 // 4 + size % 4, dtype=np.uint64)
            common = len(items) * 3 // 4
            assert (sketch(items) == sketch(items[: common + 1])).sum() >= near_dedup.LEAST_AGREEING


def test_odd_rows_and_columns(spark):
    rows = [(1, "a b c d e f"), (2, "A b  c d e f"), (3, None), (4, ""), (5, " \t"), (6, "a"), (7, "A"), (7, "A"), (None, "b"), (None, "a b c d e f")]
    docs = spark.createDataFrame([(*r, 9, "own") for r in rows], "doc_id long, text string, component_id int, class_id string")
    got = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=repr)
    want = [(1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (4, 0, 4, True), (5, 0, 5, True), (6, 1, 6, True), (7, 1, 6, False), (7, 1, 6, False), (None, 1, None, True), (None, 2, 1, False)]
    assert got == sorted(want, key=repr)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= {1, 3, 4, 5, 6}
    assert near_duplicates(docs.limit(0)).count() == without_near_duplicates(docs.limit(0)).count() == 0
