"""The manifest against trees that are built level by level in plain Python."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from borrowlens.llm import queries
from borrowlens.llm.manifest import FIELDS, OpenTree, build_manifest, folded_root
from tests_data import FOLDERS, read

DOCS = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and for each leaf the siblings to its left and right on every level."""
    witnesses, below, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for own in run:
                for i in below[own]:
                    witnesses[i].append(([nodes[j] for j in run if j < own], [nodes[j] for j in run if j > own]))
        nodes, below = [digest(*(nodes[j] for j in run)) for run in runs], [[i for j in run for i in below[j]] for run in runs]
    return nodes[0], witnesses


def plain_manifest(rows: list[tuple], copies: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof, folded root) by the definition."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    order = {s: sorted((i for i, r in enumerate(rows) if r[1] == s), key=lambda i: (rows[i][0] is not None, rows[i][0], leaf(rows[i]))) for s in sources}
    trees = {s: plain_tree([leaf(rows[i]) for i in order[s]]) for s in sources}
    root, above = plain_tree([trees[s][0] for s in sources])
    out = []
    for source, upper in zip(sources, above):
        subroot, witnesses = trees[source]
        for i, lower in zip(order[source], witnesses):
            node = leaf(copies[i])
            for before, after in lower + upper:
                node = digest(*before, node, *after)
            proof = digest(*(d for before, after in lower + upper for d in before + after))
            out.append((rows[i][0], leaf(rows[i]), subroot, root, proof, node))
    return out


@pytest.mark.parametrize("n", [1, 2, 3, 4, 9, 10, 27, 28, 100])
def test_appending_gives_the_same_tree(n):
    leaves = [digest(str(i)) for i in range(n)]
    tree = OpenTree()
    for one in leaves:
        tree.append(bytes.fromhex(one))
    root, witnesses = plain_tree(leaves)
    assert tree.root().hex() == root
    assert [[(b.hex(), a.hex()) for b, a in w] for w in tree.witnesses] == [[("".join(b), "".join(a)) for b, a in w] for w in witnesses]


@pytest.mark.parametrize("folder", FOLDERS)
def test_tampered_copies_are_found(spark, folder):
    rows = read(folder, "documents", ", ".join(FIELDS))
    tampered = [r[-1] is not None and zlib.crc32(str(r[0]).encode()) % 2 == 0 for r in rows]
    copies = [(*r[:-1], r[-1].replace("\n", "")) if t else r for r, t in zip(rows, tampered)]
    want = [(*r, r[-1] == r[3]) for r in plain_manifest(rows, copies)]
    got = list(map(tuple, queries.verify_tampered_copies(spark, folder).collect()))
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r[-1] for r in got} == {True, False}


def test_blocks_join_into_one_tree_and_odd_rows_have_a_place(spark):
    rows = [(i, "hot", "en", 1, f"text {i}") for i in range(1500)] + [(i, f"s{i}", None, None, "") for i in range(300)]
    rows += [(7, None, None, None, None), (None, "", "de", 2, "ä\n"), (None, "hot", "en", 1, "x"), (3, "hot", "en", 1, "text 3"), (3, "hot", "en", 1, "other")]
    docs = spark.createDataFrame([(*r, "own") for r in rows], f"{DOCS}, witness string")
    found = build_manifest(docs).withColumn("folded", folded_root(F.col("leaf"), F.col("witness")))
    got = [(r.doc_id, r.leaf, r.subroot, r.root) for r in found.collect()]
    assert sorted(got, key=repr) == sorted((r[:4] for r in plain_manifest(rows, rows)), key=repr)
    assert found.where("folded != root").count() == 0
    assert build_manifest(docs.limit(0)).count() == 0
