"""Whitening against numpy's eigenvectors, and vectors that can't be whitened."""

from __future__ import annotations

import math

import numpy as np
import pytest

from borrowlens.llm import queries
from borrowlens.llm.whitening import principal_components, whiten_embeddings
from tests_data import FOLDERS, read

SCHEMA = "vec_id long, embedding array<float>, component string"


@pytest.mark.parametrize(("size", "rank"), [(64, 64), (30, 7), (5, 5), (1, 1), (6, 0)])
def test_components_of_a_matrix(size, rank):
    random = np.random.default_rng(size)
    factor = random.normal(size=(size, rank)) * np.logspace(0, -3, rank)
    components, values = principal_components(factor @ factor.T)
    assert len(values) == rank and np.allclose(components.T @ components, np.eye(rank), atol=1e-12)
    assert np.allclose(values, np.linalg.eigvalsh(factor @ factor.T)[::-1][:rank], rtol=1e-9, atol=1e-14)
    assert np.allclose(components * values @ components.T, factor @ factor.T, atol=1e-12)


@pytest.mark.parametrize("folder", FOLDERS)
def test_whole_tables_match_numpy(spark, folder):
    rows = [(i, v) for i, v in read(folder, "embeddings", "vec_id, embedding") if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    x = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = (x - sums / n) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    got = {(r.vec_id, r.component): r for r in queries.whiten_embedding_table(spark, folder).collect()}
    assert len(got) == 4 * len(rows)
    found = np.array([[got[i, c].whitened for c in (1, 2, 3, 4)] for i, _ in rows])
    assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-9)
    deviations = ((n * x - sums) ** 2).sum(1).tolist()
    for (i, _), deviation in zip(rows, deviations):
        for c in (1, 2, 3, 4):
            r = got[i, c]
            assert (r.n, r.deviation) == (n, deviation) and abs(r.explained - values[-c] / values.sum()) < 1e-9 and r.identity_error < 1e-9


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 0.0]), (4, None), (5, []), (6, [nan, 1.0]), (7, [1.0, -inf]), (8, [None, 1.0]), (None, [0.0, -0.0])]
    table = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)
    got = sorted((r.vec_id or 0, r.component, r.n, int(r.deviation), round(r.whitened**2, 9), r.explained) for r in whiten_embeddings(table).collect())
    # Grid vectors 0, 256 and 128 count once each; their variance is 128 ** 2 * 2 / 3, all of it in one direction.
    far, mid = (1, 3, 384**2, 1.5, 1.0), (1, 3, 0, 0.0, 1.0)
    assert got == [(0, *far), (1, *far), (2, *far), (2, *far), (3, *mid)]


def test_very_large_entries_stay_exact(spark):
    table = spark.createDataFrame([(i, [float(v), 1.0], "") for i, v in enumerate((2**40, -(2**40), 3))], SCHEMA)
    grid = [2**48, -(2**48), 768]
    assert {r.vec_id: int(r.deviation) for r in whiten_embeddings(table).collect()} == {i: (3 * g - sum(grid)) ** 2 for i, g in enumerate(grid)}


def test_tables_without_variance_give_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "own")] * 3 + [(2, None, "own")], SCHEMA)
    for rows in (table, table.limit(0), table.where("vec_id = 2")):
        found = whiten_embeddings(rows)
        assert found.count() == 0 and found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whiten_embeddings(spark.createDataFrame([(1, [1.0], ""), (2, [1.0, 2.0], "")], SCHEMA))
