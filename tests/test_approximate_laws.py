"""Approximate quartiles on the real columns stay within the allowed rank error."""

from __future__ import annotations

import bisect
import math

import pytest

from borrowlens import spec
from borrowlens.plans import borrower_queries, preparation_queries
from borrowlens.sources.tables import prediction_history
from tests.conftest import table_dir


def _within_rank_error(values, q, p):
    """q is a value of ``values`` whose rank range meets |r - p*n| <= 0.01*n + 1."""
    ordered = sorted(values)
    n = len(ordered)
    lo = bisect.bisect_left(ordered, q) + 1
    hi = bisect.bisect_right(ordered, q)
    if lo > hi:
        return False
    target = p * n
    nearest = min(max(target, lo), hi)
    return abs(nearest - target) <= 0.01 * n + 1


def _column_values(spark, folder, column):
    df = borrower_queries.coerce_dirty_numbers_query(spark, folder) if column in spec.DIRTY_NUMBER_COLUMNS else None
    if df is None:
        from borrowlens.sources.tables import borrower_records

        df = borrower_records(spark, folder)
    vals = [r[0] for r in df.select(df[column].cast("double")).collect()]
    return [v for v in vals if v is not None and not math.isnan(v)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_rank_error(spark, folder):
    path = table_dir(folder)
    rows = {r["column_name"]: r for r in borrower_queries.approx_quartiles_query(spark, path).collect()}
    for column in spec.NUMERIC_COLUMNS:
        values = _column_values(spark, path, column)
        r = rows[column]
        assert r["n_values"] == len(values)
        assert _within_rank_error(values, r["q1"], 0.25), column
        assert _within_rank_error(values, r["q3"], 0.75), column


def test_iqr_fences_follow_from_quartiles(spark):
    for r in borrower_queries.iqr_fences(spark, table_dir("sf0.01")).collect():
        iqr = r["q3"] - r["q1"]
        assert r["lo"] == r["q1"] - 1.5 * iqr and r["hi"] == r["q3"] + 1.5 * iqr


def test_feature_drift_scored_side(spark):
    path = table_dir("sf0.01")
    rows = [r for r in preparation_queries.feature_drift_quartiles(spark, path).collect() if r["source"] == "scored"]
    stored = prediction_history(spark, path)
    for r in rows:
        values = [v[0] for v in stored.select(stored[r["feature"]].cast("double")).collect()]
        values = [v for v in values if v is not None and not math.isnan(v)]
        assert r["n"] == len(values)
        for q, p in ((r["q1"], 0.25), (r["q2"], 0.5), (r["q3"], 0.75)):
            assert _within_rank_error(values, q, p), r["feature"]
