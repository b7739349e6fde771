"""Statistics, fences, exact ranks and repairs on small hand-made tables."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from borrowlens.operators import quantiles
from borrowlens.operators.model import alike_together, train
from borrowlens.operators.outliers import remove_outliers
from borrowlens.operators.quantiles import exact_quartiles, exact_rank_values, fences
from borrowlens.operators.repair import invalid_repair, order_key, repair, sentinel_repair
from borrowlens.operators.stats import column_modes, impute_mode, top_values, value_counts


def _frame(spark, values, dtype="string"):
    return spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], f"id string, x {dtype}")


@pytest.mark.parametrize(
    "values,filled",
    [
        (["a", "a", "b", None], ["a", "a", "b", "a"]),
        (["a", None, None], ["a", None, None]),
        (["b", "b", "a", "a", None], ["b", "b", "a", "a", "a"]),
    ],
)
def test_impute_mode(spark, values, filled):
    out = impute_mode(_frame(spark, values), ["x"]).orderBy(F.col("id").cast("int")).collect()
    assert [r["x"] for r in out] == filled


def test_modes_order_numbers_numerically(spark):
    df = _frame(spark, [10, 9, 10, 9, None, None], "int")
    row = column_modes(df, ["x"]).collect()[0]
    assert (row["mode"], row["n"]) == ("9", 2)
    ignore = column_modes(_frame(spark, [None, None], "int"), ["x"], ignore_nulls=True).collect()[0]
    assert (ignore["mode"], ignore["n"]) == (None, 0)


def test_top_values_match_brute_force(spark):
    rng = random.Random(7)
    values = [rng.choice(["a", "b", "c", "d", None, "é", " a"]) for _ in range(500)]
    got = [(r["value_rank"], r["value"], r["n"]) for r in top_values(_frame(spark, values), ["x"], k=3).orderBy("value_rank").collect()]
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:3]
    assert got == [(i + 1, v, n) for i, (v, n) in enumerate(ranked)]
    total = sum(r["n"] for r in value_counts(_frame(spark, values), ["x"]).collect())
    assert total == len(values)


def test_exact_quartiles_example(spark):
    df = _frame(spark, [float(v) for v in list(range(1, 10)) + [100]] + [None, float("nan")], "double")
    row = exact_quartiles(df, ["x"]).collect()[0]
    assert (row["n_values"], row["q1"], row["q3"]) == (10, 3.0, 8.0)
    assert fences(3.0, 8.0) == (-4.5, 15.5)


@pytest.mark.parametrize("seed,trust_sketch", [(1, False), (2, False), (3, False), (4, True), (5, True)])
def test_exact_rank_search_matches_sorting(spark, monkeypatch, seed, trust_sketch):
    # Force the narrowing passes on small data by lowering the exact-count threshold;
    # trusting the sketch as exact makes some bands miss and exercises the fallback.
    monkeypatch.setattr(quantiles, "RESOLVE_ROWS", 50)
    monkeypatch.setattr(quantiles, "RESOLVE_DISTINCT", 50)
    if trust_sketch:
        monkeypatch.setattr(quantiles, "GRID_ERROR", 0.0)
    rng = random.Random(seed)
    hot = rng.random()
    values = [hot if rng.random() < 0.33 else round(rng.gauss(0, 100), rng.choice([0, 2, 5])) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ranks = [1, 2, 750, 751, 1500, 2250, 2999, 3000]
    sizes, got = exact_rank_values(df, [("x", Fraction(k, len(values))) for k in ranks])
    ordered = sorted(values)
    assert sizes == {"x": len(values)}
    assert got == [ordered[k - 1] for k in ranks]


def test_sequential_fences(spark):
    df = _frame(spark, [float(v) for v in list(range(1, 10)) + [100]] + [None], "double")
    kept = remove_outliers(df, ["x"], method="exact").collect()
    assert sorted(r["x"] for r in kept) == [float(v) for v in range(1, 10)]
    df = _frame(spark, [5.0, 5.0, 5.0, 5.0, 6.0], "double")
    assert sorted(r["x"] for r in remove_outliers(df, ["x"], method="exact").collect()) == [5.0] * 4
    empty = _frame(spark, [None, None], "double")
    assert remove_outliers(empty, ["x"], method="exact").count() == 0


def test_approximate_quartiles_within_rank_error(spark):
    rng = random.Random(11)
    values = [rng.expovariate(0.01) for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = quantiles.approx_quartiles(df, ["x"]).collect()[0]
    ordered = sorted(values)
    n = len(values)
    for q, p in ((row["q1"], 0.25), (row["q3"], 0.75)):
        rank = ordered.index(q) + 1
        assert abs(rank - p * n) <= 0.01 * n + 1


def _repair_frame(spark, rows):
    return spark.createDataFrame(rows, "id string, age string, occupation string, payment_behaviour string")


@pytest.mark.parametrize(
    "occupations,expected",
    [
        (["Doctor", "_______", "Lawyer"], ["Doctor", "Lawyer", "Lawyer"]),
        (["Doctor", "_______", "_______"], ["Doctor", "_______", "_______"]),
        (["_______", "Doctor", None], ["Doctor", "Doctor", None]),
    ],
)
def test_repair_sentinel_takes_last_row(spark, occupations, expected):
    rows = [(f"r{i}", str(20 + i), occ, None) for i, occ in enumerate(occupations)]
    out = repair(_repair_frame(spark, rows), [sentinel_repair()], order_key(age_is_text=True)).orderBy("id").collect()
    assert [r["occupation"] for r in out] == expected


def test_repair_orders_null_age_first_and_nan_last(spark):
    rows = [
        ("a", None, "Teacher", "High_spent_Small_value_payments"),
        ("b", "NaN", "Writer", "!@9#%8"),
        ("c", "30", "_______", None),
        ("d", "40", "Doctor", "Low_spent_Large_value_payments"),
    ]
    out = repair(_repair_frame(spark, rows), [sentinel_repair(), invalid_repair()], order_key(age_is_text=True))
    got = {r["id"]: (r["occupation"], r["payment_behaviour"]) for r in out.collect()}
    # The NaN age sorts last, so row b is the donor of both columns.
    assert got["c"] == ("Writer", None)
    assert got["b"] == ("Writer", "!@9#%8")


def test_valid_donor_repair(spark):
    rows = [("a", "20", "Doctor", "Low_spent_Small_value_payments"), ("b", "50", "_______", "!@9#%8")]
    out = repair(
        _repair_frame(spark, rows),
        [sentinel_repair(valid_donor=True), invalid_repair(valid_donor=True)],
        order_key(age_is_text=True),
    )
    got = {r["id"]: (r["occupation"], r["payment_behaviour"]) for r in out.collect()}
    assert got["b"] == ("Doctor", "Low_spent_Small_value_payments")


def test_no_window_or_python_in_preparation_plan(spark):
    from borrowlens.plans.prepare import prepare
    from borrowlens.sources.tables import borrower_records
    from tests.conftest import physical_plan, table_dir

    plan = physical_plan(prepare(borrower_records(spark, table_dir("sf0.001"))))
    assert "Window" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "id string, x double, s string")
    assert column_modes(empty, ["x", "s"]).count() == 0
    row = exact_quartiles(empty, ["x"]).collect()[0]
    assert (row["n_values"], row["q1"], row["q3"]) == (0, None, None)
    row = quantiles.approx_quartiles(empty, ["x"]).collect()[0]
    assert (row["n_values"], row["q1"], row["q3"]) == (0, None, None)
    assert remove_outliers(empty, ["x"]).count() == 0
    assert impute_mode(empty, ["x", "s"]).count() == 0


def test_named_entry_points(spark):
    from borrowlens import spec
    from borrowlens.functions.codes import duration_months
    from borrowlens.operators.quantiles import iqr_fences, quartiles
    from borrowlens.operators.repair import repair_invalid, repair_sentinel
    from borrowlens.sources.predictions import preview

    rows = [("a", "20", "Doctor", "Low_spent_Small_value_payments"), ("b", "50", "_______", "!@9#%8"), ("c", "30", "Lawyer", None)]
    df = _repair_frame(spark, rows)
    order = order_key(age_is_text=True)
    fixed = repair_invalid(repair_sentinel(df, "occupation", "_______", order), "payment_behaviour", spec.VALID_PAYMENT_BEHAVIOURS, order)
    got = {r["id"]: (r["occupation"], r["payment_behaviour"]) for r in fixed.collect()}
    assert got["b"] == ("_______", "!@9#%8")
    fixed = repair_sentinel(df, "occupation", "_______", order, valid=spec.VALID_OCCUPATIONS)
    assert {r["id"]: r["occupation"] for r in fixed.collect()}["b"] == "Lawyer"

    nums = _frame(spark, [float(v) for v in list(range(1, 10)) + [100]], "double")
    assert [tuple(r)[1:] for r in quartiles(nums, ["x"], relative_error=0).collect()] == [(10, 3.0, 8.0)]
    assert [tuple(r)[1:] for r in iqr_fences(nums, ["x"], relative_error=0).collect()] == [(3.0, 8.0, -4.5, 15.5)]

    texts = _frame(spark, ["22 Years and 1 Months"])
    assert texts.select(duration_months("x"), duration_months("x", "units")).collect()[0] == (264, 265)
    assert [r["x"] for r in preview(nums, 2, order_by=[F.col("x").desc()]).collect()] == [100.0, 9.0]


def test_preparation_of_an_empty_export(spark, tmp_path):
    from borrowlens import spec
    from borrowlens.plans.prepare import PREPARED_COLUMNS, prepare_job

    empty = spark.createDataFrame([], spec.RAW_SCHEMA)
    out = prepare_job(spark, empty, str(tmp_path / "prepared"), show=0)
    assert out.columns == PREPARED_COLUMNS and out.count() == 0


def test_rows_alike_are_placed_together(spark):
    rows = spark.range(0, 400, 1, 2).selectExpr("id", "double(id % 4) AS x", "double(id % 3) AS y", "int(id % 4) AS label")
    placed = alike_together(rows, ["x", "y"], "label")
    assert placed.schema == rows.schema and sorted(placed.collect()) == sorted(rows.collect())
    for part in placed.rdd.map(lambda r: r.label).glom().collect():
        assert len(part) == 200 and sum(a != b for a, b in zip(part, part[1:])) == 3


def test_remembered_nodes_give_the_same_forest(spark):
    rows = spark.range(0, 600, 1, 2).selectExpr("double(id % 17) AS x", "double(id % 23) AS y", "int(id % 17 + id % 23 > 20) AS label")
    plain, remembered = (train(rows, ["x", "y"], "label", **options).stages[-1] for options in ({}, {"cacheNodeIds": True}))
    assert [t.toDebugString.split("\n", 1)[1] for t in plain.trees] == [t.toDebugString.split("\n", 1)[1] for t in remembered.trees]
