"""Inputs that the shared tables lack: very common values, damaged messages, absent classes."""

from __future__ import annotations

import pytest
from conftest import physical_plan, table_dir
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.functions.codes import history_months_positional, history_months_units
from borrowlens.operators import quantiles
from borrowlens.operators.model import train
from borrowlens.plans import model_queries
from borrowlens.streaming.scoring import decode_messages, decode_typed


@pytest.mark.parametrize("shift", [-1, 0, 1])
def test_exact_rank_at_the_ends_of_a_very_common_value(spark, shift, monkeypatch):
    # Small limits make the search narrow down bands as it does on a large table.
    monkeypatch.setattr(quantiles, "RESOLVE_ROWS", 50)
    monkeypatch.setattr(quantiles, "RESOLVE_DISTINCT", 50)
    n, common = 40_000, 20_000
    for first in (n // 4 + shift, n // 4 - common + 1 + shift):
        # The value 0 has the ranks first to first + common - 1; others are distinct.
        below = max(first - 1, 0)
        rank = F.col("id") + 1
        value = F.when(rank <= below, rank - below - 1).when(rank <= below + common, 0).otherwise(rank - below - common)
        vals = spark.range(n).select(value.cast("double").alias("v"))
        _, found = quantiles.exact_rank_values(vals, [("v", 0.25), ("v", 0.75)])
        ordered = [i - below for i in range(below)] + [0] * common + list(range(1, n - below - common + 1))
        assert found == [ordered[n // 4 - 1], ordered[3 * n // 4 - 1]]


def test_damaged_and_nested_messages(spark):
    # Payloads made up for the test.
    payloads = {
        '{"Extra": {"Age": 5}, "Age": "7"}': "7",
        '{"Extra": {"Age": 7.0}, "Age": 7.50}': "7.50",
        '{"ID": "a", "Age": "1"} trailing': None,
        '{"Age": "1"}{"Age": "2"}': None,
        '{"ID": "a\tb", "Age": "1"}': None,
        '{"ID": "a", "Age": "1"}': "1",
    }
    rows = [(i, bytearray(p.encode())) for i, p in enumerate(payloads)]
    messages = spark.createDataFrame(rows, "msg_offset long, msg_value binary")
    decoded = decode_messages(messages, ("msg_offset",))
    assert [r.age for r in decoded.orderBy("msg_offset").collect()] == list(payloads.values())
    typed = decode_typed(messages, ("msg_offset",))
    assert [r.age for r in typed.orderBy("msg_offset").collect()] == [float(v or 0) for v in payloads.values()]
    assert physical_plan(typed).count("from_json(") == 1


def test_huge_numbers_in_the_credit_history(spark):
    df = spark.createDataFrame([("999999999999999999 Years 1 Months",), ("2 Years and 1 Months",)], "t string")
    # Read by position, the word "and" takes the place of the months.
    for months, second in ((history_months_positional, 24), (history_months_units, 25)):
        assert [r[0] for r in df.select(months(F.col("t"))).collect()] == [None, second]


def test_forest_has_all_classes_without_rows_of_one(spark):
    features = [(F.col("id") % (i + 2)).cast("double").alias(c) for i, c in enumerate(spec.FEATURES)]
    df = spark.range(60).select(*features, (F.col("id") % 2 + 1).cast("int").alias(spec.LABEL))
    assert train(df).stages[-1].numClasses == 4


def test_prepare_and_train_leaves_the_scoring_model_alone(spark):
    folder = table_dir("sf0.001")
    before = model_queries.credit_model(spark, folder).stages[-1].toDebugString
    model_queries.prepare_and_train(spark, folder)
    assert model_queries.credit_model(spark, folder).stages[-1].toDebugString == before
