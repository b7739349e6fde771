"""The decile table and the hourly counts against plain Python."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest

from borrowlens.operators.risk_bands import risk_bands
from borrowlens.plans import model_queries, stream_queries
from borrowlens.sources.tables import scoring_messages
from borrowlens.streaming.scoring import score_messages
from tests.conftest import table_dir


@pytest.mark.parametrize("n", [0, 1, 7, 10, 103, 2000])
def test_bands_match_a_sorted_list(spark, n):
    pick = random.Random(n)
    rows = [(f"0x{pick.randrange(5000):x}", pick.randrange(20) / 20, pick.random() < 0.3) for _ in range(n)]
    rows = sorted({r[0]: r for r in rows}.values(), key=lambda r: (-r[1], r[0]))
    want, at = [], 0
    total = sum(r[2] for r in rows)
    others = len(rows) - total
    for band in range(10):
        own = rows[at : at + len(rows) // 10 + (band < len(rows) % 10)]
        at += len(own)
        if own:
            poor, seen = sum(r[2] for r in own), sum(r[2] for r in rows[:at])
            captured = seen / total if total else None
            ahead = captured - (at - seen) / others if total and others else None
            risks = [r[1] for r in own]
            want.append((band + 1, len(own), min(risks), max(risks), sum(risks) / len(own), poor, poor / len(own), captured, ahead))
    pick.shuffle(rows)
    got = risk_bands(spark.createDataFrame(rows, "id string, risk double, poor boolean")).orderBy("band").collect()
    assert len(got) == len(want)
    for row, expected in zip(got, want):
        assert [x is None for x in row] == [x is None for x in expected]
        assert [x for x in row if x is not None] == pytest.approx([x for x in expected if x is not None])


def test_deciles_cover_the_held_out_rows(spark):
    folder = table_dir("sf0.001")
    bands = model_queries.risk_decile_table(spark, folder).orderBy("band").collect()
    assert sum(r.n for r in bands) == model_queries.evaluate_holdout_accuracy(spark, folder).first().holdout_rows
    assert all(a.min_risk >= b.max_risk for a, b in zip(bands, bands[1:]))
    assert bands[-1].captured_poor == 1 and bands[-1].separation == 0


def test_hours_count_every_message_once(spark):
    odd = table_dir("odd")

    def is_object(value) -> bool:
        try:
            return isinstance(json.loads(bytes(value).decode()), dict)
        except (TypeError, ValueError):
            return False

    messages = scoring_messages(spark, odd).selectExpr("*", "unix_seconds(msg_ts) AS second")
    want = Counter()
    for r in score_messages(messages, model_queries.credit_model(spark, odd), keep=("second", "msg_value")).collect():
        want[r.second // 3600 * 3600, int(r.prediction) if is_object(r.msg_value) else 0] += 1
    got = stream_queries.hourly_class_counts(spark, odd).selectExpr("unix_seconds(hour) AS second", "*").collect()
    found = {(r.second, c): n for r in got for c, n in enumerate((r.n_unreadable, r.n_good, r.n_standard, r.n_poor)) if n}
    assert found == dict(want)
    assert all(r.n_messages == r.n_unreadable + r.n_good + r.n_standard + r.n_poor for r in got) and len({r.hour for r in got}) == len(got)
