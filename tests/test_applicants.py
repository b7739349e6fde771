"""Scores of new records, their reasons, forecasts and retraining against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.operators.cleaning import Cleaning, clean_records, load_cleaning, save_cleaning
from borrowlens.operators.customers import MONTHS, monthly_records
from borrowlens.operators.model import load_model
from borrowlens.operators.requests import model_ready
from borrowlens.operators.retraining import last_promotion, retrain
from borrowlens.plans import applicant_queries, model_queries
from borrowlens.sources.csv_files import parse_intake
from borrowlens.sources.tables import borrower_csv_lines, borrower_records, score_requests
from tests.conftest import table_dir


def test_new_records_are_cleaned_with_saved_statistics(spark, tmp_path):
    found = Cleaning({"age": "33", "occupation": "Lawyer", "monthly_inhand_salary": 0.1 + 0.2, "interest_rate": 7, "credit_score": "Poor"}, {"occupation": "Doctor", "payment_behaviour": None})
    save_cleaning(spark, found, str(tmp_path / "model"))
    cleaning = load_cleaning(spark, str(tmp_path / "model"))
    # Records made up for the test.
    rows = [
        {"id": "0x1"},
        {"id": None, "age": "41_", "occupation": "_______", "payment_behaviour": "!@9#%8", "interest_rate": 3, "credit_history_age": "2 Years and 3 Months"},
        {"id": "0x3", "age": "40", "occupation": "Pilot", "monthly_inhand_salary": float("nan"), "credit_history_age": "NA", "payment_of_min_amount": "NM", "credit_score": "Good"},
    ]
    frame = spark.createDataFrame([[row.get(c) for c in spec.RAW_COLUMNS] for row in rows], spec.RAW_SCHEMA)
    got = [r.asDict() for r in clean_records(frame, cleaning).collect()]
    nothing = dict.fromkeys(spec.FEATURES, 0)
    salary = pytest.approx(0.3)
    want = [
        {**nothing, "id": "0x1", "age": 33, "monthly_inhand_salary": salary, "interest_rate": 7, "occupation_numeric": 4},
        {**nothing, "id": None, "monthly_inhand_salary": salary, "interest_rate": 3, "occupation_numeric": 12, "credit_history_age_numeric": 24},
        {**nothing, "id": "0x3", "age": 40, "interest_rate": 7, "occupation_numeric": -1, "payment_of_min_amount_numeric": 3},
    ]
    assert got == want


def test_a_score_does_not_depend_on_other_new_records(spark):
    odd = table_dir("odd")
    every = {(r.file_name, r.line_no): r for r in applicant_queries.score_raw_intake(spark, odd).collect()}
    path = model_queries.model_path(spark, odd)
    file = min(name for name, _ in every)
    records, _malformed = parse_intake(borrower_csv_lines(spark, odd).where(F.col("file_name") == file))
    alone = clean_records(records, load_cleaning(spark, path), keep=("file_name", "line_no")).collect()
    assert len(alone) == sum(name == file for name, _ in every) > 0
    assert all([r[c] for c in spec.FEATURES] == [every[r.file_name, r.line_no][c] for c in spec.FEATURES] for r in alone)
    assert all(sum(r.probability) == pytest.approx(1) and r.prediction == r.probability.index(max(r.probability)) for r in every.values())


def test_reasons_follow_each_tree_down(spark):
    folder = table_dir("sf0.001")
    path = model_queries.model_path(spark, folder)
    trees = defaultdict(dict)
    for r in spark.read.parquet(f"{path}/stages/*RandomForest*/data").select("treeID", "nodeData.*").collect():
        trees[r.treeID][r.id] = r
    poor = spec.CREDIT_SCORE_CODES["Poor"]
    share = lambda node: node.impurityStats[poor] / sum(node.impurityStats)
    features = defaultdict(set)
    for r in model_ready(score_requests(spark, folder)).collect():
        features[r.id].add(tuple(r[c] for c in spec.FEATURES))

    def walk(values) -> list[float]:
        total = [0.0] * len(values)
        for nodes in trees.values():
            node = nodes[0]
            while node.leftChild >= 0:
                left = values[node.split.featureIndex] <= node.split.leftCategoriesOrThreshold[0]
                child = nodes[node.leftChild if left else node.rightChild]
                total[node.split.featureIndex] += (share(child) - share(node)) / len(trees)
                node = child
        return total

    got = applicant_queries.explain_scores(spark, folder).collect()
    assert len(got) == score_requests(spark, folder).count() and len({r.base for r in got}) == 1
    for r in got:
        assert r.base + sum(r.contributions) == pytest.approx(r.probability_poor, abs=1e-9)
        assert any(r.contributions == pytest.approx(walk(values), abs=1e-12) for values in features[r.id])
        raised = [(-c, i) for i, c in enumerate(r.contributions) if c > 0]
        assert r.reasons == [spec.FEATURES[i] for _, i in sorted(raised)]


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_forecasts_start_from_the_latest_record(spark, name):
    folder = table_dir(name)
    latest, classes = {}, {}
    for r in borrower_records(spark, folder).collect():
        if r.month in MONTHS:
            key, value = (r.customer_id, MONTHS.index(r.month) + 1), (int(r.id, 16), r.credit_score)
            latest[key] = max(latest.get(key, (-1, None)), value, key=lambda v: v[0])
            if r.credit_score in spec.CREDIT_SCORE_CODES:
                classes[key] = max(classes.get(key, (-1, "")), value)
    got = monthly_records(borrower_records(spark, folder)).collect()
    want = {(c, m): (*v, classes.get((c, m + 1), (0, None))[1]) for (c, m), v in latest.items()}
    assert {(r.customer_id, r.month_number): (int(r.id, 16), r.credit_score, r.next_class) for r in got} == want and len(got) == len(want)
    last = max(m for _, m in latest)
    forecast = applicant_queries.forecast_next_month(spark, folder).collect()
    assert {(r.customer_id, r.month, r.current_score) for r in forecast} == {(c, MONTHS[m - 1], v[1]) for (c, m), v in latest.items() if m == last}
    assert all(r.probability[0] == 0 and r.prediction == r.probability.index(max(r.probability)) for r in forecast)
    assert len(forecast) == len({r.customer_id for r in forecast})


def labelled(spark, classes: dict[int, int]):
    """40 made-up prepared rows whose class depends on the number of loans alone."""
    zero = dict.fromkeys(spec.FEATURES, 0.0)
    rows = [{**zero, "num_of_loan": float(i % 2), spec.LABEL: float(classes[i % 2])} for i in range(40)]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*spec.FEATURES, spec.LABEL])).withColumn(spec.LABEL, F.col(spec.LABEL).cast("int"))


def test_only_a_better_model_goes_into_service(spark, tmp_path):
    registry = str(tmp_path / "registry")
    right, wrong = labelled(spark, {0: 1, 1: 1}), labelled(spark, {0: 2, 1: 2})
    assert tuple(retrain(wrong, right, registry)) == (40, None, 0.0, True)
    first = last_promotion(spark, registry)
    assert tuple(retrain(wrong, right, registry)) == (40, 0.0, 0.0, False) and last_promotion(spark, registry) == first
    assert tuple(retrain(right, right, registry)) == (40, 0.0, 1.0, True)
    number, path = last_promotion(spark, registry)
    assert number == 2 and load_model(path).stages[-1].numFeatures == len(spec.FEATURES)
    assert tuple(retrain(wrong, right, registry)) == (40, 1.0, 0.0, False)


def test_months_challenge_in_turn(spark, tmp_path):
    folder, registry = table_dir("sf0.001"), str(tmp_path / "registry")
    scoring = model_queries.model_path(spark, folder)
    rows = applicant_queries.retrain_monthly(spark, folder, registry).collect()
    assert [r.month for r in rows] == [m for m in MONTHS if m in {r.month for r in rows}]
    assert all(b.train_rows == a.train_rows + a.scored_rows for a, b in zip(rows, rows[1:]))
    assert all(r.promoted == (r.service_accuracy is None or r.service_accuracy < r.new_accuracy) for r in rows)
    assert last_promotion(spark, registry)[0] == sum(r.promoted for r in rows) > 0
    assert model_queries.model_path(spark, folder) == scoring
