"""Model laws, batch against stream, exactly-once restarts and CSV hand-offs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.plans import message_queries, model_queries, preparation_queries, stream_queries
from borrowlens.plans.model_queries import credit_model
from borrowlens.plans.prepare import PREPARED_COLUMNS, prepare
from borrowlens.sources.csv_files import parse_intake
from borrowlens.sources.predictions import read_predictions
from borrowlens.sources.tables import MESSAGES_SCHEMA, SCORING_MESSAGES, borrower_records, scoring_messages, table_path
from borrowlens.streaming.jobs import score_available
from borrowlens.streaming.scoring import score_messages
from tests.conftest import physical_plan, table_dir

SMALL = "sf0.001"


def _check_model_columns(rows):
    for r in rows:
        raw, prob = r["raw_prediction"], r["probability"]
        assert len(raw) == 4 and len(prob) == 4
        assert min(raw) >= 0 and sum(raw) == pytest.approx(20.0, abs=1e-9)
        assert sum(prob) == pytest.approx(1.0, abs=1e-9)
        assert prob[0] == 0.0
        assert r["prediction"] == float(prob.index(max(prob)))


def test_training_summary_and_accuracy(spark):
    folder = table_dir(SMALL)
    row = model_queries.train_credit_model(spark, folder).collect()[0]
    assert (row["num_trees"], row["num_features"], row["num_classes"]) == (20, 20, 4)
    assert row["max_depth_used"] <= 5
    labels = prepare(borrower_records(spark, folder)).groupBy(spec.LABEL).count().collect()
    majority = max(r["count"] for r in labels) / sum(r["count"] for r in labels)
    assert row["training_accuracy"] >= majority


def test_holdout_beats_majority(spark):
    row = model_queries.evaluate_holdout_accuracy(spark, table_dir("sf0.01")).collect()[0]
    assert row["holdout_rows"] > 0 and row["accuracy"] > row["majority_share"]


def test_model_roundtrip_scores_identically(spark):
    rows = model_queries.model_roundtrip(spark, table_dir(SMALL)).collect()
    assert rows
    for r in rows:
        assert r["prediction"] == r["reloaded_prediction"]
        assert r["probability"] == r["reloaded_probability"]


def test_stream_equals_batch_and_restarts_add_nothing(spark):
    folder = table_dir(SMALL)
    model = credit_model(spark, folder)
    batch = score_messages(scoring_messages(spark, folder), model)
    streamed = stream_queries.score_available_messages(spark, folder)
    assert streamed.count() == scoring_messages(spark, folder).count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    _check_model_columns(streamed.collect())


def _writes(spark, table):
    """Names of the writes that the table's rows came with."""
    return {r.batch for r in spark.read.parquet(table).select("batch").distinct().collect()}


def test_scheduled_run_with_nothing_new_writes_nothing(spark):
    folder = table_dir(SMALL)
    stream_queries.credit_model(spark, folder)
    sinks = stream_queries.run_sinks(spark, "daily_test")
    path = model_queries.model_path(spark, folder)
    score_available(spark, stream_queries.topic_source(folder), path, sinks)
    writes = _writes(spark, sinks.table)
    score_available(spark, stream_queries.topic_source(folder), path, sinks)
    assert _writes(spark, sinks.table) == writes
    assert read_predictions(spark, sinks.table).count() == scoring_messages(spark, folder).count()


def test_backfill_equals_stream_for_same_texts(spark):
    folder = table_dir(SMALL)
    backfill = model_queries.predict_score_requests(spark, folder)
    _check_model_columns(backfill.collect())
    published = message_queries.publish_score_requests(spark, folder)
    model = credit_model(spark, folder)
    rescored = score_messages(published, model)
    assert backfill.exceptAll(rescored).count() == 0 and rescored.exceptAll(backfill).count() == 0


def test_scoring_plan_has_no_shuffle(spark):
    folder = table_dir(SMALL)
    # A micro-batch is scored as read: no exchange and no Python anywhere in the plan.
    batch = spark.read.schema(MESSAGES_SCHEMA).parquet(table_path(folder, SCORING_MESSAGES))
    plan = physical_plan(score_messages(batch, credit_model(spark, folder)))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_csv_roundtrip_keeps_rows(spark):
    folder = table_dir(SMALL)
    back = preparation_queries.csv_roundtrip(spark, folder)
    types = dict(back.dtypes)
    assert types["num_bank_accounts"] == "int" and types["age"] == "double"
    # CSV holds a float as its shortest decimal text, so compare through that text.
    prepared = prepare(borrower_records(spark, folder))
    written = prepared.select(*[F.col(c).cast("string").cast("double").alias(c) for c in PREPARED_COLUMNS])
    read = back.select(*[F.col(c).cast("double") for c in PREPARED_COLUMNS])
    assert written.count() == read.count()
    assert written.exceptAll(read).count() == 0 and read.exceptAll(written).count() == 0


# CSV lines below are made up for the test.
HEADER = "ID,Customer_ID,Month,Name,Age,SSN,Occupation,Annual_Income,Monthly_Inhand_Salary,Num_Bank_Accounts,Num_Credit_Card,Interest_Rate,Num_of_Loan,Type_of_Loan,Delay_from_due_date,Num_of_Delayed_Payment,Changed_Credit_Limit,Num_Credit_Inquiries,Credit_Mix,Outstanding_Debt,Credit_Utilization_Ratio,Credit_History_Age,Payment_of_Min_Amount,Total_EMI_per_month,Amount_invested_monthly,Payment_Behaviour,Monthly_Balance,Credit_Score"
GOOD = '0x1,CUS_1,May,Ann Example,34,000-00-0001,Doctor,100.5_,2500.5,1,2,12,3,"Auto Loan, and ""Home"" Loan",4,5,_,6.0,Good,10.0,30.5,2 Years and 1 Months,Yes,99.5,10,!@9#%8,5.5,Good'


def test_parse_intake_lines(spark):
    lines = [
        ("f1", 1, HEADER + "\r"),
        ("f1", 2, GOOD + "\r"),
        ("f1", 3, ""),
        ("f1", 4, HEADER),
        ("f1", 5, GOOD.replace('""Home""', '"Home')),
        ("f1", 6, "0x2,CUS_2,May"),
        ("f1", 7, GOOD.replace("0x1,", "0x3,").replace(",12,", ",x,").replace("2500.5", "")),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    records, malformed = parse_intake(df)
    got = {r["id"]: r for r in records.collect()}
    assert set(got) == {"0x1", "0x3"}
    first = got["0x1"]
    assert first["type_of_loan"] == 'Auto Loan, and "Home" Loan'
    assert first["monthly_inhand_salary"] == 2500.5 and first["interest_rate"] == 12
    assert first["credit_score"] == "Good" and first["annual_income"] == "100.5_"
    assert got["0x3"]["interest_rate"] is None and got["0x3"]["monthly_inhand_salary"] is None
    assert sorted(r["line_no"] for r in malformed.collect()) == [5, 6]


def test_prepare_csv_intake_runs(spark):
    out = preparation_queries.prepare_csv_intake(spark, table_dir(SMALL))
    assert out.columns == PREPARED_COLUMNS
    assert out.filter(F.col("credit_history_age_numeric").isNull()).count() == 0


def test_scheduled_runs_score_only_new_files(spark, tmp_path):
    folder = table_dir(SMALL)
    messages = scoring_messages(spark, folder)
    landing = str(tmp_path / "landing")
    # The topic arrives in two slices, by message time, between scheduled runs.
    first = messages.filter("msg_ts < timestamp'2026-04-01 00:00:00'")
    second = messages.filter("msg_ts >= timestamp'2026-04-01 00:00:00'")
    first.repartition(3).write.parquet(f"{landing}/slice=1")
    # One file per micro-batch: a scheduled run works through a backlog in several batches.
    source = stream_queries.MessageSource(path=landing, options={"recursiveFileLookup": "true", "maxFilesPerTrigger": "1"})
    sinks = stream_queries.Sinks(table=str(tmp_path / "table"), checkpoints=str(tmp_path / "checkpoints"))
    path = model_queries.model_path(spark, folder)
    credit_model(spark, folder)
    score_available(spark, source, path, sinks)
    assert len(_writes(spark, sinks.table)) >= 3
    assert read_predictions(spark, sinks.table).count() == first.count()
    second.write.parquet(f"{landing}/slice=2")
    score_available(spark, source, path, sinks)
    score_available(spark, source, path, sinks)
    table = read_predictions(spark, sinks.table)
    batch = score_messages(messages, credit_model(spark, folder))
    assert table.count() == messages.count()
    assert table.exceptAll(batch).count() == 0 and batch.exceptAll(table).count() == 0


def test_label_and_prediction_shares_sum_to_one(spark):
    rows = model_queries.label_vs_prediction_by_occupation(spark, table_dir(SMALL)).collect()
    assert rows
    by_code = {}
    for r in rows:
        label, pred = by_code.get(r["occupation_numeric"], (0.0, 0.0))
        by_code[r["occupation_numeric"]] = (label + r["label_share"], pred + r["predicted_share"])
    for label, pred in by_code.values():
        assert label == pytest.approx(1.0) and pred == pytest.approx(1.0)
