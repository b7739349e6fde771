"""Values of the scoring, streaming and report jobs, each against an independent reading of its input."""

from __future__ import annotations

import json
import subprocess
import sys
from collections import Counter

import pytest
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.functions.casts import lenient_cast
from borrowlens.functions.messages import bytes_text
from borrowlens.operators.requests import model_ready
from borrowlens.plans import message_queries, model_queries, preparation_queries, stream_queries
from borrowlens.plans.model_queries import credit_model, model_path
from borrowlens.plans.prepare import PREPARED_COLUMNS
from borrowlens.sources.predictions import read_predictions
from borrowlens.sources.tables import MESSAGES_SCHEMA, PREDICTIONS_SCHEMA, borrower_records, prediction_history, score_requests, scoring_messages
from borrowlens.streaming.jobs import MessageSource, Sinks, scoring_job
from borrowlens.streaming.scoring import decode_messages, decode_typed, fan_out, run_until_stopped, score_messages, to_table
from tests.conftest import table_dir

INT_FEATURES = [c for c, t in spec.SCORING_TYPES.items() if t == "int"]


@pytest.fixture(scope="module")
def folder():
    return table_dir("sf0.001")


@pytest.fixture(scope="module")
def batch(spark, folder):
    """Every message of the topic, scored as a batch."""
    return score_messages(scoring_messages(spark, folder), credit_model(spark, folder)).cache()


def same_rows(left, right) -> bool:
    return left.count() == right.count() and left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def message(spark, values: list[str]):
    """One made-up message for each JSON text."""
    return spark.createDataFrame([(None, v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)], MESSAGES_SCHEMA)


def test_the_vector_holds_the_features_in_model_order(spark, folder):
    texts = {r.id: r for r in score_requests(spark, folder).collect()}
    plain = 0
    for r in message_queries.assemble_features(spark, folder).collect():
        assert len(r.features) == 20
        for feature, value in zip(spec.FEATURES, r.features):
            try:
                want = float(texts[r.id][feature])
            except (TypeError, ValueError):
                continue
            if want == want and want == int(want) and abs(want) < 1e6 and "e" not in texts[r.id][feature]:
                assert value == want
                plain += 1
    assert plain > 500
    row = {c: str(i) for i, c in enumerate(spec.FEATURES)} | {spec.ID: "x"}
    request = spark.createDataFrame([tuple(row[c] for c in spec.MESSAGE_FIELDS)], ", ".join(f"{c} string" for c in spec.MESSAGE_FIELDS))
    assert message_queries.assemble(model_ready(request)).first().features == [float(i) for i in range(20)]


def test_bytes_become_text(spark, folder):
    rows = spark.createDataFrame([(None,), (b"",), ("zwölf €".encode(),), (b"a\xffb",), (b"\xe2\x82",)], "v binary")
    assert [r[0] for r in rows.select(bytes_text(F.col("v"))).collect()] == [None, "", "zwölf €", "a�b", "�"]
    raw = {(r.partition_id, r.msg_offset): r for r in scoring_messages(spark, folder).collect()}
    got = message_queries.message_text(spark, folder).collect()
    assert len(got) == len(raw)
    decoded = lambda value: None if value is None else bytes(value).decode("utf-8", "replace")
    for r in got:
        own = raw[r.partition_id, r.msg_offset]
        assert (r.key_text, r.value_text) == (decoded(own.msg_key), decoded(own.msg_value))


def test_stream_and_batch_read_bare_numbers_alike(spark, tmp_path):
    literals = ["1e3", "3.70", "-0", "12", "0.5", "7E0", "-2.9"]
    rows = message(spark, [json.dumps({"ID": "a: 1e3,"})[:-1] + "".join(f', "{spec.WIRE_NAMES[c]}": {x}' for c in spec.FEATURES) + "}" for x in literals])
    decoded = decode_messages(rows).orderBy("msg_offset").collect()
    assert [[r[c] for c in spec.FEATURES] for r in decoded] == [[x] * 20 for x in literals]
    assert {r.id for r in decoded} == {"a: 1e3,"}
    cast = decode_messages(rows).select(*[F.coalesce(lenient_cast(c, t), F.lit(0)).cast(t).alias(c) for c, t in spec.SCORING_TYPES.items()])
    typed = decode_typed(rows)
    assert same_rows(typed.select(*spec.FEATURES), cast.select(*spec.FEATURES))
    assert [r[INT_FEATURES[0]] for r in typed.orderBy("msg_offset").collect()] == [0, 3, 0, 12, 0, 0, -2]
    rows.write.parquet(str(tmp_path / "topic"))
    stream = decode_typed(MessageSource(path=str(tmp_path / "topic")).stream(spark))
    to_table(stream, str(tmp_path / "table"), str(tmp_path / "checkpoint"), trigger="availableNow").awaitTermination()
    assert same_rows(spark.read.schema(typed.schema).parquet(str(tmp_path / "table")), typed)


def test_decoded_stream_equals_batch(spark, folder):
    assert same_rows(stream_queries.stream_decode_messages(spark, folder), decode_typed(scoring_messages(spark, folder)))


def test_every_scoring_job_gives_one_row_per_message(spark, folder, batch, tmp_path):
    sinks = Sinks(str(tmp_path / "table"), str(tmp_path / "checkpoints"))
    scoring_job(spark, stream_queries.topic_source(folder), model_path(spark, folder), sinks, console=False, bounded=True)
    assert same_rows(read_predictions(spark, sinks.table), batch)
    for job in (stream_queries.score_message_stream, stream_queries.fan_out_scoring, stream_queries.console_scoring_view):
        assert same_rows(job(spark, folder), batch)


def test_both_sinks_get_all_rows_and_a_failure_stops_both(spark, folder, batch, tmp_path):
    stream = score_messages(stream_queries.topic_source(folder).stream(spark), credit_model(spark, folder))
    sink = lambda name, trigger: lambda s: to_table(s, str(tmp_path / name), str(tmp_path / f"{name}-checkpoint"), trigger=trigger)
    run_until_stopped(fan_out(stream, [sink("left", "availableNow"), sink("right", "availableNow")]), all_of_them=True)
    for name in ("left", "right"):
        assert same_rows(read_predictions(spark, str(tmp_path / name)), batch)

    def broken(rows, _number):
        raise ValueError("disk full")

    failing = lambda s: s.writeStream.foreachBatch(broken).option("checkpointLocation", str(tmp_path / "broken")).start()
    queries = fan_out(stream, [sink("endless", None), failing])
    with pytest.raises(Exception, match="disk full"):
        run_until_stopped(queries)
    assert not any(q.isActive for q in queries)


def test_the_console_shows_the_rows_of_a_batch(tmp_path):
    # The console belongs to the JVM, so the view runs in a process of its own.
    script = f"""
from pyspark.sql import SparkSession
from borrowlens.streaming.scoring import to_console
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
spark.range(3).selectExpr("id + 40 AS id", "id % 2 AS prediction").coalesce(1).write.parquet("{tmp_path}/rows")
stream = spark.readStream.schema("id long, prediction long").parquet("{tmp_path}/rows")
to_console(stream, "{tmp_path}/checkpoint", trigger="availableNow").awaitTermination()
"""
    shown = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=300, check=True).stdout
    assert "Batch: 0" in shown
    cells = [[c.strip() for c in line.split("|")[1:-1]] for line in shown.splitlines() if line.startswith("|")]
    assert cells == [["id", "prediction"], ["40", "0"], ["41", "1"], ["42", "0"]]


def test_quarantine_holds_what_is_no_json_object(spark, tmp_path):
    odd = table_dir("odd")

    def is_object(value: bytes | None) -> bool:
        try:
            return isinstance(json.loads(bytes(value).decode()), dict)
        except (TypeError, ValueError):
            return False

    want = {(r.partition_id, r.msg_offset) for r in scoring_messages(spark, odd).collect() if not is_object(r.msg_value)}
    got = stream_queries.stream_corrupt_messages(spark, odd).collect()
    assert {(r.partition_id, r.msg_offset) for r in got} == want and len(got) == len(want) > 0


def test_prepared_rows_published_and_scored(spark, folder):
    prepared = preparation_queries.prepare_with_ids(spark, folder)
    assert prepared.columns == [spec.ID, *PREPARED_COLUMNS]
    # Ids are kept, and without them the rows are those of the preparation.
    raw = Counter(r.id for r in borrower_records(spark, folder).select("id").collect())
    ids = Counter(r.id for r in prepared.select("id").collect())
    assert ids and all(n <= raw[i] for i, n in ids.items())
    assert same_rows(prepared.select(*PREPARED_COLUMNS), preparation_queries.prepare_borrower_records(spark, folder))
    scored = stream_queries.raw_to_predictions(spark, folder)
    assert Counter(r.id for r in scored.select("id").collect()) == ids
    batch = model_queries.score_prepared_batch(spark, folder)
    labels = Counter((r.id, r[spec.LABEL]) for r in prepared.collect())
    assert Counter((r.id, r[spec.LABEL]) for r in batch.collect()) == labels


def test_schema_report_names_every_column(spark, folder):
    rows = stream_queries.schema_report(spark, folder).collect()
    by = {}
    for r in sorted(rows, key=lambda r: r.position):
        by.setdefault(r.dataset, []).append((r.column_name, r.data_type))
    assert by["predictions"] == [(f.name, f.dataType.simpleString()) for f in PREDICTIONS_SCHEMA]
    assert by["decoded"] == decode_typed(scoring_messages(spark, folder)).dtypes
    assert by["prepared"] == preparation_queries.prepare_borrower_records(spark, folder).dtypes


def test_previews_come_from_the_table(spark, folder):
    shown = message_queries.inspect_predictions(spark, folder)
    assert shown.count() == 20 and shown.exceptAll(prediction_history(spark, folder)).isEmpty()


def test_model_reports(spark, folder):
    importance = model_queries.forest_feature_importance(spark, folder).orderBy("position").collect()
    assert [r.feature for r in importance] == spec.FEATURES
    assert sum(r.importance for r in importance) == pytest.approx(1) and all(r.importance >= 0 for r in importance)
    confusion = model_queries.holdout_confusion(spark, folder).collect()
    accuracy = model_queries.evaluate_holdout_accuracy(spark, folder).first()
    assert sum(r.n for r in confusion) == accuracy.holdout_rows
    assert sum(r.n for r in confusion if r[spec.LABEL] == r.prediction) / accuracy.holdout_rows == pytest.approx(accuracy.accuracy)


def test_the_best_forest_is_selected(spark, folder):
    rows = model_queries.tune_credit_forest(spark, folder).collect()
    assert [(r.num_trees, r.max_depth) for r in rows] == [(20, 5), (20, 10), (50, 5), (50, 10)]
    best = max(r.mean_accuracy for r in rows)
    assert [r.selected for r in rows] == [r is next(x for x in rows if x.mean_accuracy == best) for r in rows]
    assert 0.5 < best <= 1
