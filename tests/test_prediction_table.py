"""The shared prediction table, start positions and current scores, against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import pytest

from borrowlens.__main__ import main
from borrowlens.plans import model_queries, stream_queries
from borrowlens.sources.predictions import append_predictions, dedupe_predictions, read_predictions
from borrowlens.sources.tables import scoring_messages
from borrowlens.streaming.jobs import score_available
from borrowlens.streaming.scoring import score_messages, update_rows
from tests.conftest import table_dir
from tests.test_scoring import GOOD, HEADER


def test_appends_replays_and_clean_ups(spark, tmp_path):
    table, schema = str(tmp_path / "table"), "id string, prediction double"

    def add(ids: str, batch: str | None = None) -> None:
        append_predictions(spark.createDataFrame([(i, 1.0) for i in ids], schema), table, batch=batch)

    def seen() -> str:
        rows = "".join(sorted(r.id for r in read_predictions(spark, table, schema=schema).collect()))
        assert rows == "".join(sorted(r.id for r in spark.read.schema(schema).parquet(table).collect()))
        return rows

    add("")
    assert seen() == ""
    add("aab", batch="stream-0")
    add("bc")
    assert seen() == "aabbc"
    add("aab", batch="stream-0")  # tried again after a crash
    assert seen() == "aabbc"
    dedupe_predictions(spark, table, schema=schema)
    assert seen() == "abc"
    add("d", batch="stream-1")
    add("d", batch="stream-1")
    assert seen() == "abcd"


def test_current_scores_are_replaced_in_place(spark, tmp_path):
    table = str(tmp_path / "scores")

    def update(**scores: int) -> dict[str, int]:
        update_rows(spark.createDataFrame(list(scores.items()), "id string, n int"), table, buckets=4)
        return {r.id: r.n for r in spark.read.parquet(table).collect()}

    (tmp_path / "scores").mkdir()
    assert update(a=1, b=1, c=1) == {"a": 1, "b": 1, "c": 1}
    assert update(b=2, d=1) == update(b=2, d=1) == {"a": 1, "b": 2, "c": 1, "d": 1}
    assert spark.read.parquet(table).count() == 4


def test_a_start_position_is_complete_or_chosen_anew(spark, tmp_path):
    folder = table_dir("sf0.001")
    path = model_queries.model_path(spark, folder)
    sinks = stream_queries.Sinks(str(tmp_path / "table"), str(tmp_path / "checkpoints"))
    # What a run leaves that crashed while it stored its start position.
    (tmp_path / "checkpoints" / "start_positions" / "_temporary" / "0").mkdir(parents=True)
    landing = tmp_path / "topic"
    messages = scoring_messages(spark, folder)
    source = stream_queries.MessageSource(path=str(landing), options={"recursiveFileLookup": "true"})
    messages.where("msg_offset < 50").write.parquet(str(landing / "old"))
    score_available(spark, source, path, sinks, "latest")
    assert read_predictions(spark, sinks.table).count() == 0
    messages.where("msg_offset >= 50").write.parquet(str(landing / "new"))
    score_available(spark, source, path, sinks, "latest")
    assert read_predictions(spark, sinks.table).count() == messages.where("msg_offset >= 50").count() > 0


@pytest.fixture(scope="module")
def scored(spark):
    """(partition, offset) -> (time, id, probability) for the whole topic."""
    folder = table_dir("sf0.001")
    rows = score_messages(scoring_messages(spark, folder), model_queries.credit_model(spark, folder), ("partition_id", "msg_offset", "msg_ts"))
    return {(r.partition_id, r.msg_offset): (r.msg_ts, r.id, r.probability) for r in rows.collect()}


def test_new_arrivals_start_at_the_first_later_message(spark, scored):
    moment, first = datetime(2026, 4, 1), {}
    for (partition, offset), (time, *_) in sorted(scored.items()):
        if time >= moment:
            first.setdefault(partition, offset)
    want = {(p, o): v[1:] for (p, o), v in scored.items() if p in first and o >= first[p]}
    folder = table_dir("sf0.001")
    got = stream_queries.score_new_arrivals(spark, folder).collect()
    assert {(r.partition_id, r.msg_offset): (r.id, r.probability) for r in got} == want
    assert len(got) == len(want) and 0 < len(want) < len(scored)
    assert stream_queries.score_new_arrivals(spark, folder, "latest").count() == 0
    assert stream_queries.score_new_arrivals(spark, folder, "earliest").count() == len(scored)


def test_current_scores_follow_the_newest_message(spark, scored):
    of = defaultdict(list)
    for (partition, offset), (time, record, probability) in scored.items():
        if record is not None:
            of[record].append((time, partition, offset, probability))
    want = {record: (*max(rows), len(rows)) for record, rows in of.items()}
    got = stream_queries.current_scores(spark, table_dir("sf0.001")).collect()
    assert {r.id: (r.msg_ts, r.partition_id, r.msg_offset, r.probability, r.n_messages) for r in got} == want
    assert len(got) == len(want)


def test_csv_files_to_a_saved_model(spark, tmp_path):
    # Records made up for the test; the second file has its columns in another order.
    files = tmp_path / "csv"
    files.mkdir()
    records = [GOOD.replace("100.5_", "100.5").replace("0x1,", f"0x{i:x},").replace(",34,", f",{30 + i % 9},").replace(",10,!@9#%8,", f",{10 + i % 7},!@9#%8,").replace(",_,6.0,", ",5,6.0,") for i in range(40)]
    (files / "a.csv").write_text("\r\n".join([HEADER, *records[:20], "0x99,short", ""]))
    swapped = HEADER.replace("ID,Customer_ID,", "Customer_ID,ID,", 1)
    (files / "b.csv").write_text("\n".join([swapped, *[",".join([r.split(",")[1], r.split(",")[0], *r.split(",")[2:]]) for r in records[20:]]]))
    summary = model_queries.train_from_csv_files(spark, str(files)).collect()[0]
    assert (summary.n_files, summary.n_records, summary.n_malformed) == (2, 40, 1)
    assert summary.training_rows > 0 and summary.num_classes == 4 and summary.training_accuracy == 1.0
    main(["prepare", "--csv", str(files), "--output", str(tmp_path / "prepared")])
    main(["train", "--csv", str(tmp_path / "prepared"), "--model", str(tmp_path / "model")])
    assert (tmp_path / "model" / "metadata").exists()
