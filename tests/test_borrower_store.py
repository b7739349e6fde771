"""The stored export while intake files arrive: any order, repeats and restarts give the same rows."""

from __future__ import annotations

import pytest

from borrowlens import spec
from borrowlens.plans import stream_queries
from borrowlens.sources.csv_files import parse_intake
from borrowlens.sources.tables import CSV_LINES_SCHEMA, borrower_csv_lines, borrower_records
from borrowlens.streaming.intake import BorrowerStore, add_lines, begin_store, load_arriving_files, read_quarantine, read_store
from borrowlens.streaming.scoring import run_until_stopped
from tests.conftest import normalise, table_dir

HEADER = ",".join(spec.WIRE_NAMES[c] for c in spec.RAW_COLUMNS)


def line(**fields) -> str:
    return ",".join(fields.get(c, "") for c in spec.RAW_COLUMNS)


# Records made up for the test.
FILES = {
    "a.csv": [HEADER, line(id="0x1", customer_id="C1", month="May", age="30"), line(id="0x9", customer_id="C9", month="May"), line(id="0x9", customer_id="C9", month="June")],
    "b.csv": [HEADER, line(id="0x9", customer_id="C9", month="July"), line(id="0xa", month="May"), "0x5,short", line(customer_id="C1")],
    "é.csv": [HEADER, line(id="0X1", customer_id="C1", month="May"), line(id="0x1", customer_id="C1", month="May", name="New as read")],
}


def arrive(spark, folder, names) -> None:
    for name in names:
        rows = [(name, i, text) for i, text in enumerate(FILES[name], 1)]
        spark.createDataFrame(rows, CSV_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("order", [["a.csv", "b.csv", "é.csv"], ["é.csv", "b.csv", "a.csv", "b.csv"]])
def test_order_repeats_and_restarts_change_nothing(spark, tmp_path, order):
    store, landing = BorrowerStore(str(tmp_path / "store")), str(tmp_path / "landing")
    old = [dict(id="0x1", customer_id="C1", month="May", name="Old", age="29"), dict(id="0x2", customer_id="C2", month="May", name="Kept")]
    export = spark.createDataFrame([[r.get(c) for c in spec.RAW_COLUMNS] for r in [*old, old[1]]], spec.RAW_SCHEMA)
    begin_store(export, store)
    begin_store(export, store)
    for name in order:
        arrive(spark, landing, [name])
        run_until_stopped([load_arriving_files(spark.readStream.schema(CSV_LINES_SCHEMA).parquet(landing), store)])
    got = {r.id: (r.customer_id, r.month, r.name, r.age) for r in read_store(spark, store).collect()}
    assert got == {
        "0x1": ("C1", "May", "New as read", None),
        "0X1": ("C1", "May", None, None),
        "0x2": ("C2", "May", "Kept", None),
        "0x9": ("C9", "July", None, None),
    }
    assert read_store(spark, store).count() == len(got)
    aside = {(r.file_name, r.line_no): (r.line, r.reason) for r in read_quarantine(spark, store).collect()}
    assert aside == {
        ("b.csv", 3): (FILES["b.csv"][2], "missing customer_id"),
        ("b.csv", 4): ("0x5,short", "field count"),
        ("b.csv", 5): (FILES["b.csv"][4], "missing id, month"),
    }


def test_a_batch_tried_again_replaces_itself(spark, tmp_path):
    store = BorrowerStore(str(tmp_path / "store"))
    begin_store(spark.createDataFrame([], spec.RAW_SCHEMA), store)
    lines = spark.createDataFrame([("a.csv", i, text) for i, text in enumerate(FILES["a.csv"], 1)], CSV_LINES_SCHEMA)
    for _ in range(2):
        add_lines(lines, store, "batch-0")
    assert spark.read.parquet(store.records).count() == 3
    assert {(r.id, r.month) for r in read_store(spark, store).collect()} == {("0x1", "May"), ("0x9", "June")}


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_whole_export_against_a_dictionary(spark, name):
    folder = table_dir(name)
    want = {r.id: tuple(r) for r in borrower_records(spark, folder).select(*spec.RAW_COLUMNS).collect()}
    records, _malformed = parse_intake(borrower_csv_lines(spark, folder))
    for r in sorted(records.collect(), key=lambda r: (r.file_name, r.line_no)):
        if None not in (r.id, r.customer_id, r.month):
            want[r.id] = tuple(r[c] for c in spec.RAW_COLUMNS)
    got = stream_queries.load_borrower_files(spark, folder)
    assert got.columns == spec.RAW_COLUMNS
    assert normalise(got.collect()) == normalise(want.values())
