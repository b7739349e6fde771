"""Message decoding, topic health and CSV intake checked against plain-Python readings."""

from __future__ import annotations

import csv
import io
import json

import pandas as pd
import pytest

from borrowlens import spec
from borrowlens.plans import message_queries, preparation_queries
from tests.conftest import table_dir

FOLDERS = ["sf0.001", "odd"]


def _python_fields(payload):
    """Field texts of one payload by Python's JSON reader; None when not one object."""
    if payload is None:
        return None
    try:
        text = payload.decode("utf-8")
        obj = json.loads(text, parse_float=str, parse_int=str, parse_constant=str)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for f in spec.MESSAGE_FIELDS:
        v = obj.get(spec.WIRE_NAMES[f])
        out.append(None if v is None else (v if isinstance(v, str) else json.dumps(v)))
    return out


def _messages(folder):
    return pd.read_parquet(f"{table_dir(folder)}/scoring_messages.parquet")


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_messages(spark, folder):
    got = {(r["partition_id"], r["msg_offset"]): tuple(r[f] for f in spec.MESSAGE_FIELDS) for r in message_queries.decode_messages(spark, table_dir(folder)).collect()}
    pdf = _messages(folder)
    assert len(got) == len(pdf)
    for p, o, v in zip(pdf.partition_id, pdf.msg_offset, pdf.msg_value):
        fields = _python_fields(v)
        want = tuple([None] * len(spec.MESSAGE_FIELDS)) if fields is None else tuple(fields)
        assert got[(int(p), int(o))] == want, (p, o, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_message_parse_report(spark, folder):
    row = message_queries.message_parse_report(spark, table_dir(folder)).collect()[0]
    pdf = _messages(folder).sort_values(["partition_id", "msg_offset"])
    parsed = [_python_fields(v) for v in pdf.msg_value]
    n_corrupt = sum(1 for f in parsed if f is None)
    n_null_id = sum(1 for f in parsed if f is not None and f[0] is None)
    n_incomplete = sum(1 for f in parsed if f is not None and any(x is None or x == "" for x in f[1:]))
    payloads = [bytes(v) for v in pdf.msg_value if v is not None]
    late = 0
    for _, part in pdf.groupby("partition_id"):
        latest = None
        for ts in part.msg_ts:
            if latest is not None and latest > ts:
                late += 1
            latest = ts if latest is None else max(latest, ts)
    want = (len(pdf), n_corrupt, n_null_id, n_incomplete, len(payloads) - len(set(payloads)), late)
    assert tuple(row) == want


def _python_intake(folder):
    lines = pd.read_parquet(f"{table_dir(folder)}/borrower_csv_lines.parquet").sort_values(["file_name", "line_no"])
    types = {f.name: f.dataType.simpleString() for f in spec.RAW_SCHEMA.fields}
    wire_to_column = {spec.WIRE_NAMES[c]: c for c in spec.RAW_COLUMNS}
    rows = []
    for _, group in lines.groupby("file_name"):
        texts = [t[:-1] if t.endswith("\r") else t for t in group.line]
        header = texts[0].split(",")
        for text in texts[1:]:
            if text.strip() == "" or text == texts[0]:
                continue
            if text.count('"') % 2 == 1:
                continue
            fields = next(csv.reader(io.StringIO(text)))
            if len(fields) != len(header) or len(fields) != len(spec.RAW_COLUMNS):
                continue
            record = {}
            for wire, value in zip(header, fields):
                name = wire_to_column[wire]
                value = None if value == "" else value
                if value is not None and types[name] == "int":
                    value = int(value) if value.strip().lstrip("+-").isdigit() and value.strip()[0] in "+-0123456789" else None
                elif value is not None and types[name] == "double":
                    try:
                        value = float(value)
                    except ValueError:
                        value = None
                record[name] = value
            rows.append(tuple(record[c] for c in spec.RAW_COLUMNS))
    return rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_read_csv_intake(spark, folder):
    got = sorted((tuple(r) for r in preparation_queries.read_csv_intake(spark, table_dir(folder)).collect()), key=repr)
    want = sorted(_python_intake(folder), key=repr)
    assert len(got) == len(want)
    assert got == want


def test_published_requests_decode_to_their_texts(spark):
    from pyspark.sql import functions as F

    from borrowlens.functions.messages import decoded_fields
    from borrowlens.sources.tables import score_requests

    folder = table_dir("sf0.001")
    published = message_queries.publish_score_requests(spark, folder)
    assert published.filter(F.col("msg_key").isNotNull()).count() == 0
    decoded = published.select(*decoded_fields(F.col("msg_value")))
    texts = score_requests(spark, folder).select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in spec.MESSAGE_FIELDS])
    assert decoded.count() == texts.count()
    assert decoded.exceptAll(texts).count() == 0 and texts.exceptAll(decoded).count() == 0
