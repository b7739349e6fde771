"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.functions.casts import lenient_float, lenient_int
from borrowlens.functions.codes import encode, history_months_positional, history_months_units
from borrowlens.functions.messages import decoded_fields, is_json_object, message_json


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


FLOAT_CASES = [
    ("28", 28.0), (" 12 ", 12.0), ("\t12\n", 12.0), ("28_", None), ("_", None), ("__10000__", None),
    ("1_000", None), ("0x10", None), ("", None), (None, None), ("3.0", 3.0), ("3.7", 3.7), ("-3.7", -3.7),
    (".5", 0.5), ("1e3", 1000.0), ("NaN", "nan"), ("2147483648", 2147483648.0), ("12f", None),
    ("Infinity", math.inf), ("-Infinity", -math.inf), ("3.", 3.0), (".", None), ("+5", 5.0), ("n/a", None),
]


def test_lenient_float(spark):
    got = _one_column(spark, [v for v, _ in FLOAT_CASES], lambda c: lenient_float(c).cast("double"))
    for (text, want), value in zip(FLOAT_CASES, got):
        if want == "nan":
            assert value is not None and math.isnan(value), text
        elif want is None:
            assert value is None, text
        else:
            assert value == pytest.approx(want, rel=1e-6), text


INT_CASES = [
    ("28", 28), (" 12 ", 12), ("28_", None), ("_", None), ("1_000", None), ("0x10", None), ("", None),
    (None, None), ("3.0", 3), ("3.7", 3), ("-3.7", -3), ("-3.0", -3), (".5", 0), ("3.", 3), ("1e3", None),
    ("NaN", None), ("2147483648", None), ("2147483647", 2147483647), ("n/a", None), ("8_", None), (".", None),
]


def test_lenient_int(spark):
    got = _one_column(spark, [v for v, _ in INT_CASES], lenient_int)
    assert got == [want for _, want in INT_CASES]


HISTORY_CASES = [
    ("NA", 0, 0),
    ("22 Years 1 Months", 265, 265),
    ("22 Years and 1 Months", 264, 265),
    ("1 Year 2 Months", 2, 14),
    ("3 Years 1 Month", 36, 37),
    ("5 Years", None, 60),
    ("", None, None),
    (None, None, None),
    ("ten Years and 2 Months", None, None),
    (" 22 Years and 1 Months", 0, 265),
    ("x Years 1 Months", None, None),
]


def test_history_months_positional(spark):
    got = _one_column(spark, [v for v, _, _ in HISTORY_CASES], history_months_positional)
    assert got == [want for _, want, _ in HISTORY_CASES]


def test_history_months_units(spark):
    got = _one_column(spark, [v for v, _, _ in HISTORY_CASES], history_months_units)
    assert got == [want for _, _, want in HISTORY_CASES]


def test_encode_is_exact_and_never_null(spark):
    values = ["Doctor", "doctor", " Doctor", "Médico", "_______", "", None, "Manager"]
    got = _one_column(spark, values, lambda c: encode(c, spec.OCCUPATION_CODES, spec.OCCUPATION_DEFAULT))
    assert got == [12, -1, -1, -1, -1, -1, -1, 15]


# Message payloads below are made up for the test.
PAYLOADS = [
    (b'{"ID": "a1", "Age": "42.0", "Annual_Income": 1234.50, "Extra": "x"}', True, "a1", "42.0", "1234.50"),
    (b'{"Note": "\\"Age\\": 5,", "Age": 1e3, "Annual_Income": 7}', True, None, "1e3", "7"),
    (b'{"id": "a2", "Age": ""}', True, None, "", None),
    (b'[{"ID": "a3"}]', False, None, None, None),
    (b"null", False, None, None, None),
    (b"", False, None, None, None),
    (None, False, None, None, None),
    (b'{"ID": "a4", "Age": "1"', False, None, None, None),
    (b'{"ID": "\xff\xfe", "Age": "1"}', False, None, None, None),
    (b"42", False, None, None, None),
    (b'{"ID": null, "Age": "7"}', True, None, "7", None),
]


def test_decoded_fields(spark):
    df = spark.createDataFrame([(i, p[0]) for i, p in enumerate(PAYLOADS)], "i int, v binary")
    fields = decoded_fields(F.col("v"))
    rows = df.orderBy("i").select(is_json_object(F.col("v")).alias("ok"), *fields).collect()
    for (payload, ok, rid, age, income), r in zip(PAYLOADS, rows):
        assert (r["ok"], r["id"], r["age"], r["annual_income"]) == (ok, rid, age, income), payload


def test_message_json_roundtrip(spark):
    rows = [("r1", "1.5", None), ("r2", " 7 ", "x\"y"), (None, "", "")]
    df = spark.createDataFrame(rows, "id string, age string, annual_income string")
    fields = ["id", "age", "annual_income"]
    encoded = df.select(F.encode(message_json(fields), "UTF-8").alias("v"))
    back = encoded.select(*decoded_fields(F.col("v"), fields)).collect()
    assert [tuple(r) for r in back] == [tuple("" if x is None else x for x in row) for row in rows]
