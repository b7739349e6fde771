"""Shared fixtures: one local Spark session, DuckDB over the same tables, comparisons."""

from __future__ import annotations

import contextlib
import io
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "borrower_records",
    "borrower_csv_lines",
    "score_requests",
    "scoring_messages",
    "prediction_history",
    "code_dictionary",
    "scoring_runs",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("borrowlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="borrowlens-tests-"))
    yield session


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalise(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, con, sql: str, numeric_text_columns=()):
    """Compare a Spark result with DuckDB's answer as multisets (floats to 6 decimals)."""
    got_rows = [tuple(r) for r in spark_df.collect()]
    want_rows = [tuple(r) for r in con.execute(sql).fetchall()]
    idx = [spark_df.columns.index(c) for c in numeric_text_columns]

    def fix(rows):
        out = []
        for r in rows:
            r = list(r)
            for i in idx:
                try:
                    r[i] = float(r[i])
                except (TypeError, ValueError):
                    pass
            out.append(tuple(r))
        return out

    got, want = normalise(fix(got_rows)), normalise(fix(want_rows))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, f"{len(diff)} rows differ, e.g. {diff[:3]}"


def physical_plan(df) -> str:
    """The formatted physical plan text of a DataFrame."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()
