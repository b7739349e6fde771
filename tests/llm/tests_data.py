"""The test folders and a reader that doesn't use Spark."""

import os

import duckdb

FOLDERS = [os.path.join(os.environ["TEST_DATA_DIR"], name) for name in ("sf0.01", "odd")]


def read(folder: str, table: str, columns: str) -> list[tuple]:
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{folder}/{table}.parquet')").fetchall()
