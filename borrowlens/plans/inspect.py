"""Look at the stored prediction table: what the scoring job wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from borrowlens.sources.predictions import preview, read_predictions


def inspect_job(spark: SparkSession, path: str, n: int = 20, format: str = "parquet", order_by=None) -> DataFrame:
    """Read the latest snapshot of the table, print up to ``n`` rows and return them."""
    rows = preview(read_predictions(spark, path, format), n, order_by)
    rows.show(n)
    return rows
