"""Interquartile outlier removal, sequential or in one pass.

Sequential removal follows the credit preparation: for each numeric column in a
fixed order, the quartiles are computed on the rows that survived the previous
columns, and rows outside that column's fences go. Column order therefore changes
the result. Each step is one aggregate over the persisted numeric columns with the
earlier filters applied; only two numbers per column reach the driver, and they
return to the plan as literals, so the final plan is a chain of narrow filters that
Catalyst fuses into one codegen stage. A lost cached block is recomputed from the
short lineage (scan, fill, cast), so the steps survive losing executors.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.operators.quantiles import accuracy_for, clean_double, exact_quantile_values, fences


def _quartiles(df: DataFrame, cols, method: str, relative_error: float) -> dict[str, tuple]:
    """{column: (q1, q3)} by the chosen method, in one job (approx) or a few (exact)."""
    if method == "exact":
        found = exact_quantile_values(df, cols)
        return {c: tuple(found[c][1]) for c in cols}
    if method != "approx":
        raise ValueError(f"unknown quantile method: {method}")
    acc = accuracy_for(relative_error)
    row = df.agg(*[F.percentile_approx(clean_double(c), [0.25, 0.75], acc).alias(f"q{i}") for i, c in enumerate(cols)]).collect()[0]
    out = {}
    for i, c in enumerate(cols):
        q = row[f"q{i}"]
        out[c] = (None, None) if q is None else (float(q[0]), float(q[1]))
    return out


def fence_filter(col: str, lo, hi) -> F.Column:
    """Keep lo <= value <= hi, compared as double; NULL and NaN values drop the row.

    NaN sorts above every number in Spark, so with finite fences the two comparisons
    also reject NaN. Missing or NaN fences keep nothing.
    """
    if lo is None or hi is None or math.isnan(lo) or math.isnan(hi):
        return F.lit(False)
    v = F.col(col).cast("double")
    return (v >= F.lit(float(lo))) & (v <= F.lit(float(hi)))


def compute_fences(
    df: DataFrame,
    cols=spec.NUMERIC_COLUMNS,
    k: float = spec.IQR_MULTIPLIER,
    relative_error: float = spec.QUANTILE_RELATIVE_ERROR,
    method: str = "approx",
    sequential: bool = True,
) -> list[tuple[str, float | None, float | None]]:
    """[(column, lo, hi)] in application order.

    Sequential fences are computed one column at a time on the survivors of the
    earlier columns; otherwise all are computed once on the whole input.
    """
    # Only the fenced columns are kept, widened (exactly) to double: the steps never
    # look at anything else, and plain column-against-literal fences let the cached
    # columnar scan skip whole batches by their min/max statistics.
    cached = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = []
        if sequential:
            current = cached
            for c in cols:
                q1, q3 = _quartiles(current, [c], method, relative_error)[c]
                lo, hi = fences(q1, q3, k)
                result.append((c, lo, hi))
                current = current.filter(fence_filter(c, lo, hi))
        else:
            found = _quartiles(cached, list(cols), method, relative_error)
            for c in cols:
                lo, hi = fences(*found[c], k)
                result.append((c, lo, hi))
        return result
    finally:
        cached.unpersist()


def apply_fences(df: DataFrame, bounds) -> DataFrame:
    """Keep rows inside every (column, lo, hi) fence."""
    cond = F.lit(True)
    for c, lo, hi in bounds:
        cond = cond & fence_filter(c, lo, hi)
    return df.filter(cond)


def remove_outliers(
    df: DataFrame,
    cols=spec.NUMERIC_COLUMNS,
    k: float = spec.IQR_MULTIPLIER,
    relative_error: float = spec.QUANTILE_RELATIVE_ERROR,
    method: str = "approx",
    sequential: bool = True,
) -> DataFrame:
    """Drop rows outside the interquartile fences of the given columns.

    ``method`` is ``"approx"`` (sketch with ``relative_error``) or ``"exact"``
    (discrete quartiles at ranks ceil(n/4) and ceil(3n/4)). Rows with a NULL or NaN
    value in a fenced column go. No survivors gives an empty frame.
    """
    return apply_fences(df, compute_fences(df, cols, k, relative_error, method, sequential))
