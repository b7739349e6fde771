"""Quartiles and interquartile fences, approximate and exact, over many columns at once.

Approximate quartiles use Spark's mergeable quantile sketch (``percentile_approx``):
one aggregate computes both quartiles of every column in a single scan.

Exact quartiles are the values at 1-based rank ceil(p*n) of the sorted non-NULL,
non-NaN values. Sorting a whole column in one task (a global window or
``percentile_disc``, which keeps every distinct value in one buffer) does not scale,
so the exact rank is found by narrowing: a fine sketch over the whole column gives a
value band that must hold the wanted rank, the next scan counts the rows below the
band and sketches inside it, and once a band is small its distinct values are
counted exactly and resolved. Every pass is one distributed aggregate for all
targets together; only band boundaries and the final small bands reach the driver.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borrowlens import spec

# Sketch settings for the narrowing passes: 101 grid points, rank error 1e-3 of the band
# (small next to the 1% grid spacing, so a narrowed band keeps about 2% of the rows).
GRID = [i / 100 for i in range(101)]
GRID_ACCURACY = 1_000
GRID_ERROR = 1.0 / GRID_ACCURACY
# A band with at most this many rows, or a column with at most this many distinct
# values, is resolved by exact counting of its distinct values.
RESOLVE_ROWS = 20_000
RESOLVE_DISTINCT = 20_000


def clean_double(c) -> F.Column:
    """The value as double, NaN turned into NULL (floats widen exactly)."""
    col = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(~F.isnan(col), col)


def accuracy_for(relative_error: float) -> int:
    """``percentile_approx`` accuracy for a relative rank error."""
    return max(1, int(round(1.0 / relative_error)))


def approx_quartiles(df: DataFrame, cols, relative_error: float = spec.QUANTILE_RELATIVE_ERROR) -> DataFrame:
    """(column_name, n_values, q1, q3) per column from one sketch aggregate.

    q1 and q3 are values of the column within ``relative_error * n`` ranks of
    0.25n and 0.75n. NULL and NaN are ignored; a column without values gives NULL.
    """
    acc = accuracy_for(relative_error)
    aggs = []
    for i, c in enumerate(cols):
        v = clean_double(c)
        aggs += [F.count(v).alias(f"n{i}"), F.percentile_approx(v, [0.25, 0.75], acc).alias(f"q{i}")]
    row = df.agg(*aggs)
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n{i}").alias("n_values"),
                        F.col(f"q{i}")[0].cast("double").alias("q1"),
                        F.col(f"q{i}")[1].cast("double").alias("q3"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    )


def fences(q1, q3, k: float = spec.IQR_MULTIPLIER):
    """Tukey fences (q1 - k*iqr, q3 + k*iqr) in double; NULL in, NULL out."""
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def with_fences(quartiles: DataFrame, k: float = spec.IQR_MULTIPLIER) -> DataFrame:
    """Add lo and hi fences to a (column_name, q1, q3) frame."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumns({"lo": F.col("q1") - F.lit(k) * iqr, "hi": F.col("q3") + F.lit(k) * iqr})


@dataclass
class _Target:
    column: str
    k: int  # wanted 1-based rank among the column's values
    lo: float | None = None  # band [lo, hi]; None is unbounded
    hi: float | None = None
    below: int = 0  # rows with a value < lo
    size: int = 0  # rows with a value in the band
    grid: list | None = None  # sketch of the last band scanned, edges included
    grid_below: int = 0  # rows below that band
    grid_size: int = 0  # rows in it
    outer: tuple = (None, None)  # band that surely holds the rank
    distinct: int | None = None  # estimated distinct values in the band, when known
    value: float | None = None
    done: bool = False

    def settle(self, value: float) -> None:
        self.value, self.done = value, True

    def step_aside(self, down: bool) -> None:
        """The band missed the rank: go on in what the outer band has on that side of it."""
        low, high = self.outer
        self.lo, self.hi = (low, math.nextafter(self.lo, -math.inf)) if down else (math.nextafter(self.hi, math.inf), high)
        self.grid, self.size, self.distinct = None, sys.maxsize, None


def _in_band(v, t: _Target):
    cond = v.isNotNull()
    if t.lo is not None:
        cond = cond & (v >= F.lit(t.lo))
    if t.hi is not None:
        cond = cond & (v <= F.lit(t.hi))
    return cond


def _choose_band(t: _Target) -> tuple[float | None, float | None, float]:
    """Band within the current one that must hold rank ``t.k``, and its expected rows.

    A grid value at fraction f of the band has a rank within ``GRID_ERROR * m`` of
    f*m, so the largest one safely below the wanted rank bounds the band from below
    and the smallest one safely above bounds it from above.
    """
    m, r = t.grid_size, t.k - t.grid_below
    slack = GRID_ERROR * m + 1
    lo, hi, f_lo, f_hi = t.lo, t.hi, 0.0, 1.0
    for f, g in zip(GRID, t.grid):
        if g is not None and f * m + slack < r and (t.lo is None or g >= t.lo):
            lo, f_lo = g, f
    for f, g in reversed(list(zip(GRID, t.grid))):
        if g is not None and f * m - slack >= r and (t.hi is None or g <= t.hi):
            hi, f_hi = g, f
    return lo, hi, (f_hi - f_lo) * m + 2 * slack


def _sketch_pass(vals: DataFrame, targets: list[_Target], distinct: bool = False) -> None:
    """One scan: rows below and inside each band, a sketch of the band and, optionally,
    an estimate of its distinct values."""
    aggs = []
    for i, t in enumerate(targets):
        v = F.col(t.column)
        inside = _in_band(v, t)
        below = v.isNotNull() & (v < F.lit(t.lo)) if t.lo is not None else F.lit(False)
        aggs += [
            F.count(F.when(below, 1)).alias(f"b{i}"),
            F.count(F.when(inside, 1)).alias(f"m{i}"),
            F.count(F.when(v == F.lit(t.lo), 1)).alias(f"lo{i}"),
            F.count(F.when(v == F.lit(t.hi), 1)).alias(f"hi{i}"),
            F.percentile_approx(F.when(inside, v), GRID, GRID_ACCURACY).alias(f"g{i}"),
        ]
        if distinct:
            aggs.append(F.approx_count_distinct(F.when(inside, v), 0.05).alias(f"d{i}"))
    row = vals.agg(*aggs).collect()[0]
    for i, t in enumerate(targets):
        t.below, t.size, t.grid = row[f"b{i}"], row[f"m{i}"], row[f"g{i}"]
        # Estimates may be low by a few percent; the margin keeps exact counts bounded.
        t.distinct = int(row[f"d{i}"] * 1.2) if distinct else None
        t.grid_below, t.grid_size = t.below, t.size
        if not distinct:
            _narrow(t, row[f"lo{i}"], row[f"hi{i}"])


def _narrow(t: _Target, at_lo: int, at_hi: int) -> None:
    """Use a band's exact counts: the rank is outside, at an edge, or strictly between the edges.

    Without its edges a band has no very common value left that the last sketch saw, so
    each pass leaves fewer rows.
    """
    if t.k <= t.below:
        t.step_aside(down=True)
    elif t.k > t.below + t.size:
        t.step_aside(down=False)
    elif t.k <= t.below + at_lo:
        t.settle(t.lo)
    elif t.k > t.below + t.size - at_hi:
        t.settle(t.hi)
    else:
        t.below, t.size = t.below + at_lo, t.size - at_lo - at_hi
        t.lo = None if t.lo is None else math.nextafter(t.lo, math.inf)
        t.hi = None if t.hi is None else math.nextafter(t.hi, -math.inf)


def _resolve_pass(vals: DataFrame, targets: list[_Target]) -> None:
    """Count each band's distinct values exactly and read off the wanted ranks.

    Targets on the same column and band share one set of counts. A target whose band
    turns out not to hold its rank goes on beside that band.
    """
    bands: dict[tuple, int] = {}
    for t in targets:
        bands.setdefault((t.column, t.lo, t.hi), len(bands))
    parts = []
    for (column, lo, hi), i in bands.items():
        v = F.col(column)
        probe = _Target(column, 0, lo, hi)
        below = (v < F.lit(lo)) if lo is not None else F.lit(False)
        keep = v.isNotNull() & (below | _in_band(v, probe))
        parts.append(F.when(keep, F.struct(F.lit(i).alias("t"), F.when(~below, v).alias("v"))))
    pairs = vals.select(F.explode(F.array(*parts)).alias("p")).filter(F.col("p").isNotNull())
    counts = pairs.groupBy(F.col("p.t").alias("t"), F.col("p.v").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    by_band: dict[int, list] = {}
    for r in counts.collect():
        by_band.setdefault(r["t"], []).append((r["v"], r["n"]))
    for t in targets:
        rows = by_band.get(bands[(t.column, t.lo, t.hi)], [])
        below = sum(n for v, n in rows if v is None)
        seen, found = below, None
        for v, n in sorted((v, n) for v, n in rows if v is not None):
            seen += n
            if seen >= t.k:
                found = v
                break
        if found is None or below >= t.k:
            t.step_aside(down=below >= t.k)
        else:
            t.settle(found)


def exact_rank_values(vals: DataFrame, wanted: list[tuple[str, float]]) -> tuple[dict[str, int], list[float | None]]:
    """Exact discrete quantiles: for each (column, p), the value at 1-based rank ceil(p*n).

    ``vals`` holds double columns with NaN already removed; n counts a column's
    non-NULL values. Returns ({column: n}, [value per (column, p)]), None where the
    column has no values. The first scan counts, sketches and estimates distinct
    values of every column; a column with few rows or few distinct values is then
    counted exactly, and any other band is narrowed until it is small enough to count.
    """
    targets = [_Target(c, 0) for c, _p in wanted]
    if targets:
        _sketch_pass(vals, targets, distinct=True)
    sizes = {t.column: t.size for t in targets}
    for t, (_c, p) in zip(targets, wanted):
        t.k = rank_for(p, t.size)
        t.done = not (1 <= t.k <= t.size)
    pending = [t for t in targets if not t.done]
    while pending:
        resolve, scan = [], []
        for t in pending:
            small = t.size <= RESOLVE_ROWS or (t.distinct is not None and t.distinct <= RESOLVE_DISTINCT)
            t.outer = (t.lo, t.hi)
            if not small and t.grid is not None:
                t.lo, t.hi, expected = _choose_band(t)
                small, t.distinct = expected <= RESOLVE_ROWS, None
            (resolve if small else scan).append(t)
        if resolve:
            _resolve_pass(vals, resolve)
        if scan:
            _sketch_pass(vals, scan)
        pending = [t for t in pending if not t.done]
    return sizes, [t.value for t in targets]


def rank_for(p: float, n: int) -> int:
    """1-based rank ceil(p*n), computed exactly."""
    return math.ceil(Fraction(str(p)) * n)


def exact_quantile_values(df: DataFrame, cols, probs=(0.25, 0.75)) -> dict[str, tuple[int, list]]:
    """{column: (n, [value at each p])} with exact discrete quantiles."""
    vals = df.select([clean_double(c).alias(c) for c in cols])
    wanted = [(c, p) for c in cols for p in probs]
    sizes, values = exact_rank_values(vals, wanted)
    out = {c: (sizes.get(c, 0), []) for c in cols}
    for (c, _p), v in zip(wanted, values):
        out[c][1].append(v)
    return out


def exact_quartiles(df: DataFrame, cols) -> DataFrame:
    """(column_name, n_values, q1, q3) with exact discrete quartiles per column."""
    found = exact_quantile_values(df, cols)
    spark = df.sparkSession
    rows = [(c, found[c][0], found[c][1][0], found[c][1][1]) for c in cols]
    return spark.createDataFrame(rows, "column_name string, n_values bigint, q1 double, q3 double")


def quartiles(df: DataFrame, cols, relative_error: float = spec.QUANTILE_RELATIVE_ERROR) -> DataFrame:
    """(column_name, n_values, q1, q3): sketch quartiles, or exact ones when the error is 0."""
    if relative_error == 0:
        return exact_quartiles(df, cols)
    return approx_quartiles(df, cols, relative_error)


def iqr_fences(df: DataFrame, cols, k: float = spec.IQR_MULTIPLIER, relative_error: float = spec.QUANTILE_RELATIVE_ERROR) -> DataFrame:
    """(column_name, q1, q3, lo, hi): Tukey fences of each column, in double."""
    return with_fences(quartiles(df, cols, relative_error), k).select("column_name", "q1", "q3", "lo", "hi")
