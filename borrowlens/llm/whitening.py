"""Whitening of embeddings: centred, rotated to their main directions and scaled to variance 1.

Vectors are rounded to a grid first, so that equal ones are found exactly, and each distinct
vector counts once. Tasks add up the sums and, in a second pass, the products of the centred
vectors; only these matrices of dimension by dimension meet.

The components come from the scatter matrix without forming another product: a Cholesky
factorisation with pivots gives a triangular factor, and rotations of pairs of its columns
make them orthogonal (one-sided Jacobi). Then each column is a component times the root of
its eigenvalue, which keeps small eigenvalues accurate too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borrowlens.llm.common import slices, stored

#: Grid points per unit.
GRID = 256
SWEEPS = 60
#: Vectors in a slice.
ROWS = 4096
EXACT = "decimal(38,0)"
#: Column with the vector in steps of the grid.
VECTOR = "grid_vector"


@dataclass(frozen=True)
class Whitening:
    """Sums of the ``n`` distinct grid vectors per dimension, and their main directions.

    ``components`` holds unit vectors as columns, by falling eigenvalue; ``total`` is the sum of all eigenvalues.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    total: float


def on_grid(vector: Column) -> Column:
    """The vector in whole steps of the grid, rounded down; null if it is null or holds a null or non-finite entry."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID)))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with ``L @ L.T == matrix`` for a positive semidefinite matrix; one column for each rank.

    Each step takes the largest entry left on the diagonal. With rows in the order of the pivots L is triangular.
    """
    left = np.diag(matrix).astype(float)
    least = len(matrix) * np.finfo(float).eps * left.max(initial=0.0)
    factor = np.zeros((len(matrix), 0))
    while len(left) and factor.shape[1] < len(matrix) and left.max() > least:
        pivot = int(left.argmax())
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[left == 0] = 0.0  # earlier pivots
        factor = np.column_stack([factor, column])
        left = np.maximum(left - column**2, 0.0)
        left[pivot] = 0.0
    return factor


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; ``factor @ factor.T`` stays as it is.

    In each step every column is paired with another, as in a round-robin tournament, so the
    rotations of a step don't touch each other.
    """
    size = factor.shape[1]
    columns = np.column_stack([factor, np.zeros((len(factor), size % 2))])
    players = np.arange(columns.shape[1])
    for _ in range(SWEEPS):
        turned = False
        for _ in range(len(players) - 1):
            a, b = players[: len(players) // 2], players[::-1][: len(players) // 2]
            left, right = columns[:, a], columns[:, b]
            square_a, square_b, product = (left**2).sum(0), (right**2).sum(0), (left * right).sum(0)
            some = np.abs(product) > np.finfo(float).eps * np.sqrt(square_a * square_b)
            if some.any():
                turned = True
                slant = (square_b - square_a)[some] / (2 * product[some])
                tangent = np.where(slant < 0, -1.0, 1.0) / (np.abs(slant) + np.hypot(1, slant))
                cosine = 1 / np.hypot(1, tangent)
                sine = cosine * tangent
                columns[:, a[some]] = cosine * left[:, some] - sine * right[:, some]
                columns[:, b[some]] = sine * left[:, some] + cosine * right[:, some]
            players = np.concatenate([players[:1], players[-1:], players[1:-1]])
        if not turned:
            break
    return columns


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors as columns and eigenvalues of a positive semidefinite matrix, largest first."""
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    values = (columns**2).sum(0)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > len(scatter) * np.finfo(float).eps * values.sum()]
    return columns[:, order] / np.sqrt(values[order]), values[order]


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column without nulls as a matrix of whole numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors and their exact sums per dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, 0
        for part in slices(batches, ROWS):
            x = _matrix(part.column(0))
            n += len(x)
            total = total + (x >> 32).sum(0).astype(object) * (1 << 32) + (x & 0xFFFFFFFF).sum(0).astype(object)
        if n:
            values = [n, *total]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values, pa.decimal128(38))], ["place", "value"])

    added = vectors.mapInArrow(run, f"place int, value {EXACT}").groupBy("place").agg(F.sum("value").cast(EXACT).alias("value"))
    n, *sums = [int(r.value) for r in added.orderBy("place").collect()] or [0]
    return n, sums


def _scatter(vectors: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum of the products of centred vectors. Each task adds up its own; rows of the matrix are then added apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros((len(mean), len(mean)))
        for part in slices(batches, ROWS):
            centred = _matrix(part.column(0)) - mean
            own += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(len(mean)), pa.int32()), pa.array(list(own), pa.list_(pa.float64()))], ["line", "products"])

    def add(lines: pa.Table) -> pa.Table:
        total = lines.column("products").combine_chunks().flatten().to_numpy().reshape(lines.num_rows, -1).sum(0)
        return pa.table({"line": lines.column("line")[:1], "products": pa.array([total], pa.list_(pa.float64()))})

    schema = "line int, products array<double>"
    lines = vectors.mapInArrow(run, schema).groupBy("line").applyInArrow(add, schema).orderBy("line").collect()
    return np.array([r.products for r in lines])


def fit_whitening(vectors: DataFrame) -> Whitening | None:
    """Fit on a table of distinct grid vectors of one length (column ``grid_vector``); None if it is empty."""
    n, sums = _sums(vectors.select(VECTOR))
    if not n or not sums:
        return None
    components, eigenvalues = principal_components(_scatter(vectors.select(VECTOR), np.array([s / n for s in sums])) / n)
    return Whitening(n, sums, components, eigenvalues, float(eigenvalues.sum()))


def _deviations(x: np.ndarray, model: Whitening) -> list[int]:
    """Exact sums over the dimensions of ``(n * x - sum) ** 2``."""
    largest = model.n * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums))
    kind = np.int64 if len(model.sums) * largest**2 < 1 << 62 else object
    return ((model.n * x.astype(kind) - np.array(model.sums, kind)) ** 2).sum(1).tolist()


def whiten(vectors: DataFrame, model: Whitening, components: int) -> DataFrame:
    """Add ``deviation`` and the first ``components`` values, ``whitened``, to vectors in a column ``grid_vector``.

    There are fewer values if the vectors the model was fitted on span fewer dimensions.
    ``deviation`` is the exact squared distance to the mean, times the squared number of
    fitted vectors.
    """
    mean = np.array([s / model.n for s in model.sums])
    directions = (model.components / np.sqrt(model.eigenvalues))[:, :components]
    at = vectors.columns.index(VECTOR)
    names = [*vectors.columns, "deviation", "whitened"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, ROWS):
            x = _matrix(part.column(at))
            added = [pa.array(_deviations(x, model), pa.decimal128(38)), pa.array(list((x - mean) @ directions), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*part.columns, *added], names)

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in vectors.schema)
    return vectors.mapInArrow(run, f"{schema}deviation {EXACT}, whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest distance between an entry of the whitened values' covariance and the identity matrix."""
    value = lambda i: F.element_at("whitened", i + 1)
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    covariances = whitened.agg(*(F.covar_pop(value(i), value(j)).alias(f"c{i}_{j}") for i, j in pairs)).first()
    return max((abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs)), default=0.0)


def whiten_embeddings(embeddings: DataFrame, vector: str = "embedding", components: int = 4) -> DataFrame:
    """Whitened values of each embedding, one row for each embedding and component.

    Returns the table's other columns with ``component`` (from 1), ``n`` (distinct vectors),
    ``deviation``, ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error``. Columns of these names in the table are replaced.

    Rows whose vector is null, empty or holds a null, NaN or infinite entry are left out. All
    others must have the same length, or an error is raised. Repeated rows are kept, though
    their vector counts once in the fit. Components without variance don't exist, so a table
    of equal vectors gives no rows, and neither does an empty one.
    """
    added = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    others = [c for c in embeddings.columns if c.lower() not in (vector.lower(), VECTOR, *added)]
    rows = stored(embeddings.select(*others, on_grid(F.col(vector)).alias(VECTOR)).where(F.size(VECTOR) > 0), "grid-vectors")
    lengths = rows.agg(F.min(F.size(VECTOR)), F.max(F.size(VECTOR))).first()
    if lengths[0] != lengths[1]:
        raise ValueError(f"vectors have {lengths[0]} to {lengths[1]} entries")
    distinct = stored(rows.select(VECTOR).distinct(), "distinct-vectors")
    model = fit_whitening(distinct)
    found = 0 if model is None else min(components, len(model.eigenvalues))
    if not found:
        schema = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
        return rows.select(*others).limit(0).join(embeddings.sparkSession.createDataFrame([], schema))
    error = identity_error(whiten(distinct, model, found), found)
    shares = F.array(*(F.lit(float(v / model.total)) for v in model.eigenvalues[:found]))
    values = whiten(rows, model, found).select(*others, "deviation", F.posexplode("whitened").alias("component", "whitened"))
    return values.select(
        *others, (F.col("component") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", F.get(shares, "component").alias("explained"), F.lit(float(error)).alias("identity_error")
    )
