"""Whitening of embeddings: uncorrelated components of unit variance, fitted exactly.

Entries are put on an integer grid, so every sum is exact at any table size. The tasks add
up squares only: of every dimension and of every sum of two dimensions, after taking an
integer close to the mean away. These give variances, and by polarisation
``2 cov(a, b) = var(a + b) - var(a) - var(b)`` all covariances. What reaches the driver is
one number per pair of dimensions, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.llm.common import stored

GRID = 64  # steps per unit
OFFSET = 1_000_000  # keeps grid values of usual entries positive
LARGEST = 2.0**44  # entries from here on count as not finite
NO_VARIANCE = 1e-12  # share of the largest eigenvalue below which a direction counts as flat


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation. ``sums`` are per dimension over the ``rows`` fitted vectors."""

    rows: int
    sums: tuple[int, ...]
    origin: np.ndarray
    vectors: np.ndarray  # one unit eigenvector per column, by falling eigenvalue
    values: np.ndarray
    explained: np.ndarray
    identity_error: float


def grid_vector(vector: Column) -> Column:
    """The vector on the integer grid; NULL when it is NULL or has a NULL or non-finite entry."""
    unusable = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) >= LARGEST))
    entries = F.transform(vector, lambda c: F.floor(c.cast("double") * GRID).cast("long") + OFFSET)
    return F.when(~unusable, entries)


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(column)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def exact(values: np.ndarray, bound: int) -> np.ndarray:
    """``values`` in a form whose results up to ``bound`` do not overflow."""
    return values if bound < 2**63 else values.astype(object)


def pair_squares(vectors: DataFrame, origin: np.ndarray) -> dict[tuple[int, int], int]:
    """Sum of ``(x[a] + x[b])**2`` by ``(a, b)``, and of ``x[a]**2`` by ``(a, a)``, relative to ``origin``."""
    size = len(origin)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(size - a, dtype=object) for a in range(size)]
        for batch in batches:
            x = matrix(batch, "x") - origin
            if len(x):
                x = exact(x, 4 * int(np.abs(x).max()) ** 2 * len(x))
                for a in range(size):
                    sums = x[:, a:] + x[:, a:a + 1]
                    sums[:, 0] = x[:, a]
                    totals[a] += (sums * sums).sum(axis=0).astype(object)
        rows = [(a, a + k, Decimal(int(total))) for a in range(size) for k, total in enumerate(totals[a])]
        a, b, squares = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(squares, pa.decimal128(38, 0))], ["a", "b", "squares"])

    partial = vectors.select("x").mapInArrow(add_up, "a int, b int, squares decimal(38,0)")
    return {(r.a, r.b): int(r.squares) for r in partial.groupBy("a", "b").agg(F.sum("squares").alias("squares")).collect()}


def fit(df: DataFrame, column: str, components: int) -> Whitening | None:
    """The whitening of the different grid vectors in ``column``; None when there are none.

    Vectors that :func:`grid_vector` refuses take no part. Of vectors of different lengths
    the most frequent length is fitted, the longer one of equally frequent ones.
    """
    grid = df.select(grid_vector(F.col(f"`{column}`")).alias("x")).where(F.size("x") > 0)
    vectors = stored(grid.groupBy("x").agg(F.lit(1)).select("x"), "grid-vectors")
    lengths = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return None
    size, n = lengths
    vectors = vectors.where(F.size("x") == size)
    sums = tuple(int(s) for s in vectors.agg(*(F.sum(F.col("x")[i].cast("decimal(38,0)")) for i in range(size))).first())
    origin = np.array([round(s / n) for s in sums], dtype=np.int64)
    squares = pair_squares(vectors, origin)

    left = [s - n * int(o) for s, o in zip(sums, origin)]  # sums relative to the origin
    variance = [n * squares[a, a] - left[a] ** 2 for a in range(size)]
    covariance = np.empty((size, size))
    for a in range(size):
        covariance[a, a] = variance[a] / n**2
        for b in range(a + 1, size):
            of_sum = n * squares[a, b] - (left[a] + left[b]) ** 2
            covariance[a, b] = covariance[b, a] = (of_sum - variance[a] - variance[b]) / (2 * n**2)

    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    kept = min(components, int((values > max(values[0], 0) * NO_VARIANCE).sum()))
    values, directions = values[:kept], directions[:, :kept]
    largest = np.abs(directions).argmax(axis=0)
    directions = directions * np.sign(directions[largest, range(kept)])
    scaled = directions / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(kept)).max(initial=0.0)
    return Whitening(n, sums, origin, directions, values, values / max(np.trace(covariance), np.finfo(float).tiny), float(error))


def whiten(df: DataFrame, column: str, model: Whitening) -> DataFrame:
    """The rows of ``df`` that the whitening applies to, with two columns more.

    ``whitened`` holds one double per component. ``deviation`` is the exact sum over the
    dimensions of ``(rows * x - sums)**2``. Rows are left out when their vector is NULL, has
    NULL or non-finite entries, or another length than the fitted ones. Repeated rows stay.
    Columns of ``df`` with the added names are replaced.
    """
    n, size = model.rows, len(model.origin)
    rest = np.array([(s - n * int(o)) for s, o in zip(model.sums, model.origin)], dtype=object)
    mean, scaled = (rest / n).astype(float), model.vectors / np.sqrt(model.values)
    most_rest = max(abs(int(r)) for r in rest)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch, "grid vector").reshape(-1, size) - model.origin
            furthest = n * int(np.abs(x).max(initial=0)) + most_rest
            gaps = exact(x, size * furthest**2) * n - (rest if size * furthest**2 >= 2**63 else rest.astype(np.int64))
            deviation = [Decimal(int(d)) for d in (gaps * gaps).sum(axis=1)]
            whitened = (x - mean) @ scaled
            ends = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(deviation, pa.decimal128(38, 0)), pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))],
                [*batch.schema.names[:-1], "deviation", "whitened"])

    kept = [f for f in df.schema if f.name not in ("deviation", "whitened")]
    rows = df.select(*(F.col(f"`{f.name}`") for f in kept), grid_vector(F.col(f"`{column}`")).alias("grid vector")).where(F.size("grid vector") == size)
    schema = T.StructType([*kept, T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(apply, schema)
