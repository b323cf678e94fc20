"""Whitens embeddings: rotates and scales them so that their covariance is the identity.

Spark reads the vectors and adds up their scatter; only sums over all vectors
(as many numbers as there are pairs of dimensions) reach the driver. There a
Cholesky factor with pivoting is taken, and one-sided Jacobi rotations make its
columns orthogonal. Their norms give the eigenvalues, their directions the
components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.llm import textscan
from claimrisk.session import materialize

STEPS_PER_UNIT = 64
OFFSET = 1_000_000
# Larger grid places are cut to this, so that sums stay exact.
LARGEST = 2.0**40
_MERGE_TASKS = 16
_OUT_ROWS = 1 << 16


def on_grid(vector: Column) -> Column:
    """Vector entries as whole numbers: floor(64 * c) + 1,000,000."""
    return F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS_PER_UNIT, F.lit(LARGEST)), F.lit(-LARGEST))) + OFFSET)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """Sum of ``part`` over all batches of column x; added up in tasks first, and then in fewer tasks."""

    def add(batches: Iterator[pa.RecordBatch], value: Callable[[pa.RecordBatch], np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                one = value(batch)
                total = one if total is None else total + one
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.astype(kind).tobytes()], pa.binary())], ["total"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(batches, lambda b: part(_matrix(b.column(0))))

    def then(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(batches, lambda b: sum(np.frombuffer(x.as_py(), kind) for x in b.column(0)))

    partial = textscan.map_batches(rows.select("x"), first, "total binary").repartition(_MERGE_TASKS)
    return sum(np.frombuffer(r.total, kind) for r in textscan.map_batches(partial, then, "total binary").collect())


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``F`` with F F' = ``matrix`` (symmetric, no negative eigenvalues) and one column per rank.

    Rows are in the matrix's own order; in the order of the pivots they are a
    lower triangle.
    """
    left, size = matrix.copy(), len(matrix)
    factor = np.zeros((size, size))
    limit = np.finfo(float).eps * size * max(np.diag(matrix).max(initial=0.0), 0.0)
    for k in range(size):
        pivot = int(np.argmax(np.diag(left)))
        if left[pivot, pivot] <= limit:
            return factor[:, :k]
        factor[:, k] = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(factor[:, k], factor[:, k])
        left[pivot, :] = left[:, pivot] = 0
    return factor


def principal_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors (columns) of a symmetric matrix without negative ones."""
    columns = pivoted_cholesky(matrix).T.copy()
    turned = True
    while turned:
        turned = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b = columns[i], columns[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= 1e-15 * np.sqrt(aa * bb):
                    continue
                turned = True
                slope = (bb - aa) / (2 * ab)
                tangent = (1.0 if slope >= 0 else -1.0) / (abs(slope) + np.hypot(1.0, slope))
                cosine = 1 / np.hypot(1.0, tangent)
                columns[i], columns[j] = cosine * (a - tangent * b), cosine * (tangent * a + b)
    norms = np.sqrt((columns**2).sum(axis=1))
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, (columns[order] / norms[order, None]).T


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Whitened coordinates of each vector on the leading components.

    Needs ``vec_id`` and ``embedding`` (array of numbers); other columns are
    ignored. Rows whose vector is null, empty or holds a null, NaN or infinite
    entry are left out, and so are vectors of another length than most (the
    longer of equally frequent lengths stays). Entries are first put on a grid
    (``on_grid``). Each distinct vector counts once in the fit, however often
    it repeats; every row is returned. Returns one row per vector and
    component: vec_id, component (from 1, by falling variance), n (distinct
    vectors), deviation (sum over dimensions of (n * x - sum)^2; null if it
    does not fit into a long), whitened, explained (share of the variance) and
    identity_error (the largest error of the whitened covariance). There are
    fewer components where the vectors span fewer dimensions, and no rows if
    all are equal or the table is empty.
    """
    usable = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    placed = embeddings.filter(F.coalesce(usable, F.lit(False)) & (F.size("embedding") > 0)).select("vec_id", on_grid(F.col("embedding")).alias("x"))
    lengths = placed.groupBy(F.size("x").alias("size")).count().agg(F.max(F.struct("count", "size")).alias("most")).first().most
    size = lengths["size"] if lengths else 0
    placed = placed.filter(F.size("x") == size)
    fit = materialize(placed.select("x").distinct(), "distinct-vectors")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not size:
        return embeddings.sparkSession.createDataFrame([], schema)

    totals = _total(fit, lambda x: np.r_[len(x), x.sum(axis=0)], np.int64)
    n, sums = int(totals[0]), totals[1:]
    near_mean = sums // n
    rest = (sums - near_mean * n) / n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - near_mean) - rest

    def scatter(x: np.ndarray) -> np.ndarray:
        c = centred(x)
        return (c.T @ c).ravel()

    covariance = _total(fit, scatter, np.float64).reshape(size, size) / n
    values, axes = principal_axes((covariance + covariance.T) / 2)
    scaled = (axes / np.sqrt(values))[:, :components]
    explained = (values / np.trace(covariance))[:components]
    kept = scaled.shape[1]
    if not kept:
        return embeddings.sparkSession.createDataFrame([], schema)

    def white_moments(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ scaled
        return np.r_[w.sum(axis=0), (w.T @ w).ravel()]

    moments = _total(fit, white_moments, np.float64) / n
    mean, second = moments[:kept], moments[kept:].reshape(kept, kept)
    error = float(np.abs(second - np.outer(mean, mean) - np.eye(kept)).max())

    def deviations(x: np.ndarray) -> pa.Array:
        apart = n * centred(x)
        fits = (apart**2).sum(axis=1) < 2.0**62
        exact = n * (x - near_mean) - (sums - near_mean * n)
        return pa.array((exact**2).sum(axis=1), mask=~fits)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _OUT_ROWS // kept + 1):
                part = batch.slice(at, _OUT_ROWS // kept + 1)
                x = _matrix(part.column(1))
                row = pa.array(np.repeat(np.arange(len(x)), kept))
                many = len(x) * kept
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(row),
                        pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(many, n)),
                        deviations(x).take(row),
                        pa.array((centred(x) @ scaled).ravel()),
                        pa.array(np.tile(explained, len(x))),
                        pa.array(np.full(many, error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return textscan.map_batches(placed, project, schema)
