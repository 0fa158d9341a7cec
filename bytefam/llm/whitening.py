"""Whitening of embeddings: projection on their leading principal components, scaled to unit variance.

Sums and the centred covariance are added up on the executors; only a matrix of the size of a vector
squared reaches the driver. There it is made tridiagonal by reflections, its leading eigenvalues are
found by counting sign changes, and their vectors by inverse iteration. The projection is sent back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors worked on at a time.
ROWS = 4096
#: Entries beyond this size don't fit the fixed-point form.
LARGEST = float(1 << 40)
#: Fixed-point form of a component: units in one, and what is added to keep numbers positive.
SCALE, SHIFT = 1024, 100_000


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a tridiagonal matrix similar to the symmetric ``a``, and the reflections to it."""
    a, mirrors = np.array(a, np.float64), []
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        size = np.sqrt((x / (top := np.abs(x).max() or 1.0)) @ (x / top)) * top
        v = x.copy()
        v[0] += np.copysign(size, x[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        mirrors.append(v)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = 2 * (p - (v @ p) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1 :, k] = a[k, k + 1 :] = 0
        a[k + 1, k] = a[k, k + 1] = -np.copysign(size, x[0])
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each of ``at``: negative terms of its Sturm sequence."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    count, q = np.zeros(len(at), np.int64), np.ones(len(at))
    for k, d in enumerate(diagonal):
        q = d - at - (off[k - 1] ** 2 / q if k else 0)
        q = np.where(np.abs(q) < tiny, -tiny, q)
        count += q < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by halving intervals to the last bit."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    margin = max(abs(low[0]), abs(high[0])) * 4 * np.finfo(float).eps * len(diagonal)
    low, high = low - margin, high + margin
    wanted = len(diagonal) - 1 - np.arange(count)
    for _ in range(200):
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        above = count_below(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, floor: float) -> np.ndarray:
    """Solve (T - shift) x = right for a tridiagonal T by elimination with row exchanges; pivots stay above ``floor``."""
    n = len(diagonal)
    main, upper, second, x = diagonal - shift, np.append(off, 0.0), np.zeros(n), right.copy()
    lower = np.append(off, 0.0)
    for k in range(n - 1):
        if abs(lower[k]) > abs(main[k]):
            main[k], lower[k] = lower[k], main[k]
            upper[k], main[k + 1] = main[k + 1], upper[k]
            second[k], upper[k + 1] = upper[k + 1], 0.0
            x[k], x[k + 1] = x[k + 1], x[k]
        if abs(main[k]) < floor:
            main[k] = floor
        factor = lower[k] / main[k]
        main[k + 1] -= factor * upper[k]
        upper[k + 1] -= factor * second[k]
        x[k + 1] -= factor * x[k]
    if abs(main[-1]) < floor:
        main[-1] = floor
    for k in range(n - 1, -1, -1):
        later = upper[k] * x[k + 1] if k + 1 < n else 0.0
        x[k] = (x[k] - later - (second[k] * x[k + 2] if k + 2 < n else 0.0)) / main[k]
    return x


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows.

    Vectors of eigenvalues that lie close together are made orthogonal to each other in each step of
    the iteration, so equal eigenvalues get different vectors.
    """
    size = float(np.abs(matrix).max(initial=0)) or 1.0
    diagonal, off, mirrors = tridiagonal(matrix / size)
    values = leading_eigenvalues(diagonal, off, count)
    norm = float(np.abs(diagonal).max(initial=0) + 2 * np.abs(off).max(initial=0)) or 1.0
    floor, random, vectors = norm * np.finfo(float).eps, np.random.default_rng(13), np.zeros((count, len(matrix)))
    begin = 0
    for k in range(count):
        if k and values[k - 1] - values[k] > 1e-3 * norm:
            begin = k
        x = random.standard_normal(len(matrix))
        for _ in range(5):
            x = solve_shifted(diagonal, off, values[k], x / np.linalg.norm(x), floor)
            for _ in range(2):
                x = x / np.abs(x).max()
                x -= vectors[begin:k].T @ (vectors[begin:k] @ x)
        vectors[k] = x / np.linalg.norm(x)
    for k in range(len(mirrors) - 1, -1, -1):
        tail = vectors[:, k + 1 :]
        tail -= 2 * np.outer(tail @ mirrors[k], mirrors[k])
    return values * size, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class Whitening:
    """What a fit learns: how many vectors it saw, their sums, and components with their variances."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Vectors in fixed-point form, centred, projected and scaled."""
        return (x - self.sums / self.n) @ self.components.T / np.sqrt(self.variances)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is neither null nor empty and holds finite numbers of up to ``LARGEST`` only."""
    value = F.col(column)
    finite = F.forall(value, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST))
    return vectors.where(value.isNotNull() & (F.size(value) > 0)).where(finite)


def fixed_point(rows: pa.RecordBatch, column: str) -> np.ndarray:
    """The vectors of a batch as whole numbers: ``floor(SCALE * c) + SHIFT``."""
    lists = rows.column(rows.schema.get_field_index(column))
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).astype(np.int64).reshape(rows.num_rows, -1) + SHIFT


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def summed(vectors: DataFrame, terms) -> np.ndarray:
    """The sum over all vectors of ``terms(batch)``, a flat array of one length.

    Each task adds up its own rows; Spark adds the tasks' results entry by entry.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for rows in slices(batches):
            part = terms(rows)
            total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["place", "value"])

    kind = "long" if terms.whole else "double"
    rows = vectors.mapInArrow(add, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return rows["value"].to_numpy()[np.argsort(rows["place"].to_numpy())]


@dataclass(frozen=True)
class _Sums:
    """Number of vectors and the sum of each component, exact."""

    column: str
    whole = True

    def __call__(self, rows: pa.RecordBatch) -> np.ndarray:
        return np.append(rows.num_rows, fixed_point(rows, self.column).sum(axis=0))


@dataclass(frozen=True)
class _Products:
    """Sums of products of all pairs of entries of the centred vectors, or of their whitened form."""

    column: str
    mean: np.ndarray
    model: Whitening | None = None
    whole = False

    def __call__(self, rows: pa.RecordBatch) -> np.ndarray:
        x = fixed_point(rows, self.column)
        centred = (x if self.model is None else self.model.apply(x)) - self.mean
        return (centred.T @ centred).ravel()


def fit(vectors: DataFrame, count: int, column: str = "embedding") -> Whitening | None:
    """Learn ``count`` components (or as many as the vectors span) from all usable vectors; None without any."""
    totals = summed(vectors, _Sums(column))
    if not len(totals):
        return None
    n, sums = int(totals[0]), totals[1:]
    covariance = summed(vectors, _Products(column, sums / n)).reshape(len(sums), -1) / n
    values, components = leading_components(covariance, min(count, len(sums)))
    trace = float(np.trace(covariance))
    spanned = values > trace * len(sums) * np.finfo(float).eps
    return Whitening(n, sums, components[spanned], values[spanned], trace)


def common_length(vectors: DataFrame, column: str) -> int:
    """The most frequent vector length, the larger one of equally frequent ones; 0 without vectors."""
    first = vectors.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return first.length if first else 0


def squared_deviation(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum over entries of (n * x - sum)^2, exact; null if it doesn't fit in 64 bits."""
    apart = n * x - sums
    fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
    return pa.array((apart * apart).sum(axis=1), mask=~fits)


def whiten(vectors: DataFrame, count: int = 8, column: str = "embedding") -> DataFrame:
    """The leading ``count`` whitened components of each vector, fitted on all of them.

    Returns one row per usable vector and component: vec_id, component (from 1, by falling
    variance), n (vectors in the fit), deviation (squared distance from the mean, times n^2 and in
    fixed-point units; null beyond 64 bits), whitened, explained (the component's share of all
    variance) and identity_error (largest entry by which the covariance of the whitened vectors
    differs from the identity).

    Vectors that are null, empty, hold null, non-finite or immense entries (beyond 2^40), or differ in length from most
    others take no part. Components without variance are left out, so equal vectors, a single one
    or an empty table give no rows. Repeated rows count as often as they occur.
    """
    spark = vectors.sparkSession
    rows = usable(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("embedding")), "embedding")
    rows = rows.where(F.size("embedding") == common_length(rows, "embedding"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(rows, count)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], schema)
    k = len(model.variances)
    left = summed(rows, _Products("embedding", np.zeros(k), model)).reshape(k, k) / model.n
    error = float(np.abs(left - np.eye(k)).max())
    shared = spark.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            x, size = fixed_point(batch, "embedding"), batch.num_rows
            each = pa.array(np.repeat(np.arange(size), k))
            yield pa.record_batch(
                {
                    "vec_id": batch.column(batch.schema.get_field_index("vec_id")).take(each),
                    "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)),
                    "n": pa.array(np.full(size * k, model.n)),
                    "deviation": squared_deviation(x, model.n, model.sums).take(each),
                    "whitened": pa.array(model.apply(x).ravel()),
                    "explained": pa.array(np.tile(model.variances / model.trace, size)),
                    "identity_error": pa.array(np.full(size * k, error)),
                }
            )

    return rows.mapInArrow(project, schema)
