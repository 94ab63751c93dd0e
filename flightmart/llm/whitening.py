"""Whitening of embeddings: leading principal components with unit variance, uncorrelated.

The covariance is summed over all vectors by Spark; only that matrix reaches the
driver. Its leading eigenvalues are isolated by slicing the spectrum: an LDL^T
factorisation of the shifted matrix has as many positive pivots as eigenvalues lie
above the shift. Rayleigh quotient iteration then converges to each one, and two
more counts prove that it is the one of that number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries become whole numbers: this many steps per unit, then moved to be positive.
STEPS, OFFSET = 1024, 100_000
#: Vectors handled at a time.
ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into its leading components: fitted to ``n`` vectors whose components sum to ``sums``."""

    n: int
    sums: list[int]
    directions: np.ndarray  # one unit vector per column
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The whitened components of rows of whole numbers."""
        return (x - self.mean) @ (self.directions / np.sqrt(self.variances))


def usable(vector: Column) -> Column:
    """True for vectors that hold only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and whole-numbered vectors, a few at a time."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            part = batch.slice(start, ROWS)
            values = pc.list_flatten(part["embedding"]).to_numpy(zero_copy_only=False).astype(np.float64)
            yield part["vec_id"], np.floor(STEPS * values).astype(np.int64).reshape(-1, size) + OFFSET


def _sum_matrices(vectors: DataFrame, size: int, width: int, rows) -> np.ndarray:
    """The sum over all vectors of the outer products of ``rows(x)``, each of ``width`` numbers, with themselves."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for _, x in _blocks(batches, size):
            own = rows(x)
            total += own.T @ own
        yield pa.record_batch({"cell": np.arange(width * width), "value": total.reshape(-1)})

    out = np.zeros(width * width)
    for row in vectors.mapInArrow(summed, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect():
        out[row["cell"]] = row["value"]
    return out.reshape(width, width)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    a = matrix.astype(np.float64).copy()
    for k in range(len(a) - 2):
        column = a[k + 1 :, k]
        v = column.copy()
        v[0] += np.copysign(np.linalg.norm(column), column[0])
        if norm := np.linalg.norm(v):
            v /= norm
            a[k + 1 :, :] -= 2 * np.outer(v, v @ a[k + 1 :, :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix's LDL^T factorisation."""
    least = np.finfo(float).tiny ** 0.5
    pivot, count = diagonal[0] - shift, 0
    for i in range(len(diagonal)):
        if i:
            pivot = diagonal[i] - shift - beside[i - 1] ** 2 / pivot
        if abs(pivot) < least:
            pivot = -least
        count += pivot > 0
    return count


def _isolated(diagonal: np.ndarray, beside: np.ndarray, number: int, low: float, high: float, closest: float) -> tuple[float, float]:
    """An interval with the ``number``-th largest eigenvalue, and no other in it or as far again on either side.

    Of eigenvalues within about ``closest`` of each other it may hold several.
    """
    while (width := high - low) > closest:
        if count_above(diagonal, beside, high + width) == number - 1 and count_above(diagonal, beside, low - width) == number:
            break
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(diagonal, beside, middle) >= number else (low, middle)
    return low, high


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance matrix and their unit eigenvectors, as columns.

    Eigenvalues that rounding can't tell from zero are left out. Equal ones get any orthonormal vectors.
    """
    size = len(matrix)
    diagonal, beside = tridiagonal(matrix)
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    top = float((diagonal + reach).max())
    noise = max(top, 0.0) * size * np.finfo(float).eps
    values, vectors = [], np.zeros((size, 0))
    random = np.random.default_rng(11)
    for number in range(1, min(k, count_above(diagonal, beside, 4 * noise)) + 1):
        low, high = _isolated(diagonal, beside, number, 0.0, top + noise, 64 * noise)
        shift = (low + high) / 2
        # Directions found before are moved out of the way, so that equal eigenvalues give new ones.
        rest = matrix - (vectors * (np.array(values) + top)) @ vectors.T
        vector = random.normal(size=size)
        for step in range(60):
            try:
                vector = np.linalg.solve(rest - shift * np.eye(size), vector)
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                vector = np.linalg.solve(rest - (shift + noise) * np.eye(size), vector)
            vector -= vectors @ (vectors.T @ vector)
            vector /= np.linalg.norm(vector)
            value = float(vector @ rest @ vector)
            inside = low - 32 * noise < value < high + 32 * noise
            if inside and np.linalg.norm(rest @ vector - value * vector) <= 8 * noise:
                break
            # Inverse iteration from the middle of the interval leads to the wanted eigenvalue, its own quotient speeds it up.
            shift = value if inside and step > 2 else (low + high) / 2
        if not (count_above(diagonal, beside, value + 64 * noise) < number <= count_above(diagonal, beside, value - 64 * noise)):
            raise ArithmeticError(f"eigenvalue {number} was not found: {value} has another number")
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def fit_whitening(vectors: DataFrame, components: int) -> tuple[Whitening | None, DataFrame]:
    """The whitening of all usable vectors, and those vectors. Without any there is none.

    ``vectors`` holds ``vec_id`` and ``embedding``. Null vectors and those with
    null or non-finite entries take no part, nor do vectors of another size than
    most; of equally frequent sizes the larger counts. Repeated rows count each time.
    """
    good = vectors.where(usable(F.col("embedding")) & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), "embedding")
    most = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return None, good
    size, n = most["size"], most["count"]
    good = good.where(F.size("embedding") == size)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for _, x in _blocks(batches, size):
            total += x.sum(axis=0)
        yield pa.record_batch({"cell": np.arange(size), "value": total})

    sums = [0] * size
    for row in good.mapInArrow(summed, "cell long, value long").groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():
        sums[row["cell"]] = int(row["value"])
    mean = np.array([s / n for s in sums])
    covariance = _sum_matrices(good, size, size, lambda x: x - mean) / n
    variances, directions = leading_components(covariance, components)
    return Whitening(n, sums, directions, variances, float(np.trace(covariance))), good


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row per usable vector and leading component, numbered from 1 by falling variance.

    ``whitened`` is the vector's value, ``explained`` the component's share of all
    variance and ``identity_error`` how far the covariance of all ``whitened`` is
    from the identity, at most. ``deviation`` is the squared distance of the whole-
    numbered vector from the mean, times ``n`` squared, exact; NULL if a long can't hold
    it. Components without variance are left out, so equal vectors give no rows.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model, good = fit_whitening(vectors, components)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    k, size = len(model.variances), len(model.sums)
    error = float(np.abs(_sum_matrices(good, size, k, model.apply) / model.n - np.eye(k)).max())

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(model.sums, dtype=object)
        # Where the sum of squares may pass 63 bits, Python's whole numbers take over.
        small = max(model.sums) < 1 << 62
        for ids, x in _blocks(batches, size):
            bound = ((x - model.mean) ** 2).sum(axis=1) * float(model.n) ** 2
            if small and bound.max(initial=0) < 2.0**62:
                deviation = ((model.n * x - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
            else:
                deviation = [int(((model.n * row.astype(object) - sums) ** 2).sum()) for row in x]
                deviation = [d if d < 1 << 63 else None for d in deviation]
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.record_batch(
                {
                    "vec_id": ids.take(pa.array(rows)),
                    "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                    "n": np.full(len(rows), model.n, dtype=np.int64),
                    "deviation": pa.array(deviation, pa.int64()).take(pa.array(rows)),
                    "whitened": model.apply(x).reshape(-1),
                    "explained": np.tile(model.variances / model.total_variance, len(x)),
                    "identity_error": np.full(len(rows), error),
                }
            )

    return good.mapInArrow(whitened, schema)
