"""Whitening of embeddings: directions of equal variance without correlation.

Vectors are whole numbers, such as multiples of a fixed step. All sums over them are then exact, whatever the order in which
tasks end, and a rerun gives the same components. The driver sees sums of the size of the covariance matrix alone. It factors
the centred scatter by Cholesky with pivots and turns the columns of the triangular factor until they are orthogonal
(one-sided Jacobi): their squared norms are the eigenvalues, and the columns at unit length the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlake.llm.common import checkpointed

#: Tasks that add up what all others have summed.
SUMMING_TASKS = 8

EXACT = 2**53  # up to here, doubles hold every whole number


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of whole numbers as Python integers, multiplied as doubles in blocks that stay exact."""
    total = np.zeros((rows.shape[1], rows.shape[1]), object)
    largest = int(np.abs(rows).max(initial=0))
    block = EXACT // max(1, largest * largest)
    if not block:
        whole = rows.astype(object)
        return total + whole.T @ whole
    for at in range(0, len(rows), block):
        part = rows[at : at + block].astype(float)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def exact_sum(rows: np.ndarray) -> np.ndarray:
    """The sum of whole-number rows as Python integers."""
    fits = int(np.abs(rows).max(initial=0)) * len(rows) < 2**63
    return np.zeros(rows.shape[1], object) + rows.astype(np.int64 if fits else object).sum(0)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to ``matrix``, one column for each pivot; triangular in the order of the pivots."""
    rest, columns = matrix.copy(), []
    least = len(matrix) * np.finfo(float).eps * max(matrix.diagonal(), default=0.0)
    for _ in range(len(matrix)):
        pivot = int(np.argmax(rest.diagonal()))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest = rest - np.outer(column, column)
        rest[pivot], rest[:, pivot] = 0.0, 0.0
        columns.append(column)
    return np.array(columns).reshape(-1, len(matrix)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, the longest first.

    Each round turns disjoint pairs of columns at once; a sweep of rounds takes every pair in turn.
    """
    if factor.shape[1] < 2:
        return factor
    columns = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2))).T
    seats, half = np.arange(len(columns)), len(columns) // 2
    for _ in range(60):
        turned = False
        for _ in range(len(columns) - 1):
            a, b = columns[seats[:half]], columns[seats[half:][::-1]]
            alpha, beta, gamma = (a * a).sum(1), (b * b).sum(1), (a * b).sum(1)
            skew = np.abs(gamma) > 1e-15 * np.sqrt(alpha * beta)
            turned |= bool(skew.any())
            zeta = (beta - alpha) / np.where(skew, 2 * gamma, 1.0)
            tangent = np.where(skew, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta)), 0.0)
            cosine = (1 / np.hypot(1.0, tangent))[:, None]
            sine = cosine * tangent[:, None]
            columns[seats[:half]], columns[seats[half:][::-1]] = cosine * a - sine * b, sine * a + cosine * b
            seats = np.concatenate((seats[:1], np.roll(seats[1:], 1)))
        if not turned:
            break
    return columns[np.argsort(-(columns * columns).sum(1), kind="stable")][: factor.shape[1]].T


@dataclass(frozen=True)
class Whitening:
    """A fitted model. ``centre`` is the mean rounded to whole numbers, ``rest`` the sum of what vectors differ from it."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        """Vectors, one to a row, along each component, in units of its standard deviation."""
        centred = (rows - self.centre) - (self.rest / self.n).astype(float)
        return centred @ self.components / np.sqrt(self.eigenvalues)

    def deviation(self, rows: np.ndarray) -> list[int]:
        """The exact squared distance of each vector from the mean, times ``n`` squared."""
        apart = rows - self.centre
        largest = self.n * (int(np.abs(apart).max(initial=0)) + 1)
        kind = np.int64 if largest * largest * max(1, rows.shape[1]) < 2**63 else object
        scaled = apart.astype(kind) * self.n - self.rest.astype(kind)
        return (scaled * scaled).sum(1).tolist()


def _summed(vectors: DataFrame, length: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of vectors of the numbers that ``of`` gives for a block.

    Each task sums its own blocks to one row, and a few tasks sum these rows, so that little reaches the driver.
    """
    exact = kind != "double"

    def summing(numbers: Callable[[pa.Array], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                if batch.num_rows:
                    own = numbers(batch.column(0))
                    total = own if total is None else total + own
            if total is not None:
                values = [Decimal(int(x)) for x in total] if exact else total.tolist()
                row = pa.array([values], pa.list_(pa.decimal128(38) if exact else pa.float64()))
                yield pa.RecordBatch.from_arrays([row], names=["sums"])

        return run

    def of_rows(rows: pa.Array) -> np.ndarray:
        values = rows.flatten().to_pylist()
        return np.array([int(x) for x in values] if exact else values, object if exact else float).reshape(len(rows), -1).sum(0)

    own = vectors.select("vector").mapInArrow(summing(lambda column: of(_matrix(column, length)).ravel()), f"sums array<{kind}>")
    few = own.repartition(SUMMING_TASKS).mapInArrow(summing(of_rows), f"sums array<{kind}>").toArrow()
    return of_rows(few["sums"].combine_chunks())


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, length)


def fit(distinct: DataFrame, length: int, most: int) -> Whitening | None:
    """The model of the ``vector`` column, all of one ``length``; None where no direction has any variance."""
    n = distinct.count()
    if n < 2 or not length:
        return None
    sums = _summed(distinct, length, exact_sum, "decimal(38,0)")
    centre = np.array([(2 * total + n) // (2 * n) for total in sums.tolist()], np.int64)
    rest = sums - centre.astype(object) * n
    products = _summed(distinct, length, lambda rows: exact_products(rows - centre), "decimal(38,0)").reshape(length, length)
    scatter = n * products - np.outer(rest, rest)  # n squared times the covariance, still exact
    covariance = np.array([[x / (n * n) for x in row] for row in scatter.tolist()])
    turned = orthogonal_columns(pivoted_cholesky(covariance))
    eigenvalues = (turned * turned).sum(0)
    if not len(eigenvalues):
        return None
    share = eigenvalues / covariance.trace()
    return Whitening(n, centre, rest, eigenvalues[:most], (turned / np.sqrt(eigenvalues))[:, :most], share[:most])


def whitened(vectors: DataFrame, most: int = 16, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Every vector along the first ``most`` components of all distinct vectors, numbered from 1 by falling variance.

    Vectors are arrays of whole numbers. Null vectors and ones of another length than most have take no part. Copies count
    once for the model and each gets its rows. Directions without variance have no component, so a table with one distinct
    vector, or none, gives no rows.

    Returns ``id_col``, ``component``, ``n`` (distinct vectors), ``deviation`` (sum over dimensions of (n x - sum)^2, exact),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error``, the largest entry by which the covariance of
    the whitened distinct vectors differs from the identity.
    """
    chosen = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector")).where("vector IS NOT NULL")
    usual = chosen.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = usual.length if usual else 0
    chosen = chosen.where(F.size("vector") == length)
    distinct = checkpointed(chosen.select("vector").distinct())
    model = fit(distinct, length, most)
    kind = chosen.schema["id"].dataType.simpleString()
    schema = f"`{id_col}` {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    kept = len(model.eigenvalues)

    def moments(rows: np.ndarray) -> np.ndarray:
        own = model.whiten(rows)
        return np.vstack((own.sum(0), own.T @ own))

    sums = _summed(distinct, length, moments, "double").reshape(kept + 1, kept) / model.n
    error = float(np.abs(sums[1:] - np.outer(sums[0], sums[0]) - np.eye(kept)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, count = _matrix(batch.column(1), length), batch.num_rows * kept
            deviation = pa.array([Decimal(x) for x in model.deviation(rows)], pa.decimal128(38))
            of = pa.array(np.repeat(np.arange(batch.num_rows), kept))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(of),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), batch.num_rows)),
                    pa.array(np.full(count, model.n)),
                    deviation.take(of),
                    pa.array(model.whiten(rows).ravel()),
                    pa.array(np.tile(model.explained, batch.num_rows)),
                    pa.array(np.full(count, error)),
                ],
                names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return chosen.mapInArrow(run, schema)
