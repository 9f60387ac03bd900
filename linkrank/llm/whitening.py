"""Whiten embeddings by their main components, found by contour integration.

The covariance is summed up by all tasks; its size depends only on the vectors' length. Its
largest eigenvalues are enclosed in narrow intervals by inertia counts. For each interval, an
integral of shifted solves around it in the complex plane projects random vectors onto the
eigenvectors inside, a Rayleigh-Ritz step extracts them, and the count shows that none is missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.vectors import is_finite, matrix

COMPONENTS = 8
#: Vector entries in whole steps of 1 / SCALE, moved up by SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Points on the whole contour; the lower half mirrors the upper one.
POINTS = 16
#: Width of an interval, as a share of its eigenvalues.
WIDTH = 0.02


class Inertia:
    """Counts the eigenvalues above a value, by the signs of a tridiagonal form's pivots."""

    def __init__(self, a: np.ndarray) -> None:
        a = a.copy()
        for k in range(len(a) - 2):
            v = a[k + 1 :, k].copy()
            v[0] += np.copysign(np.linalg.norm(v), v[0])
            if not v.any():
                continue
            v /= np.linalg.norm(v)
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        self.diagonal, self.beside = np.diag(a).tolist(), [0.0, *(np.diag(a, 1) ** 2).tolist()]
        self.tiny = np.finfo(float).tiny ** 0.5

    def above(self, value: float) -> int:
        pivot, count = 1.0, 0
        for d, b in zip(self.diagonal, self.beside, strict=True):
            pivot = d - value - b / pivot or self.tiny
            count += pivot > 0
        return count


def eigenpairs_within(a: np.ndarray, low: float, high: float, inside: int, near: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenvalues between ``low`` and ``high``, falling, and their vectors as columns.

    ``near`` eigenvalues lie there or within one more width on either side. As many vectors are
    projected: what belongs to eigenvalues farther off fades to nothing in a few turns.
    """
    middle, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (2 * np.arange(POINTS // 2) + 1) / POINTS)
    shifted = [turn * np.linalg.inv((middle + radius * turn) * np.eye(len(a)) - a) for turn in turns]
    vectors = np.random.default_rng(len(a)).standard_normal((len(a), near))
    before = np.inf
    while True:
        projected = sum((s @ vectors).real for s in shifted)
        basis, _ = np.linalg.qr(projected / np.linalg.norm(projected, axis=0))
        values, mixed = np.linalg.eigh(basis.T @ a @ basis)
        vectors = basis @ mixed
        found = (values > low) & (values <= high)
        error = np.abs(a @ vectors[:, found] - vectors[:, found] * values[found]).max(initial=0.0)
        if error >= before / 2 and found.sum() == inside:
            return values[found][::-1], vectors[:, found][:, ::-1]
        if error >= before / 2 and before < 1e-9 * high:
            raise ArithmeticError(f"{inside} eigenvalues lie between {low} and {high}, but {found.sum()} were found")
        before = error if found.any() else np.inf


def main_components(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit vectors as columns; fewer if the rest are zero."""
    count = Inertia(covariance).above
    top = 1.01 * np.abs(covariance).sum(axis=1).max(initial=0.0)
    zero = len(covariance) * np.finfo(float).eps * top
    values, vectors = [np.empty(0)], [np.empty((len(covariance), 0))]
    found, wanted = 0, min(k, count(zero)) if top else 0
    while found < wanted:
        low, high = zero, top
        while high - low > WIDTH * high:
            middle = (low + high) / 2
            low, high = (middle, high) if count(middle) > found else (low, middle)
        width = high - low
        low -= width / 7  # off the eigenvalue, should the search have ended at it
        inside = count(low) - found
        near = count(low - width) - count(high + width)
        e, v = eigenpairs_within(covariance, low, high, inside, near)
        values.append(e)
        vectors.append(v)
        found, top = found + inside, low
    return np.concatenate(values)[:k], np.concatenate(vectors, axis=1)[:, :k]


def _summed(rows: DataFrame, of_batch: Callable[[np.ndarray], np.ndarray], length: int, kind: str) -> np.ndarray:
    """Sum over all vectors of what ``of_batch`` gives for a batch of them: ``length`` numbers."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length, np.int64 if kind == "bigint" else np.float64)
        for batch in batches:
            if batch.num_rows:
                total += of_batch(matrix(batch.column("steps")))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), pa.array(total)], ["entry", "value"])

    sums = rows.select("steps").mapInArrow(add, f"entry bigint, value {kind}").groupBy("entry").agg(F.sum("value").alias("value"))
    out = np.zeros(length, np.int64 if kind == "bigint" else np.float64)
    for row in sums.collect():
        out[row["entry"]] = row["value"]
    return out


def deviations(steps: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum of (n * x - S) ** 2 over the entries of each vector, exactly; null beyond 64 bits."""
    apart = steps * n - sums
    if len(sums) * float(np.abs(apart).max(initial=0)) ** 2 < 2**62:
        return (apart**2).sum(axis=1).tolist()
    exact = (apart.astype(object) ** 2).sum(axis=1)
    return [int(d) if d < 2**63 else None for d in exact]


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` by vector and component.

    ``whitened`` is the vector's place along the component, with mean 0 and variance 1 over
    all ``n`` vectors. ``explained`` is the component's share of the whole variance, and
    ``identity_error`` the largest entry of the whitened covariance minus the identity.
    Vectors that are null or empty, hold null or non-finite entries, or differ from the most
    common length are left out. Components without variance have no rows, so neither has a
    table with fewer than two different vectors. Only sums pass through the driver; their
    number depends on the vectors' length alone.
    """
    spark = vectors.sparkSession
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    finite = vectors.where(is_finite(column))
    lengths = finite.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    d, n = lengths["length"], lengths["count"]
    steps = F.transform(column, lambda x: F.floor(x.cast("double") * SCALE) + SHIFT)
    rows = finite.where(F.size(column) == d).select("vec_id", steps.alias("steps"))
    sums = _summed(rows, lambda x: x.sum(axis=0), d, "bigint")
    mean = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        apart = x - mean
        return (apart.T @ apart).ravel()

    covariance = _summed(rows, products, d * d, "double").reshape(d, d) / n
    values, axes = main_components((covariance + covariance.T) / 2, components)
    k = len(values)
    if not k:
        return spark.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)

    def moments(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ scaled
        return np.concatenate([w.sum(axis=0), (w.T @ w).ravel()])

    first, second = np.split(_summed(rows, moments, k + k * k, "double") / n, [k])
    error = float(np.abs(second.reshape(k, k) - np.outer(first, first) - np.eye(k)).max())
    explained = values / np.trace(covariance)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("steps"))
            rows_of = np.repeat(np.arange(len(x)), k)
            columns = [
                batch.column("vec_id").take(pa.array(rows_of)),
                pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                pa.array(np.full(len(x) * k, n), pa.int64()),
                pa.array(deviations(x, n, sums), pa.int64()).take(pa.array(rows_of)),
                pa.array(((x - mean) @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(x) * k, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    return rows.mapInArrow(project, schema)
