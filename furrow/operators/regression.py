"""Linear regression on many features from one pass over the rows.

Each task reduces its rows to their number, means and scatter matrix, which merge
in any order without losing digits to large means. Weights follow from the merged
matrix alone, also when features depend on each other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that merge the others' results; so many rows reach the driver at most.
MERGERS = 32


@dataclass
class Scatter:
    """Rows, their means, and sums of products of distances from the means."""

    n: int
    mean: np.ndarray
    products: np.ndarray

    @staticmethod
    def of(x: np.ndarray) -> Scatter:
        mean = x.mean(0) if len(x) else np.zeros(x.shape[1])
        return Scatter(len(x), mean, (x - mean).T @ (x - mean))

    def __add__(self, other: Scatter) -> Scatter:
        n = self.n + other.n
        if not n:
            return self
        apart = other.mean - self.mean
        return Scatter(n, self.mean + apart * (other.n / n), self.products + other.products + np.outer(apart, apart) * (self.n * other.n / n))


def scatter(df: DataFrame, values: Column, width: int) -> Scatter:
    """The scatter of an array column of ``width`` numbers."""
    form = "n long, mean binary, products binary"

    def row(s: Scatter) -> pa.RecordBatch:
        return pa.record_batch({"n": pa.array([s.n]), "mean": pa.array([s.mean.tobytes()], pa.binary()), "products": pa.array([s.products.tobytes()], pa.binary())})

    def read(n, mean, products) -> Scatter:
        return Scatter(n, np.frombuffer(mean), np.frombuffer(products).reshape(width, width))

    def reduce_rows(batches):
        total = Scatter.of(np.zeros((0, width)))
        for batch in batches:
            total = total + Scatter.of(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width))
        yield row(total)

    def merge(batches):
        total = Scatter.of(np.zeros((0, width)))
        for batch in batches:
            for r in batch.to_pylist():
                total = total + read(**r)
        yield row(total)

    parts = df.select(values.cast("array<double>").alias("values")).mapInArrow(reduce_rows, form).repartition(MERGERS).mapInArrow(merge, form).collect()
    total = Scatter.of(np.zeros((0, width)))
    for r in parts:
        total = total + read(r["n"], bytes(r["mean"]), bytes(r["products"]))
    return total


def least_squares(s: Scatter) -> tuple[np.ndarray, float]:
    """Weights and intercept that fit the last number to the others. Of equally
    good fits, the one with the smallest sum of squared weights; features that
    never change get exactly 0."""
    products, target = s.products[:-1, :-1], s.products[:-1, -1]
    size = np.sqrt(np.diag(products))
    used = size > 1e-12 * np.sqrt(s.n) * (1 + np.abs(s.mean[:-1]))
    weights = np.zeros(len(size))
    if used.any():
        unit = size[used]
        value, vector = np.linalg.eigh(products[np.ix_(used, used)] / np.outer(unit, unit))
        real = value > 1e-10 * value[-1]
        w = vector[:, real] @ ((vector[:, real].T @ (target[used] / unit)) / value[real]) / unit
        if not real.all():  # take away what has no effect
            idle = vector[:, ~real] / unit[:, None]
            idle = np.linalg.qr(idle / np.linalg.norm(idle, axis=0))[0]
            w = w - idle @ (idle.T @ w)
        weights[used] = w
    return weights, float(s.mean[-1] - weights @ s.mean[:-1])


def predicted(values: Column, weights: np.ndarray, intercept: float) -> Column:
    """Intercept plus the weighted sum of an array of numbers."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.aggregate(F.zip_with(values, w, lambda a, b: a * b), F.lit(float(intercept)), lambda a, b: a + b)
