"""Whiten embedding vectors: project them on their main components, each scaled to variance 1.

Components become whole numbers first.  Their sums and products are added up exactly, so a common
offset or billions of rows cost no precision; eigenvalues and components of that exact scatter
matrix come from its characteristic polynomial.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfact.llm.polynomials import (coefficient_bound, joined_residues, largest_roots, null_vectors,
                                       polynomial_modulo, primes_for)

# Numbers are cut into digits so small that doubles add the products of a block exactly.
DIGIT_BITS = 16
BLOCK_ROWS = 1 << 14


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors it was fitted on."""

    n: int
    sums: list[int]             # of each dimension's whole numbers
    components: np.ndarray      # unit vectors, a column each, by falling variance
    variances: list[float]
    explained: list[float]      # shares of the total variance
    scale: int


def usable_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Rows whose embedding is not null and holds only finite numbers, also once scaled."""
    return vectors.where(F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x)
        & (F.abs(x.cast("double") * scale) < float("inf"))))


def _whole(embeddings: pa.Array, scale: int) -> np.ndarray:
    """Each vector times ``scale``, rounded down, as a row; shorter ones end in zeros."""
    lengths = np.diff(embeddings.offsets.to_numpy())
    values = np.floor(embeddings.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    out = np.zeros((len(lengths), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _products(rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Sums of products of all pairs of columns, exact, in parts to be shifted by so many bits."""
    digits = []
    while rows.any():
        higher = np.rint(rows / (1 << DIGIT_BITS))
        digits.append(rows - higher * (1 << DIGIT_BITS))
        rows = higher
    for a, left in enumerate(digits):
        for b, right in enumerate(digits):
            yield DIGIT_BITS * (a + b), (left.T @ right).astype(np.int64)


def scatter_sums(vectors: DataFrame, scale: int = 1024) -> np.ndarray:
    """Exact sums of x_i * x_j over all vectors x, where x_0 is 1: counts and sums are in row 0."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                rows = _whole(batch.column(0).slice(at, BLOCK_ROWS), scale)
                rows = np.column_stack([np.ones(len(rows)), rows])
                for shift, part in _products(rows):
                    held = totals.get(shift, part[:0, :0])
                    if len(held) < len(part):
                        held = np.pad(held, (0, len(part) - len(held)))
                    held[:len(part), :len(part)] += part
                    totals[shift] = held
        for shift, total in totals.items():
            i, j = np.nonzero(np.triu(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                 pa.array(np.full(len(i), shift), pa.int32()), pa.array(total[i, j])],
                ["i", "j", "shift", "total"])

    found = (vectors.select("embedding").mapInArrow(add_up, "i int, j int, shift int, total long")
             .groupBy("i", "j", "shift").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"))
             .collect())        # a few rows for each pair of dimensions
    sums = np.zeros((max([row.j for row in found], default=0) + 1,) * 2, object)
    for row in found:
        sums[row.i, row.j] += int(row.total) << row.shift
    return sums + np.triu(sums, 1).T


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients for a positive semidefinite integer matrix; the primes are spread over tasks."""
    primes = primes_for(2 * coefficient_bound(matrix))

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"prime": frame.prime, "residues": [
                polynomial_modulo(matrix, prime) for prime in frame.prime.tolist()]})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    found = (spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
             .mapInPandas(reduce, "prime long, residues array<long>").collect())
    return joined_residues({row.prime: np.array(row.residues) for row in found})


def fit_whitening(vectors: DataFrame, components: int = 8, scale: int = 1024) -> Whitening:
    """Learn to whiten (embedding, ...) from all its usable vectors.

    A number c becomes floor(scale * c).  There are as many components as asked for, or as the
    vectors span: none if there are no vectors or all are equal.
    """
    sums = scatter_sums(usable_vectors(vectors, scale), scale)
    n, total = int(sums[0, 0]), sums[0, 1:]
    scatter = n * sums[1:, 1:] - total[:, None] * total      # n * n times the covariance
    trace = int(np.trace(scatter))
    if not trace:
        return Whitening(n, total.tolist(), np.zeros((len(total), 0)), [], [], scale)
    roots, places = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components)
    return Whitening(n, total.tolist(), null_vectors(scatter, roots, places),
                     [float(Fraction(root, n * n << places)) for root in roots],
                     [float(Fraction(root, trace << places)) for root in roots], scale)


def _squared_deviation(rows: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """The exact sum over dimensions of (n * x - sum of x) ** 2 for each row."""
    mean = [round(Fraction(s, n)) for s in sums]
    if max(map(abs, mean), default=0) < 1 << 52 > np.abs(rows).max(initial=0):
        rest = np.array([s - n * m for s, m in zip(sums, mean)], float)
        near = rows - np.array(mean, float)
        if len(mean) * (n * (np.abs(near).max(initial=0) + 1)) ** 2 < 1 << 62:
            return ((n * near.astype(np.int64) - rest.astype(np.int64)) ** 2).sum(1).tolist()
    whole = np.array([int(x) for x in rows.flat], object).reshape(rows.shape)
    return ((n * whole - np.array(sums, object)) ** 2).sum(1).tolist()


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Project every usable vector of (vec_id, embedding): vec_id, whitened and deviation.

    whitened has one number for each component.  deviation is the squared distance from the mean
    times n * n, exact; null where it has over 38 digits.  Vectors that are null or hold a null or
    non-finite number are left out, shorter ones count as padded with zeros, repeated rows and ids
    stay, and so do null ids.
    """
    size = len(fitted.sums)
    mean = np.array([float(Fraction(s, fitted.n)) for s in fitted.sums])
    base = np.rint(mean)
    rest = np.array([float(Fraction(s, fitted.n) - int(b)) for s, b in zip(fitted.sums, base)])
    directions = fitted.components / np.array([sqrt(v) for v in fitted.variances])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                rows = np.zeros((part.num_rows, size))
                whole = _whole(part.column(1), fitted.scale)
                rows[:, :whole.shape[1]] = whole
                # Whole numbers first: what they have in common with the mean goes without loss.
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(list((rows - base - rest) @ directions),
                                              pa.list_(pa.float64())),
                     pa.array(map(str, _squared_deviation(rows, fitted.n, fitted.sums)), pa.string())],
                    ["vec_id", "whitened", "deviation"])

    key = vectors.schema["vec_id"].dataType.simpleString()
    return (usable_vectors(vectors, fitted.scale).select("vec_id", "embedding")
            .mapInArrow(project, f"vec_id {key}, whitened array<double>, deviation string")
            .withColumn("deviation", F.expr("try_cast(deviation as decimal(38,0))")))


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest absolute entry of the covariance of (whitened, ...) minus the identity."""
    cells = [(i, j) for i in range(components) for j in range(i, components)]
    if not cells:
        return 0.0
    of = F.covar_pop
    found = whitened.agg(*[of(F.col("whitened")[i], F.col("whitened")[j]) for i, j in cells]).first()
    return max(abs((value or 0.0) - (i == j)) for value, (i, j) in zip(found, cells))
