"""Whiten embeddings along the principal components of their covariance.

Sums and the covariance are gathered by Spark, one small matrix per task.  Its
eigenvectors are found by spectral divide and conquer.  The polar factor of
the covariance less a shift has eigenvalues 1 above the shift and -1 below it,
so it gives the projector on the eigenvectors above.  Both sides are then
divided on their own until each has one eigenvalue.  The projection on the
components, a small matrix, is broadcast and applied to every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.vectors import matrix, summed

STEPS = 64  # entries are kept in 64ths
ZERO = 1_000_000
LARGEST = 2.0**46
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix, by dynamically weighted
    Halley steps with QR.  ``least``, a lower bound of the singular values,
    sets the weights; at double precision some seven steps are enough."""
    x, least, one = a / max(np.linalg.norm(a), 1e-300), EPS, np.eye(len(a))
    for _ in range(30):
        d = np.cbrt(4 * (1 - least**2) / least**4)
        weight = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - least**2) / (least**2 * np.sqrt(1 + d)))
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, one]))
        new = b / c * x + (weight - b / c) / np.sqrt(c) * q[: len(a)] @ q[len(a) :].T
        new = (new + new.T) / 2
        least = min(1.0, least * (weight + b * least**2) / (1 + c * least**2))
        moved, x = np.linalg.norm(new - x), new
        if moved < 1e-10 and 1 - least < 1e-10:
            break
    return x


def _divided(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces of a symmetric matrix.

    A shift between the smallest and the largest diagonal entry has
    eigenvalues on both sides; one that meets an eigenvalue gives no clean
    projector, so others are tried, and the cleanest is taken."""
    diagonal = np.diag(a)
    low, high = diagonal.min(), diagonal.max()
    best = None
    for share in (0.5, 0.37, 0.61, 0.29, 0.73):
        projector = (polar_factor(a - (low + share * (high - low)) * np.eye(len(a))) + np.eye(len(a))) / 2
        rank = int(np.clip(round(np.trace(projector)), 1, len(a) - 1))
        start = np.random.default_rng(1).normal(size=(len(a), rank))
        for _ in range(3):
            start, _ = np.linalg.qr(projector @ start)
        basis, _ = np.linalg.qr(start, mode="complete")
        upper, lower = basis[:, :rank], basis[:, rank:]
        left = np.linalg.norm(lower.T @ a @ upper)
        if best is None or left < best[0]:
            best = left, upper, lower
        if left <= 50 * EPS * np.linalg.norm(a):
            break
    return best[1:]


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors as columns."""
    whole, size = (covariance + covariance.T) / 2, len(covariance)
    scale, bases, open_bases = np.linalg.norm(whole), [], [np.eye(size)]
    while open_bases:
        basis = open_bases.pop()
        part = basis.T @ whole @ basis
        part = (part + part.T) / 2
        if np.linalg.norm(part - np.diag(np.diag(part))) <= 4 * EPS * scale:
            bases.append(basis)
            continue
        if np.ptp(np.diag(part)) <= 1e-3 * np.linalg.norm(part - np.diag(np.diag(part))):
            turn, _ = np.linalg.qr(np.random.default_rng(len(part)).normal(size=part.shape))
            basis, part = basis @ turn, turn.T @ part @ turn  # an even diagonal hides the eigenvalues' spread
        open_bases += [basis @ side for side in _divided(part)]
    vectors, _ = np.linalg.qr(np.hstack(bases))
    values = np.einsum("ij,ij->j", vectors, whole @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def in_steps(column: pa.Array) -> np.ndarray:
    """Entries as whole numbers of 64ths from a common zero."""
    return np.floor(matrix(column) * STEPS).astype(np.int64) + ZERO


def whole_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is not null or empty and has only finite entries, of
    a size that a whole number of 64ths can hold."""
    v = F.col(vector).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)) & (F.size(v) > 0)
    return vectors.where(F.coalesce(fine, F.lit(False)))


def _summed(rows: DataFrame, vector: str, products: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of a small matrix that is made of several rows."""
    parts = lambda batch: (products(in_steps(batch.column(0).slice(lo, 4096))) for lo in range(0, batch.num_rows, 4096))
    return summed(rows.select(vector), parts)


def whiten(vectors: DataFrame, vector: str, components: int = 32) -> DataFrame:
    """One row per vector and component: all columns but ``vector``, then
    ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained``
    and ``identity_error``.

    Null and empty vectors and those with null, non-finite or huge entries
    (2**46 or more) are left out; of vectors of several lengths, those of the commonest take part.
    Entries are rounded down to 64ths.  ``deviation`` is the exact squared
    distance from the mean, times ``n`` squared and in 64ths.  ``whitened``
    has mean 0 and variance 1 along each component; ``identity_error`` is how
    far its measured covariance is from the identity at most.  Components
    without any variance are left out.
    """
    spark = vectors.sparkSession
    names = ("component", "n", "deviation", "whitened", "explained", "identity_error")
    rows = whole_vectors(vectors, vector)
    others = [c for c in vectors.columns if c != vector and c not in names]
    kind = ", ".join(f"`{c}` {vectors.schema[c].dataType.simpleString()}" for c in others)
    kind = f"{kind}, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    steps = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * STEPS).cast("bigint") + ZERO)
    sums = rows.select(F.size(vector).alias("dims"), F.posexplode(steps).alias("at", "x")).groupBy("dims", "at").agg(F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("sum")).collect()
    if not sums:
        return spark.createDataFrame([], kind)
    n, dims = max((r.n, -r.dims) for r in sums)
    rows = rows.where(F.size(vector) == -dims)
    total = [int(r["sum"]) for r in sorted((r for r in sums if r.dims == -dims), key=lambda r: r["at"])]
    # Whole and broken part of the mean: entries less the former are exact.
    whole, broken = np.array([s // n for s in total]), np.array([s % n for s in total])
    centred = lambda x: (x - whole) - broken / n

    def products(x: np.ndarray) -> np.ndarray:
        return centred(x).T @ centred(x)

    covariance = _summed(rows, vector, products) / n
    values, found = principal_components(covariance)
    used = int((values[:components] > len(values) * EPS * max(values[0], 0)).sum())
    explained = values[:used] / max(np.trace(covariance), 1e-300)
    projection = spark.sparkContext.broadcast(found[:, :used] / np.sqrt(values[:used]))

    def measured(x: np.ndarray) -> np.ndarray:
        y = centred(x) @ projection.value
        return y.T @ y

    error = float(np.abs(_summed(rows, vector, measured) / n - np.eye(used)).max()) if used else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 1024):
                part = batch.slice(lo, 1024)
                x = in_steps(part.column(vector))
                y = centred(x) @ projection.value
                apart = x - whole
                fits = dims * dims * ((float(np.abs(apart).max()) + 1) * n) ** 2 < 2.0**62
                apart = (apart if fits else apart.astype(object)) * n - broken
                deviation = pa.array((apart * apart).sum(axis=1).tolist(), pa.decimal128(38, 0))
                row = pa.array(np.repeat(np.arange(len(x)), used))
                size = len(row)
                yield pa.RecordBatch.from_arrays(
                    [
                        *[part.column(c).take(row) for c in others],
                        pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(size, n)),
                        deviation.take(row),
                        pa.array(y.ravel()),
                        pa.array(np.tile(explained, len(x))),
                        pa.array(np.full(size, error)),
                    ],
                    [*others, *names],
                )

    return rows.select(*others, vector).mapInArrow(project, kind)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings along their 32 strongest components."""
    rows = whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
