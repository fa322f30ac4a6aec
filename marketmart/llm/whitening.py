"""Whitening of embeddings with eigenvectors found by contour integration.

Spark adds up the sums and the covariance of all vectors. The eigenvectors of
that matrix come from the FEAST method: Sturm counts place cuts in wide gaps
between eigenvalues, a quadrature of complex shifted solves around each interval
projects random vectors onto its eigenvectors, and a Rayleigh-Ritz step extracts
them. The counts tell how many an interval must give, so that none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.session import new_run_dir
from marketmart.sources.tables import read_table

COMPONENTS = 32

# Entries are whole numbers: this many steps for each unit, and a shift.
STEPS = 64
SHIFT = 1_000_000

# Eigenvalues wanted from one contour, points of its upper half, and repetitions at most.
INTERVAL = 8
POINTS = 8
ITERATIONS = 40

# Components of less than this share of the largest eigenvalue hold only rounding errors.
LEAST_SHARE = 1e-12


def quantised(vectors: pd.Series) -> np.ndarray:
    """Entries as whole steps, without the shift; exact in double precision."""
    return np.floor(STEPS * np.array([v for v in vectors], np.float64).reshape(len(vectors), -1))


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[k + 1:, :] -= 2 * np.outer(v, v @ a[k + 1:, :])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def counts_below(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Number of eigenvalues of a tridiagonal matrix below each shift, by its inertia."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    pivot, below = np.ones(len(shifts)), np.zeros(len(shifts), int)
    for d, b in zip(diagonal, np.r_[0.0, beside]):
        pivot = d - shifts - b * b / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def eigenvalues(diagonal: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """All eigenvalues of a tridiagonal matrix, falling, by bisection on their counts."""
    d = len(diagonal)
    bound = np.abs(diagonal).max() + 2 * np.abs(beside).max(initial=0) + np.finfo(float).tiny
    low, high = np.full(d, -bound), np.full(d, bound)
    for _ in range(60):
        middle = (low + high) / 2
        above = counts_below(diagonal, beside, middle) < d - np.arange(d)
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def _project(matrix: np.ndarray, low: float, high: float, basis: np.ndarray) -> np.ndarray:
    """``basis`` without all that lies outside the eigenvectors of (low, high), nearly."""
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    angle = np.pi * (nodes + 1) / 2
    radius, total = (high - low) / 2, np.zeros_like(basis)
    for phase, weight in zip(np.exp(1j * angle), weights):
        solved = np.linalg.solve((low + radius + radius * phase) * np.eye(len(matrix)) - matrix, basis.astype(complex))
        total += weight / 2 * radius * (phase * solved).real
    return total


def interval_vectors(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors whose eigenvalues lie between ``low`` and ``high``."""
    d = len(matrix)
    size = min(d, count + count // 2 + 4)
    basis = np.random.default_rng(count).normal(size=(d, size))
    best, best_error = None, np.inf
    for _ in range(ITERATIONS):
        basis = np.linalg.qr(_project(matrix, low, high, basis))[0]
        values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turn
        errors = np.abs(matrix @ basis - basis * values).max(axis=0)
        # Mixtures of vectors from both sides may seem to lie inside; their errors tell them apart.
        errors[(values <= low) | (values >= high)] = np.inf
        nearest = np.sort(np.argsort(errors)[:count])
        found, error = basis[:, nearest], errors[nearest].max()
        if error == np.inf:
            continue
        if error >= best_error / 2:  # rounding errors are all that is left
            return best
        best, best_error = found, error
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but they were not all found")


def largest_components(matrix: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as columns) of a covariance matrix.

    At most ``count``; those without variance are left out.
    """
    scale = np.trace(matrix)
    if not scale > 0:
        return np.empty(0), np.empty((len(matrix), 0))
    matrix, last = matrix / scale, len(matrix) - 1
    diagonal, beside = _tridiagonal(matrix)
    values = eigenvalues(diagonal, beside)
    gaps = values[:-1] - values[1:]
    wanted = min(count, int((values > LEAST_SHARE * values[0]).sum()))
    found, start, high = [], 0, np.inf
    while start < wanted:
        # An interval ends at the widest gap after about INTERVAL values, but never between equal ones.
        reach = gaps[start + INTERVAL // 2:start + INTERVAL + INTERVAL // 2]
        end = start + INTERVAL // 2 + int(np.argmax(reach)) if len(reach) else last
        while end < last and gaps[end] < 1e-9 * values[0]:
            end += 1
        # Where nothing lies beyond an end, it is as far away as the other.
        margin = gaps[end] / 2 if end < last else high - values[start] if found else values[0] / 10
        low, high = values[end] - margin, high if found else values[0] + margin
        inside = int(np.subtract(*counts_below(diagonal, beside, np.array([high, low]))))
        found.append(interval_vectors(matrix, low, high, inside))
        start, high = start + inside, low
    # One more Rayleigh-Ritz step makes the intervals' vectors orthogonal to each other.
    basis = np.linalg.qr(np.hstack(found))[0]
    values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:wanted] * scale, (basis @ turn)[:, ::-1][:, :wanted]


def _summed(vectors: DataFrame, matrix_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Sum of ``matrix_of(entries)`` over all rows.

    Each task sends its own sum, entry by entry, so that the shuffle adds them up; the
    driver gets one value for each entry of the matrix.
    """
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = matrix_of(quantised(batch.vector[low:low + 1000]))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"i": np.arange(len(total)), "entries": list(total)})

    cells = (vectors.mapInPandas(add, "i int, entries array<double>").select("i", F.posexplode("entries"))
             .groupBy("i", "pos").agg(F.sum("col")).toPandas().to_numpy())
    if not len(cells):
        return None
    at = cells[:, :2].astype(int)
    total = np.zeros(at.max(axis=0) + 1)
    total[at[:, 0], at[:, 1]] = cells[:, 2]
    return total


def whiten_vectors(spark: SparkSession, table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every vector.

    ``table`` needs ``vec_id`` and ``embedding`` (an array of numbers); further
    columns are ignored. An entry c counts as floor(64 * c) + 1,000,000. Returns
    for every vector and component ``vec_id``, ``component`` (from 1, by falling
    eigenvalue), ``n`` (vectors), ``deviation`` (squared distance from the mean
    times n squared, exact), ``whitened``, ``explained`` (the component's share
    of the variance) and ``identity_error`` (largest entry by which the
    covariance of the whitened components differs from the identity).

    Vectors that are missing or empty, or hold missing or non-finite entries,
    are left out, and so are those of another length than most. Repeated rows
    count each on their own. Components without variance are left out, so equal
    vectors, one vector and an empty table give an empty result.
    """
    schema = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    folder = new_run_dir(spark, "whitening")
    vector = F.col("embedding").cast("array<double>")
    # Beyond this size whole steps are no longer exact, nor do they fit a long.
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 2.0 ** 46)
    (table.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
     .where(F.size("vector") > 0).where(F.forall("vector", fits)).write.parquet(folder))
    vectors = spark.read.parquet(folder)
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    vectors, n = vectors.where(F.size("vector") == lengths["length"]), lengths["count"]

    sums = _summed(vectors, lambda x: x.sum(axis=0, keepdims=True))[0]
    mean = sums / n
    covariance = _summed(vectors, lambda x: (x - mean).T @ (x - mean)) / n
    values, basis = largest_components((covariance + covariance.T) / 2, components)
    if not len(values):
        return spark.createDataFrame([], schema)
    explained, basis = (values / np.trace(covariance)).tolist(), basis / np.sqrt(values)

    centre = _summed(vectors, lambda x: ((x - mean) @ basis).sum(axis=0, keepdims=True))[0] / n
    spread = _summed(vectors, lambda x: ((x - mean) @ basis - centre).T @ ((x - mean) @ basis - centre)) / n
    error = float(np.abs(spread - np.eye(len(values))).max())
    whole_sums = [int(s) for s in sums]

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.iloc[low:low + 1000]
                x = quantised(part.vector)
                apart = x.astype(np.int64).astype(object) * n - np.array(whole_sums, object)
                yield pd.DataFrame({"vec_id": part.vec_id, "deviation": [str(d) for d in (apart * apart).sum(axis=1)],
                                    "whitened": list((x - mean) @ basis)})

    shares = F.array(*map(F.lit, explained))
    return (vectors.mapInPandas(project, "vec_id long, deviation string, whitened array<double>")
            .select("vec_id", F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened"))
            .select("vec_id", (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    F.col("col").alias("whitened"), F.element_at(shares, F.col("pos") + 1).alias("explained"),
                    F.lit(error).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 32 largest components of all ``embeddings``, whitened."""
    found = whiten_vectors(spark, read_table(spark, root, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
