"""Whiten embeddings: turn them into uncorrelated components of equal variance."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import added_up, materialised, table
from touchline.llm.vectors import matrix, usable

COMPONENTS = 4
STEPS_PER_UNIT = 256
NEGLIGIBLE = 1e-10
RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix, which has its eigenvectors and the signs of its eigenvalues.

    Halley's iteration with weights that follow ``least``, a lower bound of the smallest singular
    value, each step by one QR decomposition.  Six steps bring any value above rounding to 1.
    """
    size = len(a)
    x, least = a / np.linalg.norm(a), 1e-16
    while least < 1 - 1e-15:
        root = (4 * (1 - least ** 2) / least ** 4) ** (1 / 3)
        p = np.sqrt(1 + root) + np.sqrt(8 - 4 * root + 8 * (2 - least ** 2) / (least ** 2 * np.sqrt(1 + root))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(size)]))[0]
        x = q / r * x + (p - q / r) / np.sqrt(r) * basis[:size] @ basis[size:].T
        x, least = (x + x.T) / 2, min(least * (p + q * least ** 2) / (1 + r * least ** 2), 1.0)
    return x


def split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces with larger and with smaller eigenvalues.

    None if all eigenvalues are equal up to rounding.  The mean eigenvalue always lies between some;
    where one is too close to it, the next of several nearby shifts separates them.
    """
    size, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(size)) / size
    if spread <= 1e-15 * np.linalg.norm(a):
        return None
    draw = np.random.default_rng(size)
    for nudge in (0, 0.1, -0.1, 0.2, -0.2, 0.3, -0.3, 0.4, -0.4):
        projector = (polar_factor(a - (mean + nudge * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size and np.abs(projector @ projector - projector).max() < 1e-10:
            basis = np.linalg.qr(projector @ draw.standard_normal((size, rank)))[0]
            basis = np.linalg.qr(projector @ basis, mode="complete")[0]
            return basis[:, :rank], basis[:, rank:]
    return None


def leading_components(a: np.ndarray, wanted: int) -> np.ndarray:
    """Unit eigenvectors of the ``wanted`` largest eigenvalues of a symmetric matrix, one a column, largest first.

    Spectral divide and conquer: the sign of the shifted matrix gives a projector onto the subspace
    above the shift, and both parts are split again until each is a single component.
    """
    parts = split(a) if len(a) > 1 else None
    if parts is None:
        return np.eye(len(a))[:, :wanted]
    found = np.zeros((len(a), 0))
    for basis in parts:
        if found.shape[1] < wanted:
            found = np.hstack([found, basis @ leading_components(basis.T @ a @ basis, wanted - found.shape[1])])
    return found


def total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of ``part``, an array of fixed size made from a block of them."""
    example = part(np.zeros((1, vectors.select(F.size("vector")).first()[0]), np.int64))

    def add(batches):
        found = np.zeros(example.shape, example.dtype)
        for batch in batches:
            if batch.num_rows:
                found += part(matrix(pa.chunked_array([batch.column("vector")])))
        yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["part"])

    return added_up(vectors.select("vector").mapInArrow(add, "part binary"), example.dtype.type).reshape(example.shape)


@dataclass(frozen=True)
class Whitening:
    """What is learned from the distinct vectors: their number, sums, components and variances."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.count) @ self.components / np.sqrt(self.variances)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from each distinct ``vector`` (array of longs, all of one length) once; None without any variance.

    Vectors are centred before they are multiplied, so a mean far from zero costs no precision.
    Only sums whose size depends on the vectors' length reach the driver.  Components with next to
    no variance are left out, for nothing could scale them to one.
    """
    distinct = materialised(vectors.select("vector").distinct())
    count = distinct.count()
    if not count:
        return None
    sums = total(distinct, lambda rows: rows.sum(axis=0))
    mean = sums / count
    covariance = total(distinct, lambda rows: (rows - mean).T @ (rows - mean)) / count
    found = leading_components(covariance, min(components, len(sums)))
    variances = ((covariance @ found) * found).sum(axis=0)
    kept = variances > NEGLIGIBLE * np.trace(covariance)
    if not kept.any():
        return None
    model = Whitening(count, sums, found[:, kept], variances[kept], float(np.trace(covariance)), 0.0)
    white = total(distinct, lambda rows: model.apply(rows).T @ model.apply(rows)) / count
    return Whitening(count, sums, model.components, model.variances, model.trace, float(np.abs(white - np.eye(len(white))).max()))


def deviations(vectors: np.ndarray, count: int, sums: np.ndarray) -> pa.Array:
    """Exact squared distance from the mean times the squared count; null where 64 bits cannot hold it."""
    about = ((vectors * float(count) - sums) ** 2).sum(axis=1)
    exact = ((vectors * count - sums) ** 2).sum(axis=1)
    return pa.array(exact, pa.int64(), mask=about >= 2.0 ** 63)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector's coordinates along the leading components, scaled to variance one.

    ``vectors`` has vec_id and vector, an array of whole numbers: fixed-point steps, whose sums are
    exact in any order.  Returns a row for each vector and component, numbered from 1 by falling
    variance, with the number of distinct vectors ``n``, the vector's exact ``deviation``, the
    ``whitened`` coordinate, the share of all variance ``explained`` and the ``identity_error`` of
    the whole fit.  Repeated rows count once in the fit and are all returned.  Null and empty
    vectors take no part, nor do vectors of another length than most have.  No rows come back if
    the table is empty or all vectors are equal.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "vector").where(F.size("vector") > 0)
    common = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    vectors = vectors.where(F.size("vector") == (common["length"] if common else 0))
    model = fit(vectors, components)
    if model is None:
        return vectors.sparkSession.createDataFrame([], RESULT)

    def apply(batches):
        width = len(model.variances)
        for batch in batches:
            if batch.num_rows:
                rows = matrix(pa.chunked_array([batch.column("vector")]))
                each = pa.array(np.repeat(np.arange(len(rows)), width))
                fixed = [np.full(len(each), value) for value in (model.count, model.identity_error)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(each), pa.array(np.tile(np.arange(1, width + 1), len(rows)), pa.int32()),
                     pa.array(fixed[0], pa.int64()), deviations(rows, model.count, model.sums).take(each),
                     pa.array(model.apply(rows).ravel()), pa.array(np.tile(model.variances / model.trace, len(rows))),
                     pa.array(fixed[1])],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(apply, RESULT)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four leading whitened coordinates of every usable embedding, in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS_PER_UNIT))
    return whiten(table(spark, root, "embeddings").where(usable("embedding")).select("vec_id", steps.alias("vector")))
