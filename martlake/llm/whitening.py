"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

The components are eigenvectors of the covariance, which is never formed.  A
block of vectors is multiplied by it in passes over the centred data, and a
Chebyshev polynomial of the covariance, built up pass by pass, damps everything
but the leading part of the spectrum.  Between filters the block is
orthogonalised and rotated to its best eigenvectors, until their residuals
certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.stages import bound_batches, materialise

SCALE = 256
# Columns of the block: more than are wanted, so that the filter has a gap to work with.
BLOCK = 32
DEGREE = 12
MAX_FILTERS = 40
# Largest residual of a component, as a share of the largest eigenvalue.
TOLERANCE = 1e-12
# Results of tasks that the driver adds up; more are added up in tasks first.
MAX_PARTS = 64


@dataclass(frozen=True)
class Components:
    """What whitening needs to know of the ``n`` distinct vectors, whose sums are ``sums``.

    ``scaled`` has a column per component: its unit eigenvector over its
    standard deviation, NaN without variance.  ``explained`` is the share of
    the variance, ``identity_error`` the largest difference between the
    covariance of the whitened vectors and the identity.
    """

    n: int
    sums: list[int]
    scaled: np.ndarray
    explained: np.ndarray
    identity_error: float


def integer_vectors(rows: DataFrame) -> DataFrame:
    """Vectors in whole steps of 1/256, without those that are null or hold null or non-finite entries.

    Vectors of another length than most are left out too.
    """
    whole = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE))
    kept = rows.filter(F.col("embedding").isNotNull() & whole).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))
    usual = kept.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return kept.filter(F.size("x") == (usual["d"] if usual else 0))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _add(batches: Iterator[pa.RecordBatch], part: Callable[[np.ndarray], np.ndarray] | None) -> Iterator[pa.RecordBatch]:
    """One row per task: the sum of ``part`` over its batches, or of the rows themselves."""
    total = None
    for batch in batches:
        if len(batch):
            found = matrix(batch.column(0))
            found = found.sum(axis=0) if part is None else part(found).ravel()
            total = found if total is None else total + found
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["part"])


def sum_over(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``part`` (an array of fixed size) over all vectors; tasks send one array each."""
    schema, tasks = f"part array<{kind}>", vectors.rdd.getNumPartitions()
    parts = vectors.select("x").mapInArrow(partial(_add, part=part), schema)
    while tasks > MAX_PARTS:
        tasks = -(-tasks // MAX_PARTS)
        parts = parts.repartition(tasks).mapInArrow(partial(_add, part=None), schema)
    return np.sum([row["part"] for row in parts.collect()], axis=0)


def leading_pairs(multiply: Callable[[np.ndarray], np.ndarray], d: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix without negative ones, and their eigenvectors.

    ``multiply`` returns the product of the d x d matrix with a block of columns.
    """
    k = min(d, max(BLOCK, 2 * wanted))
    block, low = np.random.default_rng(0).standard_normal((d, k)), None
    for _ in range(MAX_FILTERS):
        q, _ = np.linalg.qr(block)
        product = multiply(q)
        projected = q.T @ product
        values, turn = np.linalg.eigh((projected + projected.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = q @ turn, product @ turn
        residuals = np.linalg.norm(product - block * values, axis=0)[:wanted]
        if residuals.max() <= TOLERANCE * max(values[0], 0.0) or k == d:
            return values[:wanted], block[:, :wanted]
        # The unwanted spectrum reaches from about the lowest value up to the middle of the block's.
        cut = values[k // 2]
        low = max(0.0, 2 * values[-1] - cut) if low is None else min(low, max(0.0, values[-1]))
        half, middle = max((cut - low) / 2, 1e-9 * values[0]), (cut + low) / 2
        sigma = first = half / (values[0] - middle)
        before, block = block, (product - middle * block) * (sigma / half)
        for _ in range(DEGREE - 1):
            next_ = 1 / (2 / first - sigma)
            before, block = block, 2 * (next_ / half) * (multiply(block) - middle * block) - sigma * next_ * before
            sigma = next_
    raise RuntimeError(f"components not certified after {MAX_FILTERS} filters; largest residual {residuals.max():.3g}")


def fit_components(vectors: DataFrame, wanted: int = 4) -> Components | None:
    """Leading components of the distinct vectors in column ``x``; None if there are none."""
    fit = materialise(vectors.select("x").distinct(), "distinct-vectors")
    first = fit.first()
    if first is None or not first["x"]:
        return None
    d = len(first["x"])
    # The count goes with the sums, as one more entry.
    *sums, n = map(int, sum_over(fit, lambda x: np.append(x.sum(axis=0), len(x)), "long"))
    mean = np.array(sums) / n
    trace = float(sum_over(fit, lambda x: np.square(x - mean).sum(keepdims=True))[0]) / n

    def multiply(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)

        return sum_over(fit, part).reshape(block.shape) / n

    values, columns = leading_pairs(multiply, d, min(wanted, d))
    k, varies = len(values), values > trace * 1e-12
    scaled = columns / np.sqrt(np.where(varies, values, np.nan))

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([(x - mean) @ scaled, np.ones(len(x))])
        return white.T @ white

    white = sum_over(fit, moments).reshape(k + 1, k + 1) / n
    error = white[:k, :k] - np.outer(white[k, :k], white[k, :k]) - np.eye(k)
    return Components(n, sums, scaled, values / trace if trace else values * np.nan, float(np.abs(error).max()))


def _whiten(found: Components, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    k, sums = len(found.explained), np.array(found.sums)
    for batch in batches:
        if not len(batch):
            continue
        x = matrix(batch.column("x"))
        apart = found.n * x.astype(np.float64) - sums
        exact = np.square(found.n * x - sums).sum(axis=1)
        fits = np.square(apart).sum(axis=1) < 2.0**63
        columns = {
            "vec_id": pa.array(np.repeat(batch.column("vec_id").to_numpy(zero_copy_only=False), k), pa.int64(), from_pandas=True),
            "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
            "n": np.full(len(x) * k, found.n),
            "deviation": pa.array(np.repeat(exact, k), mask=~np.repeat(fits, k)),
            "whitened": pa.array(((x - sums / found.n) @ found.scaled).ravel(), from_pandas=True),
            "explained": pa.array(np.tile(found.explained, len(x)), from_pandas=True),
            "identity_error": pa.array(np.full(len(x) * k, found.identity_error), from_pandas=True),
        }
        yield pa.RecordBatch.from_pydict(columns)


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(rows: DataFrame, wanted: int = 4) -> DataFrame:
    """Whitened coordinates of every vector: one row per vector and component.

    ``rows`` need ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors that are null, hold null or non-finite entries or are of another
    length than most are left out.  Repeated vectors are whitened alike but
    count once in the fit.  ``deviation`` is the exact squared distance from the
    mean times n squared, null beyond the range of a long; coordinates without
    variance are null.  There are fewer components than wanted where vectors
    are shorter, and no rows for an empty table.
    """
    bound_batches(rows.sparkSession)
    vectors = integer_vectors(rows)
    found = fit_components(vectors, wanted)
    if found is None:
        return rows.sparkSession.createDataFrame([], WHITENED)
    return vectors.mapInArrow(partial(_whiten, found), WHITENED)


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first four whitened coordinates of the whole ``embeddings`` table."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
