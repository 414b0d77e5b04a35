"""Whitening of vectors: their leading principal components, each scaled to variance 1.

The components come from Chebyshev-filtered subspace iteration. A polynomial of
the covariance, applied to a block of directions, damps the part of the spectrum
that is not wanted; the block is then made orthonormal and rotated onto its best
directions (Rayleigh-Ritz). This repeats until the residuals certify every
component. The covariance is never formed: each product with it is one pass over
the vectors, and only a block as large as the directions reaches the driver.

Entries are taken as integers, so their sums are exact and every vector is
centred without loss before anything is multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.llm.storage import saved
from tabguard.llm.vectors import matrix, whole_vectors
from tabguard.sources.tables import read_table

COMPONENTS = 32
#: Directions that are iterated beside the wanted ones; the more, the fewer passes are needed.
SPARE = 16
#: Highest degree of the filter, which is the number of passes between two checks of the residuals.
DEGREE = 16
#: The filter may raise the first component by so many powers of ten; beyond, rounding would swallow the others.
GROWTH = 12
#: A component is certified when its residual is at most this share of the largest eigenvalue.
TOLERANCE = 1e-13
#: Components with less than this share of the largest eigenvalue are rounding errors.
NO_SPREAD = 1e-11
#: Entries become ``floor(SCALE * entry) + SHIFT``.
SCALE, SHIFT = 64, 1_000_000

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``n`` times the distance of every entry from its mean, as exact integers."""
    return n * x - sums


@dataclass
class Covariance:
    """The covariance of a saved table's ``x`` (``array<long>``), known by its products."""

    rows: DataFrame
    n: int
    sums: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame) -> Covariance:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, total = 0, np.zeros(0, dtype=np.int64)
            for batch in batches:
                if len(batch):
                    n, total = n + len(batch), matrix(batch, "x").sum(axis=0) + (total if n else 0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(np.full(len(total), n)), pa.array(total)], ["i", "n", "total"])

        found = rows.select("x").mapInArrow(add, "i long, n long, total long").groupBy("i").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("i").collect()
        return cls(rows, found[0].n if found else 0, np.array([r.total for r in found], dtype=np.int64))

    def times(self, block: np.ndarray) -> np.ndarray:
        """The covariance times ``block``, from one pass over all rows."""
        n, sums, width = self.n, self.sums, block.shape[1]

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(block)
            for batch in batches:
                for at in range(0, len(batch), 4096):
                    part = _centred(matrix(batch.slice(at, 4096), "x"), n, sums) / n
                    total += part.T @ (part @ block)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(list(total))], ["i", "part"])

        parts = self.rows.select("x").mapInArrow(multiply, "i long, part array<double>")
        found = parts.groupBy("i").agg(F.array(*[F.sum(F.get("part", F.lit(k))) for k in range(width)]).alias("total")).orderBy("i").collect()
        return np.array([r.total for r in found]) / n


def leading_components(v: Covariance, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of the covariance; ``wanted`` at most.

    Directions in which the vectors do not spread are left out.
    """
    size = len(v.sums)
    block = np.linalg.qr(np.random.default_rng(1).standard_normal((size, min(size, wanted + SPARE))))[0]
    product = v.times(block)
    best, stalled = np.inf, 0
    while True:
        small = block.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        if values[0] <= 0:
            return np.empty(0), np.empty((size, 0))
        residual = np.linalg.norm(product - block * values, axis=0)[:wanted].max() / values[0]
        # Rounding may keep the residual just above the tolerance; then it no longer falls.
        stalled = stalled + 1 if residual > best / 2 else 0
        best = min(best, residual)
        if residual <= TOLERANCE or block.shape[1] == size or (stalled > 2 and residual < 1e3 * TOLERANCE):
            spread = values[:wanted] > NO_SPREAD * values[0]
            return values[:wanted][spread], block[:, :wanted][:, spread]
        # All eigenvalues from zero to the block's smallest are damped, the largest kept near 1.
        half = max(values[-1], NO_SPREAD * values[0]) / 2
        scale = first = half / (values[0] - half)
        before, now = block, (product - half * block) * (scale / half)
        degree = min(DEGREE, max(1, int(GROWTH / np.log10(2 / first))))
        for _ in range(degree - 1):
            after = 1 / (2 / first - scale)
            before, now = now, (v.times(now) - half * now) * (2 * after / half) - before * (scale * after)
            scale = after
        block = np.linalg.qr(now)[0]
        product = v.times(block)


def _deviation(centred: np.ndarray) -> pa.Array:
    """Sum of squares of each row, exact; null where it is too large for a long."""
    if not centred.size or float(np.abs(centred).max()) ** 2 * centred.shape[1] < 2.0**62:
        return pa.array((centred**2).sum(axis=1), pa.int64())
    sums = (centred.astype(object) ** 2).sum(axis=1)
    return pa.array([int(s) if s < 1 << 63 else None for s in sums], pa.int64())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each of ``vectors`` (``vec_id``, ``embedding``) and component, numbered from 1.

    ``whitened`` is the centred vector along the component, over its standard
    deviation; ``explained`` the component's share of all variance;
    ``deviation`` the sum of squares of ``n`` times the centred entries;
    ``identity_error`` how far the covariance of all ``whitened`` is from the
    identity, measured by a pass of its own.

    Vectors that are null, empty, of another length than most, or with a null or
    non-finite entry take no part. Repeated rows count and are returned each.
    There are fewer components if the vectors spread in fewer directions, and
    no rows if all vectors are equal or there are none.
    """
    whole = whole_vectors(vectors.select(F.col("vec_id").cast("long"), "embedding"))
    rows = saved(whole.select("vec_id", F.transform("embedding", lambda c: F.floor(SCALE * c).cast("long") + SHIFT).alias("x")), "whole_vectors")
    v = Covariance.of(rows)
    values, axes = leading_components(v, components) if v.n else (np.empty(0), np.empty((0, 0)))
    if not len(values):
        return vectors.sparkSession.createDataFrame([], RESULT)
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ v.times(scaled) - np.eye(len(values))).max())
    total = rows.sparkSession.sparkContext.broadcast((scaled, v.n, v.sums))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled, n, sums = total.value
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                centred = _centred(matrix(part, "x"), n, sums)
                yield pa.RecordBatch.from_arrays([part.column(0), _deviation(centred), pa.array(list(centred / n @ scaled))], ["vec_id", "deviation", "whitened"])

    placed = rows.select("vec_id", "x").mapInArrow(project, "vec_id long, deviation long, whitened array<double>")
    spread = _trace(v)
    explained = F.array(*[F.lit(float(e / spread)) for e in values])
    return placed.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(v.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def _trace(v: Covariance) -> float:
    """The sum of all variances."""
    n, sums = v.n, v.sums

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(float(((_centred(matrix(b, "x"), n, sums) / n) ** 2).sum()) for b in batches if len(b))
        yield pa.RecordBatch.from_arrays([pa.array([float(total)])], ["total"])

    return v.rows.select("x").mapInArrow(add, "total double").agg(F.sum("total")).first()[0] / n


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The table ``embeddings`` along its 32 leading components, whitened."""
    return whiten(read_table(spark, root, "embeddings"))
