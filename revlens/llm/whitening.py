"""Whitens embeddings: projects them on their principal directions and scales each to unit variance.

The directions come from Golub-Kahan-Lanczos bidiagonalisation of the centred rows X. A step
multiplies X by a vector v, takes off what earlier results hold, and multiplies the transpose of X by the
outcome u. Both products run in one pass over the rows: u = Xw has one number per row, so it is never
stored, only the few numbers of w are. Both families of vectors are kept orthogonal in full. The
singular values of the small bidiagonal matrix are the deviations along the directions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.storage import materialize
from revlens.sources.tables import table_path

#: Numbers are stored as whole multiples of one part in this many.
STEPS = 256
#: Parts of the largest deviation, or of the variance, that count as rounding errors.
ROUNDING = 1e-13


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: distinct vectors, their sums by dimension, directions as columns, variances, their total."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], size: int, total: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """(singular values, right singular vectors as columns) of a tall matrix X, largest first, up to ``wanted``.

    ``product(v)`` gives the transpose of X times Xv, and ``total`` is the sum of the squared entries of X. Stops
    when the wanted vectors have settled and what is left of ``total`` is too little to hide another as large.
    """
    pick = np.random.default_rng(11)
    right, left, images = np.zeros((3, size, size))
    band = np.zeros((size, size))
    ahead, known = pick.normal(size=size), 0
    values, turned = np.zeros(0), np.zeros((0, 0))
    while known < size and total > 0:
        v = ahead / np.linalg.norm(ahead)
        right[known] = v
        # u = Xw; inner products with an earlier u are those of its image with w.
        w, image = v, product(v)
        for _ in range(2):
            shared = images[:known] @ w
            w, image = w - shared @ left[:known], image - shared @ images[:known]
            band[:known, known] += shared
        length = np.sqrt(max(w @ image, 0.0))
        if length > ROUNDING * np.sqrt(total):
            left[known], images[known], band[known, known] = w / length, image / length, length
        known += 1
        outer, values, turned = np.linalg.svd(band[:known, :known])
        ahead = images[known - 1]
        for _ in range(2):
            ahead = ahead - (right[:known] @ ahead) @ right[:known]
        off = np.linalg.norm(ahead)
        settled = off * np.abs(outer[-1, :wanted]).max() <= ROUNDING * values[0]
        if known >= wanted and settled and total - (values**2).sum() < values[wanted - 1] ** 2:
            break
        if off <= ROUNDING * np.sqrt(total):
            ahead = pick.normal(size=size)
            for _ in range(2):
                ahead = ahead - (right[:known] @ ahead) @ right[:known]
    return values[:wanted], (turned @ right[:known])[:wanted].T


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    """The whole numbers of a list column as rows of a matrix, short lists filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size), np.int64)
    out[np.arange(size) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int, width: int, kind: str) -> np.ndarray:
    """Sum of ``part(rows)``, an array of ``width`` numbers, over all blocks of rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(_matrix(batch.column(0), size)) for batch in batches if len(batch)), np.zeros(width, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64() if kind == "long" else pa.float64()))], ["part"])

    sums = vectors.mapInArrow(add, f"part array<{kind}>").agg(F.array(*(F.sum(F.col("part")[i]) for i in range(width))))
    return np.array(sums.first()[0])


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``steps``, the vector in whole steps, of the rows whose ``embedding`` has only finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS)).alias("steps"))


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fits the transform on each distinct vector once; ``None`` if they do not vary.

    Takes what ``whole_numbers`` returns. Vectors shorter than the longest count as filled up with zeros.
    Directions without variance are left out, so there can be fewer than ``components``.
    """
    distinct = materialize(vectors.select("steps").distinct(), "distinct-vectors")
    rows, size = distinct.agg(F.count("*"), F.max(F.size("steps"))).first()
    if not rows or not size:
        return None
    sums = _summed(distinct, lambda x: x.sum(axis=0), size, size, "long")
    centre = sums / rows

    def both_ways(v: np.ndarray) -> np.ndarray:
        return _summed(distinct, lambda x: ((x - centre) @ v) @ (x - centre), size, size, "double")

    total = float(_summed(distinct, lambda x: np.square(x - centre).sum(keepdims=True)[0], size, 1, "double")[0])
    values, directions = bidiagonalise(both_ways, size, total, min(components, size))
    sure = values**2 > ROUNDING * total
    if not sure.any():
        return None
    variances, directions = values[sure] ** 2 / rows, directions[:, sure]
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(variances))])

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - centre) @ directions / np.sqrt(variances)
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    k = len(variances)
    found = _summed(distinct, moments, size, k + k * k, "double") / rows
    error = np.abs(found[k:].reshape(k, k) - np.outer(found[:k], found[:k]) - np.eye(k)).max()
    return Whitening(rows, sums, directions, variances, total / rows, float(error))


def whiten(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    Takes what ``whole_numbers`` returns. ``whitened`` is the centred vector along the component in standard deviations,
    ``explained`` the component's share of all variance, ``n`` the number of distinct vectors, and
    ``deviation`` the squared distance from their mean times ``n`` squared, exact, or null where it
    exceeds a long. ``identity_error`` says how far the covariance of the whitened distinct vectors is from
    the identity. Without a fitted transform, or without rows, the result is empty.
    """
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], columns)
    size, k = fitted.directions.shape

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _matrix(batch.column(1), size)
            white = (steps - fitted.sums / fitted.rows) @ fitted.directions / np.sqrt(fitted.variances)
            rough = np.square(steps * float(fitted.rows) - fitted.sums).sum(axis=1)
            exact = np.square(steps * fitted.rows - fitted.sums).sum(axis=1)
            deviation = pa.array(exact, mask=rough > 0.999 * 2**63)
            each = np.repeat(np.arange(len(batch)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))), pa.array(np.full(len(each), fitted.rows)),
                 deviation.take(pa.array(each)), pa.array(white.ravel()), pa.array(np.tile(fitted.variances / fitted.total, len(batch))),
                 pa.array(np.full(len(each), fitted.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select("vec_id", "steps").mapInArrow(project, columns)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four directions in which the distinct embeddings vary most."""
    vectors = whole_numbers(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return whiten(vectors, fit_whitening(vectors))
