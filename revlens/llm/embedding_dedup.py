"""Near-duplicate vectors by cosine, from 8-bit tile products with proven error bounds.

Vectors are dealt into blocks, and each pair of blocks is one task. There, unit
vectors are rounded to 8-bit integers, each with its own scale. The length of what
rounding took off a vector bounds how far any of its products can be wrong, so a
pair whose rounded cosine plus both bounds stays below the threshold is surely no
link. Only the other pairs are computed again in double precision. Equal vectors are
joined as one first, and a task returns one row per vector, never pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.components import merge_blocks, paired_roots
from revlens.llm.storage import materialize
from revlens.sources.tables import table_path

#: Vectors in a block, and rows of a block that are multiplied at once.
BLOCK, ROWS = 4096, 512
#: 8-bit products of this many dimensions add up exactly in single precision.
EXACT_DIMENSIONS = 1024


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(8-bit vectors as floats, scales, lengths of the rounding errors) of unit vectors."""
    scale = np.abs(unit).max(axis=1) / 127
    rounded = np.rint(unit / scale[:, None])
    return rounded.astype(np.float32), scale, np.linalg.norm(unit - rounded * scale[:, None], axis=1) + 1e-12


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of two blocks of vectors whose cosine reaches the threshold; each pair once if the blocks are the ``same``."""
    units = [x / np.linalg.norm(x, axis=1)[:, None] for x in (left, right)]
    (a, scale_a, error_a), (b, scale_b, error_b) = map(quantise, units)
    rows, columns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(0, len(a), ROWS):
        own = slice(start, start + ROWS)
        product = np.zeros((len(a[own]), len(b)))
        for k in range(0, a.shape[1], EXACT_DIMENSIONS):
            product += a[own, k : k + EXACT_DIMENSIONS] @ b[:, k : k + EXACT_DIMENSIONS].T
        product *= scale_a[own, None] * scale_b[None, :]
        product += error_a[own, None] + (1 + error_a[own, None]) * error_b[None, :]
        i, j = np.nonzero(product >= threshold - 1e-9)
        i += start
        if same:
            i, j = i[i < j], j[i < j]
        for k in range(0, len(i), 1 << 17):
            x, y = i[k : k + (1 << 17)], j[k : k + (1 << 17)]
            sure = np.einsum("ij,ij->i", units[0][x], units[1][y]) >= threshold
            rows.append(x[sure])
            columns.append(y[sure])
    return np.concatenate(rows), np.concatenate(columns)


def similar_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Vectors with their near-duplicate component.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored. Returns one row per row: ``vec_id``, ``n_links`` (other rows with
    a cosine of at least ``threshold``), ``component_id`` (the smallest id reachable
    by links, its own included) and ``kept`` (whether it is that id). Vectors that are
    null, empty, zero or hold a null, NaN or infinite number link with nothing, and
    so do vectors of different lengths. An empty table gives an empty result.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for x in batch.column(1):
                x = np.array(x.values.to_numpy(zero_copy_only=False) if x.is_valid else [], np.float64)
                packed.append((x + 0.0).tobytes() if len(x) and np.isfinite(x).all() and x.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["vec_id", "vector"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, block, copies = (table[x].to_numpy() for x in ("id", "block", "copies"))
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        values = np.stack([np.frombuffer(x.as_py()) for x in table["vector"]])
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        i, j = linked_pairs(values[left], values[right], threshold, low == high)
        i, j = left[i], right[j]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        return pa.table({"id": ids, "root": ids[paired_roots(len(ids), i, j)], "links": links.astype(np.int64)})

    packed = materialize(vectors.select("vec_id", "embedding").mapInArrow(pack, "vec_id long, vector binary"), "vectors")
    alike = materialize(packed.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    blocks = F.lit(max(1, -(-alike.count() // BLOCK)))
    dealt = alike.withColumn("size", F.length("vector")).withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int")))).select(
        "id", "copies", "vector", "size", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = materialize(tiles.groupBy("size", "low", "high").applyInArrow(compare, "id long, root long, links long"), "vector-links")
    named = alike.join(merge_blocks(found), "id").select("vector", "component_id", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    return packed.join(named, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every embedding: cosine 0.95 or more."""
    return similar_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
