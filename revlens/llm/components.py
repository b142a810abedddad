"""Connected components of a link table, and links inside one block of rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``links`` (columns ``a``, ``b``): the smallest reachable id.

    Alternates two steps until nothing changes: every id hands its larger
    neighbours, then its smaller ones, to the smallest id it knows. Chains halve
    each round, and no step holds the neighbours of one id together. Empty links give an
    empty table; nulls and self links are ignored.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # Written between the steps: one plan for both would start all their shuffles at once, which fills the driver.
        large = materialize(large.unionByName(low.where("u != m").select("u", F.col("m").alias("v"))).distinct(), "edges")
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.unionByName(low.select("u", F.col("m").alias("v"))).where("u != v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
        roots.select("id", F.col("id").alias("component_id")))


def local_roots(linked: np.ndarray) -> np.ndarray:
    """Index of the first member of each row's component, from a symmetric boolean matrix."""
    n = len(linked)
    roots = np.full(n, -1)
    for i in range(n):
        if roots[i] < 0:
            front = np.array([i])
            roots[i] = i
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & (roots < 0))
                roots[front] = i
    return roots


def paired_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Index of the first member of each row's component, from linked pairs of ``n`` rows."""
    roots = np.arange(n)
    while True:
        low = np.minimum(roots[left], roots[right])
        new = roots.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def merge_blocks(found: DataFrame) -> DataFrame:
    """(id, component_id, links) from each block's findings: ``id``, its ``root`` there, its ``links`` there."""
    joined = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    return counts.join(joined, "id", "left").select("id", F.coalesce("component_id", "id").alias("component_id"), "links")
