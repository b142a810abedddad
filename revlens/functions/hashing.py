"""Reproducible per-key random numbers for sampling and splitting.

A row's draw depends only on its key, a seed and a purpose, never on how the
data is partitioned, so reruns and repartitioned inputs select identical rows
and copies of one key always land together. Different purposes give
independent draws, so a sample is not nested inside a split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def unit_hash(key: str | Column, seed: int, purpose: str) -> Column:
    """A number in [0, 1) from the first 32 bits of md5('<seed>:<purpose>:<key>')."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:{purpose}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_32)
