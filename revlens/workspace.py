"""Where jobs keep models, reports and intermediate tables.

Everything a job writes goes under the shared folder that the cluster names
in ``spark.checkpoint.dir``, so every executor and a later session can read
it back. The library never falls back to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, as configured or as set on the context."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise ValueError(
        "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
        "to a location every executor can reach"
    )


def dataset_key(tables_dir: str) -> str:
    """A stable folder name for one input folder: its base name plus a short digest."""
    norm = tables_dir.rstrip("/")
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(norm) or "tables"
    return f"{base}-{digest}"


def job_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder for one job's outputs over one input folder."""
    return "/".join([shared_dir(spark), "revlens", dataset_key(tables_dir), *parts])
