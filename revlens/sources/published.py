"""Which of several finished results readers should use.

A result is written into a folder of its own and then published: one small
record is appended to a log. Nothing that readers use is overwritten, so the
earlier result stays available until the moment the new record appears, and a
job that stops halfway publishes nothing.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_SCHEMA = "published_at long, folder string"


def publish(spark: SparkSession, log: str, folder: str) -> None:
    """Makes a complete result folder the current one."""
    record = spark.createDataFrame([(time.time_ns(), folder)], _SCHEMA)
    record.coalesce(1).write.mode("append").json(log)


def published(spark: SparkSession, log: str) -> str | None:
    """The folder published last, or None."""
    try:
        return spark.read.schema(_SCHEMA).json(log).agg(F.max_by("folder", F.struct("published_at", "folder"))).first()[0]
    except AnalysisException:
        return None
