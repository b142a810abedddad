"""Intermediate tables in the cluster's shared folder, and Arrow column helpers."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.tables import table_path
from revlens.workspace import shared_dir


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one result under the shared folder."""
    return f"{shared_dir(spark)}/revlens/llm/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage.

    A lost executor then costs at most the tasks that were running on it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def hashed_order(*columns: str):
    """A reproducible pseudo-random order of rows by the named columns."""
    return F.xxhash64(*columns)


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """A string column with missing texts as empty ones."""
    return batch.column(batch.schema.get_field_index(name)).fill_null("")
