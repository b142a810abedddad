"""Writing report tables and run manifests.

Reports are headed CSV, which cannot hold arrays or ML vectors, so those
columns are written as text (``[0.1,0.9]``). Manifests are JSON.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def flatten_for_text(df: DataFrame) -> DataFrame:
    """Arrays, maps, structs and vectors as JSON-style text; other columns unchanged."""
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.UserDefinedType):
            c = F.to_json(vector_to_array(c))
        elif isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def write_report(df: DataFrame, path: str, partition_by: list[str] | None = None, replace: bool = False) -> None:
    """Headed CSV at ``path``; one folder per partition value if asked.

    Rows of one partition value are brought together first, so each folder gets one file and not one from every task.
    An existing ``path`` is an error unless ``replace`` is set, in which case
    its content is replaced.
    """
    if partition_by:
        df = df.repartition(*partition_by)
    writer = flatten_for_text(df).write.mode(_mode(replace)).option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_manifest(df: DataFrame, path: str, replace: bool = False) -> None:
    """A manifest table as one JSON file; an existing ``path`` is replaced only with ``replace``."""
    df.coalesce(1).write.mode(_mode(replace)).json(path)
