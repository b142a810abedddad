"""Reading a training run's artifacts back: the manifest and whichever report tables exist.

Every table is read with its declared schema, so a report written by an
older run, or missing columns, never changes types. A table that a run did
not write is simply absent from the result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revlens.schema import TRAINING_RUN_SCHEMA

CONFUSION_SCHEMA = T.StructType(
    [
        T.StructField("label", T.DoubleType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("count", T.LongType()),
    ]
)

REPORT_SCHEMAS = {
    "model_comparison": T.StructType(
        [
            T.StructField("Model", T.StringType()),
            T.StructField("Task", T.StringType()),
            T.StructField("Primary_Metric", T.StringType()),
            T.StructField("Secondary_Metric", T.StringType()),
            T.StructField("Train_Time_Sec", T.DoubleType()),
        ]
    ),
    "confusion_matrix": CONFUSION_SCHEMA,
    "confusion_matrix_rf": CONFUSION_SCHEMA,
    "confusion_matrix_nb": CONFUSION_SCHEMA,
    "rf_feature_importance": T.StructType(
        [
            T.StructField("rank", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("importance", T.DoubleType()),
        ]
    ),
    "lr_predictions_sample": T.StructType(
        [
            T.StructField("review_body", T.StringType()),
            T.StructField("sentiment", T.StringType()),
            T.StructField("label", T.DoubleType()),
            T.StructField("prediction", T.DoubleType()),
            T.StructField("probability", T.StringType()),
        ]
    ),
}


def _try(df_fn):
    try:
        df = df_fn()
        df.schema
        return df
    except AnalysisException:
        return None


def read_run(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """``manifest`` plus each report table present in a run's output folder, by name."""
    root = output_dir.rstrip("/")
    out: dict[str, DataFrame] = {}
    manifest = _try(lambda: spark.read.schema(TRAINING_RUN_SCHEMA).json(f"{root}/model_metadata"))
    if manifest is not None:
        out["manifest"] = manifest
    for name, schema in REPORT_SCHEMAS.items():
        table = _try(
            lambda n=name, s=schema: spark.read.schema(s).option("header", True).option("multiLine", True)
            .csv(f"{root}/{n}")
        )
        if table is not None:
            out[name] = table
    return out
