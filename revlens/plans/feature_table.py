"""One written table with the features of every model, read by training runs and experiments.

Bodies are tokenized once, and the term counts are written. Each task then
fits its inverse document frequencies on its own training rows and writes its
feature vectors. Later jobs read vectors instead of texts, and a lost executor
costs them no tokenizing. The fitted featurizer of each task is saved beside its
rows, so that new text gets the same features.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import features, models, prepare, sampling
from revlens.schema import NUMERIC_FEATURES, SAMPLE_FRACTION, SEED, TRAIN_RATIO
from revlens.sources.sinks import write_manifest
from revlens.sources.tables import read_table, table_path
from revlens.workspace import job_dir

#: Positive against negative reviews only, and reviews of every rating.
BINARY, ALL = "binary", "all"


@dataclass(frozen=True)
class FeatureTable:
    """A folder with the features of both tasks."""

    spark: SparkSession
    folder: str

    def rows(self, task: str, side: str | None = None) -> DataFrame:
        """Keys, ``side``, ``sentiment``, ``star_rating`` and the vector ``features`` of a task's rows."""
        found = self.spark.read.parquet(f"{self.folder}/features/task={task}")
        return found if side is None else found.where(F.col("side") == side)

    def binary(self, side: str) -> DataFrame:
        """Rows of one side for the two-class models, with ``label`` 1.0 for positive and 0.0 for negative."""
        return self.rows(BINARY, side).withColumn("label", (F.col("sentiment") == "positive").cast("double"))

    def binary_counts(self, side: str) -> DataFrame:
        """The same rows as ``binary``, with the term counts ``raw_features`` and the numeric features instead of vectors.

        For jobs that weight terms by document frequencies of their own choice of rows.
        """
        counts = self.spark.read.parquet(f"{self.folder}/term_counts").where((F.col("side") == side) & (F.col("sentiment") != "neutral"))
        return counts.withColumn("label", (F.col("sentiment") == "positive").cast("double"))

    def featurizer(self, task: str) -> PipelineModel:
        """The fitted stages from text to vector."""
        return models.load_model(f"{self.folder}/featurizer_{task}")

    def entries(self) -> DataFrame:
        """All rows of both tasks with the ``slots`` that are not 0, ascending, and their ``values``."""
        stored = self.spark.read.parquet(f"{self.folder}/features")
        return stored.withColumn("entry", features.vector_entries("features")).select(
            "task", "review_id", "side", "sentiment", "star_rating", F.col("entry.slot").alias("slots"), F.col("entry.value").alias("values"))


def write_features(rows: DataFrame, folder: str, train_ratio: float = TRAIN_RATIO, seed: int = SEED) -> FeatureTable:
    """Writes the features of trainable rows with ``sentiment`` and the numeric features.

    Replaces features of an earlier run in ``folder``. Rows of the test side influence no
    other row: document frequencies count training rows only.
    """
    spark = rows.sparkSession
    table = FeatureTable(spark, folder.rstrip("/"))
    terms = features.term_pipeline()
    terms.transform(prepare.spread(rows)).select(
        "review_id", sampling.split_side(rows, train_ratio, seed).alias("side"), "sentiment", "star_rating", *NUMERIC_FEATURES, "raw_features").write.mode("overwrite").parquet(f"{table.folder}/term_counts")
    counts = spark.read.parquet(f"{table.folder}/term_counts")
    for task, own in ((BINARY, counts.where("sentiment != 'neutral'")), (ALL, counts)):
        weights = features.idf().fit(own.where("side = 'train'"))
        weighted = PipelineModel(stages=[weights, features.assembler()])
        models.save_model(models.combine(terms, *weighted.stages), f"{table.folder}/featurizer_{task}", replace=True)
        weighted.transform(own).select("review_id", "side", "sentiment", "star_rating", "features").write.mode("overwrite").parquet(
            f"{table.folder}/features/task={task}")
    return table


def reviews_version(spark: SparkSession, tables_dir: str) -> str:
    """A short digest of the review table's files, its row count and the training settings.

    Saved models and runs live under it, so a table rewritten in place, or a
    changed setting, gets fresh models. Path, size and time of each file come
    with the rows, in one aggregate that reads no column.
    """
    files = spark.read.parquet(table_path(tables_dir, "reviews")).select(
        F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file"))
    row = files.agg(F.count(F.lit(1)), F.sum(F.col("file").cast("decimal(38,0)"))).first()
    stamp = "\n".join(map(str, (*row, SAMPLE_FRACTION, TRAIN_RATIO, SEED)))
    return hashlib.sha1(stamp.encode("utf-8")).hexdigest()[:10]


def ensure_features(spark: SparkSession, tables_dir: str) -> FeatureTable:
    """The features of all trainable reviews of a table folder, written first if they are not there yet."""
    folder = job_dir(spark, tables_dir, "features", reviews_version(spark, tables_dir))
    try:
        complete = bool(spark.read.schema("complete boolean").json(f"{folder}/complete").take(1))
    except AnalysisException:
        complete = False
    if not complete:
        rows = prepare.with_numeric_features(prepare.with_sentiment(prepare.trainable_rows(read_table(spark, tables_dir, "reviews"))))
        write_features(rows, folder)
        write_manifest(spark.createDataFrame([(True,)], "complete boolean"), f"{folder}/complete", replace=True)
    return FeatureTable(spark, folder)


def prepare_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The features of every trainable review for both tasks, as stored for later training jobs."""
    return ensure_features(spark, tables_dir).entries()
