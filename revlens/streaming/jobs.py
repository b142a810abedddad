"""Streaming jobs over table folders.

A source is a table's folder of part files, or a folder plus a file-name
pattern (``reviews*.parquet``), read as new files arrive. Each job runs
until the files present have been processed (``availableNow``) and can be
started again later to pick up new files. The results are tables under the
job's output folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import sentiment
from revlens.operators import reports
from revlens.schema import BINARY_MODELS, TABLE_SCHEMAS
from revlens.sources import review_files

SNAPSHOT_COLUMN = "batch_id"


def read_stream(spark: SparkSession, folder: str, table: str, max_bytes: int = 64 << 30) -> DataFrame:
    """A stream of one table's Parquet files, in batches of about ``max_bytes`` at most.

    When ``<folder>/<table>.parquet`` is a folder of part files, new part
    files in it are the stream; otherwise files named ``<table>*.parquet``
    that land in ``folder`` are.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option("maxBytesPerTrigger", max_bytes)
    path = f"{folder.rstrip('/')}/{table}.parquet"
    try:
        files = spark.read.schema(TABLE_SCHEMAS[table]).parquet(path).inputFiles()
    except AnalysisException:
        files = []
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{table}.parquet")
    if files and not single_file:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(folder)


def run_to_end(writer, checkpoint: str) -> None:
    """Starts a stream writer, processes every file present, and waits for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def snapshot_writer(path: str):
    """foreachBatch function writing the complete result of each batch to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{SNAPSHOT_COLUMN}={batch_id}")

    return write


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete-mode snapshot under ``path``, without its batch column."""
    snapshots = spark.read.parquet(path)
    last = snapshots.agg(F.max(SNAPSHOT_COLUMN)).first()[0]
    return snapshots.where(F.col(SNAPSHOT_COLUMN) == F.lit(last)).drop(SNAPSHOT_COLUMN)


def batch_tables(spark: SparkSession, path: str) -> DataFrame:
    """All per-batch folders under ``path`` as one table, without the batch column."""
    return spark.read.parquet(path).drop(SNAPSHOT_COLUMN)


# Review lines: records and rejected lines, appended per batch.

def ingest_line_stream(lines: DataFrame, path: str, checkpoint: str) -> None:
    """Sorts a stream of review lines into records and rejected lines, in one scan per batch.

    Each batch has a folder under ``path``, which ``review_files.kept_reviews`` and ``quarantine`` read.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        review_files.sorted_review_lines(batch).write.mode("overwrite").partitionBy("kept").parquet(f"{path}/{SNAPSHOT_COLUMN}={batch_id}")

    run_to_end(lines.writeStream.foreachBatch(write), checkpoint)


# Reviews: counts per day and sentiment, late rows updating past days.

def daily_sentiment_counts(reviews: DataFrame) -> DataFrame:
    """Running count per review_date and sentiment; no watermark, so no row is ever too late."""
    return reviews.groupBy("review_date", sentiment("star_rating").alias("sentiment")).agg(
        F.count(F.lit(1)).alias("reviews")
    )


def count_stream(counts: DataFrame, out: str, checkpoint: str) -> None:
    """Writes every batch's complete aggregate as a snapshot; the aggregate is one row per group."""
    run_to_end(counts.writeStream.outputMode("complete").foreachBatch(snapshot_writer(out)), checkpoint)


# Predictions: running accuracy of the binary models.

def running_accuracy(preds: DataFrame) -> DataFrame:
    """Correct and total predictions per run and binary model as rows arrive."""
    binary = preds.where(F.col("model").isin(*BINARY_MODELS))
    ok = reports.is_correct(F.col("prediction"), F.col("sentiment"))
    return binary.groupBy("run_id", "model").agg(
        F.count_if(ok).alias("correct"), F.count(F.lit(1)).alias("total")
    )


def with_percent(acc: DataFrame) -> DataFrame:
    return acc.select(
        "run_id", "model", "correct", "total",
        F.round(F.try_divide(F.col("correct") * 100.0, F.col("total")), 1).alias("percent"),
    )


# Requests: scored once each, retries dropped.

def score_request_stream(requests: DataFrame, score, out: str, checkpoint: str) -> None:
    """Scores each request of a stream once, however late it or a retry arrives.

    ``score`` turns a table of requests into a table of scores with their
    ``request_id`` and ``requested_at``. Each batch drops its own repeats, then the ids
    that earlier batches have scored. Copies of a request are equal, arrival time included, so
    results are kept by day and only the batch's days are read. A batch that is
    replayed after a stop replaces its own folder.
    """
    day = F.to_date("requested_at").alias("request_day")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["request_id"]).withColumn("request_day", day)
        try:
            done = spark.read.parquet(out).where(F.col(SNAPSHOT_COLUMN) != F.lit(batch_id))
            fresh = fresh.join(done.select("request_id", "request_day"), ["request_id", "request_day"], "left_anti")
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
        scores = score(fresh.drop("request_day")).withColumn("request_day", day)
        scores.write.mode("overwrite").partitionBy("request_day").parquet(f"{out}/{SNAPSHOT_COLUMN}={batch_id}")

    run_to_end(requests.writeStream.foreachBatch(write), checkpoint)
