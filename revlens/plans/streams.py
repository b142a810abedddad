"""Streaming jobs over a table folder; each returns its final result table.

The streams read the table's Parquet files from the folder as they arrive,
keep progress under the session's shared folder, and can be stopped and
started again at any point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.plans import training
from revlens.sources import review_files
from revlens.streaming import jobs
from revlens.workspace import job_dir


def _dirs(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    base = job_dir(spark, tables_dir, "streams", name)
    return f"{base}/output", f"{base}/checkpoint"


def stream_ingest_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review lines ingested as they arrive into a review table and a quarantine table."""
    out, checkpoint = _dirs(spark, tables_dir, "ingest_review_lines")
    lines = jobs.read_stream(spark, tables_dir, "review_lines")
    jobs.ingest_line_stream(lines, out, checkpoint)
    return review_files.kept_reviews(spark, out)


def stream_daily_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per day and sentiment, kept up to date as review rows arrive."""
    out, checkpoint = _dirs(spark, tables_dir, "daily_sentiment_counts")
    counts = jobs.daily_sentiment_counts(jobs.read_stream(spark, tables_dir, "reviews"))
    jobs.count_stream(counts, out, checkpoint)
    return jobs.latest_snapshot(spark, out)


def stream_prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running accuracy of each run's binary models as prediction logs arrive."""
    out, checkpoint = _dirs(spark, tables_dir, "prediction_accuracy")
    acc = jobs.running_accuracy(jobs.read_stream(spark, tables_dir, "test_predictions"))
    jobs.count_stream(acc, out, checkpoint)
    return jobs.with_percent(jobs.latest_snapshot(spark, out))


def stream_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests scored once each by the training run's logistic model, appended to a results table."""
    out, checkpoint = _dirs(spark, tables_dir, "score_requests")
    model = training.ensure_run_model(spark, tables_dir)
    requests = jobs.read_stream(spark, tables_dir, "scoring_requests")
    jobs.score_request_stream(requests, lambda rows: training.score_requests(model, rows), out, checkpoint)
    return jobs.batch_tables(spark, out).drop("request_day")


# Expected-result SQL (DuckDB dialect): each stream's final table equals a batch query.

STREAM_DAILY_SENTIMENT_COUNTS_SQL = """
SELECT review_date,
       CASE WHEN star_rating >= 4 THEN 'positive' WHEN star_rating <= 2 THEN 'negative' ELSE 'neutral' END
         AS sentiment,
       count(*) AS reviews
FROM reviews GROUP BY 1, 2
"""
