"""Jobs that judge and clean the review records: late arrivals, text quality and one row per review."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.schema import REVIEW_COLUMNS
from revlens.sources.tables import read_table
from revlens.workspace import job_dir

# A tag, possibly over several lines, or a named or numeric character reference.
HTML_PATTERN = r"(?i)</?[a-z][^<>]*>|&(?:[a-z][a-z0-9]*|#[0-9]+|#x[0-9a-f]+);"
# The length at which the length histogram ends.
LONG_BODY = 2000


def late_review_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review month, the share of deliveries that came more than a calendar month after the review."""
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))
    late = arrived > F.add_months("review_date", 1)
    months = read_table(spark, tables_dir, "review_arrivals").where("review_date is not null").groupBy(
        F.trunc("review_date", "month").alias("review_month"))
    counts = months.agg(F.count(F.lit(1)).alias("reviews"), F.count_if(late).alias("late_reviews"))
    return counts.withColumn("late_share", F.col("late_reviews") / F.col("reviews"))


def latest_crawl(reviews: DataFrame) -> DataFrame:
    """One whole row per review id: the one with the most votes, then the most helpful votes."""
    row = F.max_by(F.struct(*REVIEW_COLUMNS), F.struct("total_votes", "helpful_votes"))
    return reviews.groupBy("review_id").agg(row.alias("row")).select("row.*")


def current_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean review table, written to a new folder for later jobs and read back from there.

    Folders are named by time, so the last one with a ``_SUCCESS`` file is the current table.
    """
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = job_dir(spark, tables_dir, "current_reviews", f"{stamp}-{uuid.uuid4().hex[:8]}")
    latest_crawl(read_table(spark, tables_dir, "reviews")).write.parquet(path)
    return spark.read.parquet(path)


def review_text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of missing, empty, blank, NA, HTML and very long bodies per product category."""
    body = F.col("review_body")

    def share(found: Column) -> Column:
        return F.count_if(found) / F.count(F.lit(1))

    return read_table(spark, tables_dir, "reviews").groupBy("product_category").agg(
        F.count(F.lit(1)).alias("reviews"),
        share(body.isNull()).alias("missing_share"),
        share(body == "").alias("empty_share"),
        share(body.rlike(r"(?U)\A\s+\z")).alias("blank_share"),
        share(body == "NA").alias("na_share"),
        share(body.rlike(HTML_PATTERN)).alias("html_share"),
        share(F.length(body) >= LONG_BODY).alias("long_share"),
    )


# Expected-result SQL (DuckDB dialect) for the jobs above.

LATE_REVIEW_SHARE_SQL = """
SELECT date_trunc('month', review_date)::DATE AS review_month, count(*) AS reviews,
       count(*) FILTER (arrived_at::DATE > (review_date + INTERVAL 1 MONTH)::DATE) AS late_reviews,
       count(*) FILTER (arrived_at::DATE > (review_date + INTERVAL 1 MONTH)::DATE) / count(*) AS late_share
FROM review_arrivals WHERE review_date IS NOT NULL GROUP BY 1
"""

REVIEW_TEXT_QUALITY_SQL = r"""
SELECT product_category, count(*) AS reviews,
       count(*) FILTER (review_body IS NULL) / count(*) AS missing_share,
       count(*) FILTER (review_body = '') / count(*) AS empty_share,
       count(*) FILTER (regexp_full_match(review_body, '[\x09-\x0D\x{85}\p{Z}]+')) / count(*) AS blank_share,
       count(*) FILTER (review_body = 'NA') / count(*) AS na_share,
       count(*) FILTER (regexp_matches(review_body, '</?[A-Za-z][^<>]*>')
                        OR regexp_matches(review_body, '&([A-Za-z][A-Za-z0-9]*|#[0-9]+|#[xX][0-9A-Fa-f]+);')) / count(*) AS html_share,
       count(*) FILTER (length(review_body) >= 2000) / count(*) AS long_share
FROM reviews GROUP BY 1
"""
