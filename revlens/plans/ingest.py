"""Ingest jobs: raw review lines into typed reviews, with a quarantine of rejected lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.plans.record_quality import latest_crawl
from revlens.schema import REVIEW_COLUMNS, REVIEW_SCHEMA
from revlens.sources import review_files
from revlens.sources.published import publish
from revlens.sources.tables import read_table
from revlens.workspace import job_dir


def ingest_lines(lines: DataFrame, path: str, replace: bool = False, require_id: bool = False) -> None:
    """Writes kept records and rejected lines of a line table in one scan.

    Both go to one table, in folders of their own: ``kept=true`` and ``kept=false``.
    An existing table is an error unless ``replace`` is set. With ``require_id``, records without a review id are rejected.
    """
    mode = "overwrite" if replace else "errorifexists"
    review_files.sorted_review_lines(lines, require_id).write.mode(mode).partitionBy("kept").parquet(path)


def ingest_reviews_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reviews from raw lines, one record per line, bad lines skipped."""
    return review_files.parse_review_lines(read_table(spark, tables_dir, "review_lines"))


def ingest_reviews_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reviews from raw lines read as quoted text: quoted fields may span lines."""
    return review_files.parse_quoted_review_lines(read_table(spark, tables_dir, "review_lines"))


def ingest_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the line ingest into a review table and a quarantine table; returns the quarantine."""
    out = job_dir(spark, tables_dir, "ingest", "lines")
    ingest_lines(read_table(spark, tables_dir, "review_lines"), out, replace=True)
    return review_files.quarantine(spark, out)


def merge_reviews(reviews: DataFrame, lines: DataFrame, folder: str) -> None:
    """Merges the records of new review lines into a review table, in a new folder.

    Writes ``lines``, as ``ingest_lines`` does, and ``reviews``, one whole row per review id: the one with the most votes.
    Records without an id are quarantined too. Merging the same lines again, or part by part, gives the same ids and votes.
    """
    ingest_lines(lines, f"{folder}/lines", require_id=True)
    new = review_files.kept_reviews(reviews.sparkSession, f"{folder}/lines").select(REVIEW_COLUMNS)
    latest_crawl(reviews.where("review_id is not null").select(REVIEW_COLUMNS).unionByName(new)).write.parquet(f"{folder}/reviews")


def merge_review_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The review table with the raw review files merged in, published for later jobs once it is complete."""
    base = job_dir(spark, tables_dir, "merged_reviews")
    folder = f"{base}/{uuid.uuid4().hex}"
    merge_reviews(read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "review_lines"), folder)
    publish(spark, f"{base}/published", folder)
    return spark.read.schema(REVIEW_SCHEMA).parquet(f"{folder}/reviews")


def ingest_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file: lines, kept records, headers, blank lines and rejected lines by reason."""
    kinds = review_files.classify_lines(read_table(spark, tables_dir, "review_lines"))
    reason = F.col("reason")
    counts = kinds.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "record").alias("kept"),
        F.count_if(F.col("kind") == "header").alias("headers"),
        F.count_if(F.col("kind") == "blank").alias("blank"),
        F.count_if(reason == review_files.REASON_FIELD_COUNT).alias("field_count"),
        F.count_if(reason == review_files.REASON_BAD_INTEGER).alias("bad_integer"),
        F.count_if(reason == review_files.REASON_BAD_DATE).alias("bad_date"),
    )
    rejected = F.col("field_count") + F.col("bad_integer") + F.col("bad_date")
    return counts.withColumn("rejected_share", F.round(rejected / F.col("lines"), 4))


# Expected-result SQL (DuckDB dialect) for the jobs above.

_HEADER = "marketplace\tcustomer_id\treview_id\tproduct_id\tproduct_parent\tproduct_title\tproduct_category\t" \
          "star_rating\thelpful_votes\ttotal_votes\tvine\tverified_purchase\treview_headline\treview_body\treview_date"

_CLASSIFIED = f"""
c AS (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM review_lines),
s AS (SELECT *, string_split(text, chr(9)) AS f FROM c),
v AS (
  SELECT *,
    CASE WHEN text = '' THEN 'blank' WHEN text = '{_HEADER.replace(chr(9), "' || chr(9) || '")}' THEN 'header'
         WHEN len(f) <> 15 THEN 'field_count'
         WHEN (nullif(f[8], '') IS NOT NULL AND NOT (regexp_full_match(f[8], '-?[0-9]+') AND TRY_CAST(f[8] AS INTEGER) IS NOT NULL))
           OR (nullif(f[9], '') IS NOT NULL AND NOT (regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL))
           OR (nullif(f[10], '') IS NOT NULL AND NOT (regexp_full_match(f[10], '-?[0-9]+') AND TRY_CAST(f[10] AS INTEGER) IS NOT NULL))
           THEN 'bad_integer'
         WHEN nullif(f[15], '') IS NOT NULL AND NOT (regexp_full_match(f[15], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              AND try_strptime(f[15], '%Y-%m-%d') IS NOT NULL) THEN 'bad_date'
         ELSE 'record' END AS kind
  FROM s
)
"""

INGEST_REVIEWS_RAW_SQL = f"""
WITH {_CLASSIFIED}
SELECT file_name, line_no, nullif(f[1], '') AS marketplace, nullif(f[2], '') AS customer_id,
       nullif(f[3], '') AS review_id, nullif(f[4], '') AS product_id, nullif(f[5], '') AS product_parent,
       nullif(f[6], '') AS product_title, nullif(f[7], '') AS product_category,
       CAST(nullif(f[8], '') AS INTEGER) AS star_rating, CAST(nullif(f[9], '') AS INTEGER) AS helpful_votes,
       CAST(nullif(f[10], '') AS INTEGER) AS total_votes, nullif(f[11], '') AS vine,
       nullif(f[12], '') AS verified_purchase, nullif(f[13], '') AS review_headline,
       nullif(f[14], '') AS review_body, CAST(nullif(f[15], '') AS DATE) AS review_date
FROM v WHERE kind = 'record'
"""

INGEST_REJECTED_LINES_SQL = f"""
WITH {_CLASSIFIED}
SELECT file_name, line_no, text AS line, kind AS reason FROM v
WHERE kind IN ('field_count', 'bad_integer', 'bad_date')
"""

INGEST_FILE_SUMMARY_SQL = f"""
WITH {_CLASSIFIED},
per_file AS (
  SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'record') AS kept,
         count(*) FILTER (WHERE kind = 'header') AS headers, count(*) FILTER (WHERE kind = 'blank') AS blank,
         count(*) FILTER (WHERE kind = 'field_count') AS field_count,
         count(*) FILTER (WHERE kind = 'bad_integer') AS bad_integer,
         count(*) FILTER (WHERE kind = 'bad_date') AS bad_date
  FROM v GROUP BY 1
)
SELECT *, round(((field_count + bad_integer + bad_date) / lines)::DECIMAL(38, 12), 4)::DOUBLE AS rejected_share
FROM per_file
"""
