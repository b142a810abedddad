import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from revlens.plans import evaluation, ingest, streams
from revlens.streaming import jobs

from .oracle import assert_matches


def _split_table(spark, src_dir, dst_dir, table, parts):
    """Copies a table into ``parts`` staged single-file folders; returns their paths."""
    df = spark.read.parquet(f"{src_dir}/{table}.parquet")
    df = df.withColumn("_part", F.abs(F.xxhash64(*[F.col(c) for c in df.columns])) % parts)
    paths = []
    for i in range(parts):
        staged = f"{dst_dir}/_staging/{table}-{i}"
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(staged)
        paths.append(staged)
    return paths


def _publish(dst_dir, table, staged):
    """Makes one staged file visible to the stream as <table>-<i>.parquet."""
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.link(os.path.join(staged, part), os.path.join(dst_dir, f"{table}-{os.path.basename(staged)}.parquet"))


@pytest.mark.parametrize(
    "table,job,sql",
    [
        ("reviews", streams.stream_daily_sentiment_counts, streams.STREAM_DAILY_SENTIMENT_COUNTS_SQL),
        ("test_predictions", streams.stream_prediction_accuracy, evaluation.AUDIT_ACCURACY_SQL),
        ("review_lines", streams.stream_ingest_review_lines, ingest.INGEST_REVIEWS_RAW_SQL),
    ],
    ids=["daily_counts", "accuracy", "ingest"],
)
def test_restart_after_new_files_gives_batch_result(spark, sf001, scratch_dir, table, job, sql):
    staged = _split_table(spark, sf001, scratch_dir, table, 3)
    _publish(scratch_dir, table, staged[0])
    first = job(spark, scratch_dir).count()
    assert first > 0
    for s in staged[1:]:
        _publish(scratch_dir, table, s)
    result = job(spark, scratch_dir)
    assert_matches(result, sf001, sql)
    again = job(spark, scratch_dir)
    assert again.count() == result.count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_over_whole_table(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_matches(streams.stream_daily_sentiment_counts(spark, tables), tables,
                   streams.STREAM_DAILY_SENTIMENT_COUNTS_SQL)
    assert_matches(streams.stream_prediction_accuracy(spark, tables), tables, evaluation.AUDIT_ACCURACY_SQL)
    assert_matches(streams.stream_ingest_review_lines(spark, tables), tables, ingest.INGEST_REVIEWS_RAW_SQL)


def test_request_scoring_survives_restarts_and_late_retries(spark, sf001, scratch_dir):
    shutil.copyfile(f"{sf001}/reviews.parquet", f"{scratch_dir}/reviews.parquet")
    requests = spark.read.parquet(f"{sf001}/scoring_requests.parquet")
    # Split in arrival (table) order, as files would land: a retry can fall in a later file than its original.
    n = requests.count()
    numbered = requests.coalesce(1).withColumn(
        "_part", F.floor(F.row_number().over(Window.orderBy(F.monotonically_increasing_id())) * 3 / (n + 1))
    )
    staged = []
    for i in range(3):
        path = f"{scratch_dir}/_staging/scoring_requests-{i}"
        numbered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        staged.append(path)
    _publish(scratch_dir, "scoring_requests", staged[0])
    first = streams.stream_score_requests(spark, scratch_dir).count()
    for s in staged[1:]:
        _publish(scratch_dir, "scoring_requests", s)
    result = streams.stream_score_requests(spark, scratch_dir)
    scorable = requests.where(F.col("text").isNotNull() & (F.col("text") != "")).select("request_id").distinct()
    assert 0 < first <= result.count()
    assert result.count() == result.select("request_id").distinct().count() == scorable.count()


def test_late_requests_and_retries_are_scored_once(spark, scratch_dir):
    def publish(name, rows):
        spark.createDataFrame(rows, "request_id long, requested_at string, text string").withColumn(
            "requested_at", F.to_timestamp("requested_at")).coalesce(1).write.parquet(f"{scratch_dir}/in/{name}")

    def run():
        stream = spark.readStream.schema("request_id long, requested_at timestamp, text string").parquet(f"{scratch_dir}/in/*")
        jobs.score_request_stream(stream, lambda x: x.select("request_id", "requested_at"), f"{scratch_dir}/out", f"{scratch_dir}/progress")
        return sorted(x.request_id for x in spark.read.parquet(f"{scratch_dir}/out").collect())

    # Made-up requests: the second file holds one that is weeks late and two retries.
    publish("a", [(1, "2026-03-20 10:00:00", "good"), (1, "2026-03-20 10:00:00", "good"), (2, "2026-03-21 10:00:00", "bad")])
    assert run() == [1, 2]
    publish("b", [(3, "2026-02-01 10:00:00", "fine"), (1, "2026-03-20 10:00:00", "good"), (3, "2026-02-01 10:00:00", "fine")])
    assert run() == [1, 2, 3]


def test_stream_reads_a_table_folder_of_part_files(spark, sf001, scratch_dir):
    spark.read.parquet(f"{sf001}/reviews.parquet").repartition(3).write.parquet(f"{scratch_dir}/reviews.parquet")
    result = streams.stream_daily_sentiment_counts(spark, scratch_dir)
    assert_matches(result, sf001, streams.STREAM_DAILY_SENTIMENT_COUNTS_SQL)
