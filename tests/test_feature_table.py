"""The written feature table, and runs that are published when they are complete."""

import math
import threading

import pytest
from pyspark.sql import functions as F

from revlens.operators import metrics, prepare
from revlens.plans import feature_table, model_studies, training
from revlens.sources.published import publish, published


def test_features_count_only_training_rows_of_the_task(spark, scratch_dir):
    # Reviews made up for this test.
    rows = [(f"r{i}", "good parcel" if i % 3 else "bad parcel", 5 if i % 3 else i % 2 + 2, 1, 2, "Y") for i in range(60)]
    reviews = spark.createDataFrame(
        rows, "review_id string, review_body string, star_rating int, helpful_votes int, total_votes int, verified_purchase string")
    table = feature_table.write_features(prepare.with_numeric_features(prepare.with_sentiment(reviews)), scratch_dir)
    found = table.entries().collect()
    assert len([x for x in found if x.task == "all"]) == 60 and len([x for x in found if x.task == "binary"]) == sum(x[2] != 3 for x in rows)
    bodies = {x[0]: x[1] for x in rows}
    for task in ("all", "binary"):
        own = [x for x in found if x.task == task]
        train = [bodies[x.review_id] for x in own if x.side == "train"]
        for x in own:
            word = bodies[x.review_id].split()[0]
            weight = math.log((len(train) + 1) / (sum(word in t for t in train) + 1))
            # "parcel" is in every document, so its weight is 0 and it leaves no entry.
            assert x.slots[-4:] == [10000, 10001, 10002, 10003] and x["values"][-4:] == [len(bodies[x.review_id]), 2.0, 0.5, 1.0]
            assert len(x.slots) == 5 and abs(x["values"][0] - weight) < 1e-12


def test_text_gets_the_features_that_are_stored(spark, sf001):
    table = feature_table.ensure_features(spark, sf001)
    reviews = prepare.with_numeric_features(spark.read.parquet(f"{sf001}/reviews.parquet").where("star_rating = 5").limit(50))
    for task in ("all", "binary"):
        fresh = table.featurizer(task).transform(reviews.where("review_body != ''")).select("review_id", F.col("features").cast("string"))
        stored = table.rows(task).select("review_id", F.col("features").cast("string"))
        assert fresh.count() > 0 and fresh.join(stored, ["review_id", "features"], "left_anti").count() == 0


def test_the_last_of_several_publications_counts(spark, scratch_dir):
    log = f"{scratch_dir}/log"
    assert published(spark, log) is None
    publish(spark, log, "a")
    together = [threading.Thread(target=publish, args=(spark, log, x)) for x in "bcd"]
    for x in together:
        x.start()
    for x in together:
        x.join()
    assert published(spark, log) in set("bcd")
    publish(spark, log, "a")
    assert published(spark, log) == "a"


def test_the_better_model_is_published(spark, sf001):
    found = {x.model: x for x in model_studies.publish_better_model(spark, sf001).collect()}
    better = "candidate" if found["candidate"].auc > found["current"].auc else "current"
    assert [x for x in found if found[x].published] == [better] and min(x.auc for x in found.values()) >= 0.85
    assert found["current"].train_rows < found["candidate"].train_rows and found["current"].test_rows == found["candidate"].test_rows
    folder = training.model_path(spark, sf001, "serving")
    assert published(spark, f"{folder}/published") == f"{folder}/{better}"


def test_roc_area_with_scores_packed_in_one_place(spark):
    rows = [(k % 2, int(i % 3 != 0), 1 - (i * 7919 % 5000) * 1e-9) for i in range(5000) for k in range(2)] + [(0, 1, 0.1)]
    scored = spark.createDataFrame(rows, "run int, label int, score double")
    sizes = metrics._bucketed(metrics._score_points(scored, ["run"], "label", "score"), ["run"], metrics.ROC_RUNS).groupBy("run", "bucket").count()
    assert sizes.count() > 1500 and sizes.agg(F.max("count")).first()[0] < 50
    for row in metrics.roc_auc(scored, ["run"]).collect():
        own = sorted((s, y) for run, y, s in rows if run == row.run)
        negatives = wins = 0
        for _, y in own:
            wins, negatives = (wins + negatives, negatives) if y else (wins, negatives + 1)
        assert abs(row.auc - wins / (row.positives * row.negatives)) < 1e-12
