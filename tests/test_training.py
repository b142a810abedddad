"""Model jobs: held-out quality on the planted signal, persistence, and scoring invariants."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from revlens.operators import metrics, prepare, reports, sampling
from revlens.plans import evaluation, profiling, streams, text_features, training
from revlens.sources.runs import read_run


def _auc(df, score="prob_positive", label="label"):
    return metrics.roc_auc(df.withColumn("score", F.col(score)), [], label=label).collect()[0].auc


def _majority_share(df, label="label"):
    counts = [r["count"] for r in df.groupBy(label).count().collect()]
    return max(counts) / sum(counts)


def _recall(df, cls):
    r = df.where(F.col("label") == cls).agg(F.avg((F.col("prediction") == cls).cast("double"))).first()[0]
    return r


@pytest.fixture(scope="module")
def logistic(spark, sf001):
    return training.train_logistic_sentiment(spark, sf001).cache()


def test_logistic_beats_the_majority_class(logistic):
    assert logistic.count() >= 1000
    assert _auc(logistic) >= 0.85
    acc = logistic.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > _majority_share(logistic)
    assert logistic.where((F.col("prob_positive") > 0.5) != (F.col("prediction") == 1.0)).count() == 0


def test_balanced_logistic_does_not_lower_negative_recall(spark, sf001, logistic):
    balanced = training.train_logistic_balanced(spark, sf001)
    assert _auc(balanced) >= 0.85
    assert _recall(balanced, 0.0) >= _recall(logistic, 0.0)


def test_naive_bayes_beats_the_majority_class(spark, sf001):
    nb = training.train_naive_bayes_sentiment(spark, sf001).cache()
    assert nb.count() >= 1000
    acc = nb.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > _majority_share(nb)
    names = {r.sentiment: r.label for r in nb.select("sentiment", "label").distinct().collect()}
    decoded = {r.prediction: r.predicted_sentiment for r in nb.select("prediction", "predicted_sentiment").distinct().collect()}
    for idx, name in decoded.items():
        assert names[name] == idx


def test_rating_regressor_explains_variance(spark, sf001):
    pred = training.train_rating_regressor(spark, sf001)
    m = metrics.regression_metrics(pred, []).collect()[0]
    assert m.rows >= 1000 and m.r2 > 0


def test_score_reviews_separates_sentiments(spark, sf001):
    scored = training.score_reviews(spark, sf001)
    trainable = prepare.trainable_rows(spark.read.parquet(f"{sf001}/reviews.parquet")).count()
    assert scored.count() == trainable
    binary = scored.where(F.col("sentiment") != "neutral").withColumn(
        "label", (F.col("sentiment") == "positive").cast("double")
    )
    assert _auc(binary) >= 0.85


@pytest.fixture(scope="module")
def run_metrics(spark, sf001):
    return training.train_sentiment_models(spark, sf001).collect()


def test_training_run_metrics_and_artifacts(spark, sf001, run_metrics):
    by_model = {r.model: r for r in run_metrics}
    assert set(by_model) == {"logistic_regression", "random_forest", "naive_bayes", "rating_prediction"}
    for name in ("logistic_regression", "random_forest", "naive_bayes"):
        assert abs(by_model[name].recall - by_model[name].accuracy) < 1e-12
    out = training.run_dirs(spark, sf001)[1]
    run = read_run(spark, out)
    assert set(run) == {"manifest", "model_comparison", "confusion_matrix", "confusion_matrix_rf",
                        "confusion_matrix_nb", "rf_feature_importance", "lr_predictions_sample"}
    manifest = run["manifest"]
    summary = reports.run_summary(manifest).collect()[0]
    assert summary.models_trained == 4 and summary.best_auc is not None
    assert summary.raw_samples == spark.read.parquet(f"{sf001}/reviews.parquet").count()
    sample = run["lr_predictions_sample"]
    assert 0 < sample.count() <= 1000
    assert sample.where("label is null or prediction is null or probability not like '[%]'").count() == 0
    assert run["model_comparison"].count() == 4
    for name in ("confusion_matrix", "confusion_matrix_rf", "confusion_matrix_nb"):
        counts = run[name]
        assert counts.where("count is null").count() == 0
        assert counts.agg(F.sum("count")).first()[0] == by_model[
            {"confusion_matrix": "logistic_regression", "confusion_matrix_rf": "random_forest",
             "confusion_matrix_nb": "naive_bayes"}[name]].test_rows
    nb_entry = [m for m in manifest.first().models if m.name == "naive_bayes"][0]
    assert sorted(nb_entry.labels) == ["negative", "neutral", "positive"]


def test_request_scoring_batch_and_stream(spark, sf001, run_metrics):
    batch = training.score_review_requests(spark, sf001).cache()
    requests = spark.read.parquet(f"{sf001}/scoring_requests.parquet")
    scorable = requests.where(F.col("text").isNotNull() & (F.col("text") != ""))
    assert batch.count() == scorable.count()
    assert batch.where(F.abs(F.col("prob_negative") + F.col("prob_positive") - 1) > 1e-9).count() == 0
    assert batch.where(F.col("confidence") < 0.5).count() == 0
    stream = streams.stream_score_requests(spark, sf001)
    assert stream.count() == stream.select("request_id").distinct().count() == scorable.select("request_id").distinct().count()
    key = ["request_id", "sentiment", "review_length", "word_count"]
    assert stream.select(*key).exceptAll(batch.select(*key).distinct()).count() == 0


def test_score_drift_counts_each_request_once(spark, sf001, run_metrics):
    drift = training.score_drift_by_day(spark, sf001).collect()
    requests = spark.read.parquet(f"{sf001}/scoring_requests.parquet")
    scorable = requests.where(F.col("text").isNotNull() & (F.col("text") != "")).select("request_id").distinct()
    assert sum(r.requests for r in drift) == scorable.count()
    assert all(0.0 <= r.positive_share <= 1.0 and 0.0 <= r.mean_prob_positive <= 1.0 for r in drift)
    days = requests.select(F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int"))).distinct()
    assert {r.day for r in drift} <= {r[0] for r in days.collect()}


def test_split_is_stable_disjoint_and_independent_of_sample(spark, sf001):
    df = prepare.trainable_rows(spark.read.parquet(f"{sf001}/reviews.parquet"))
    train, test = sampling.split_train_test(df)
    train2, test2 = sampling.split_train_test(df.repartition(7))
    assert train.count() + test.count() == df.count()
    assert train.join(test, "review_id", "left_semi").count() == 0
    assert train.exceptAll(train2).count() == 0 and train2.exceptAll(train).count() == 0
    sample = sampling.sample_reviews(df)
    assert sample.join(test, "review_id", "left_semi").count() > 0
    n = df.count()
    assert abs(sample.count() - 0.3 * n) <= 0.01 * n + 4 * n ** 0.5


def test_plans_have_no_python_udf(spark, sf001):
    for job in (profiling.sentiment_length_and_votes, text_features.tfidf_weights, evaluation.roc_auc,
                training.score_reviews):
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            job(spark, sf001).explain("formatted")
        plan = buf.getvalue()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
