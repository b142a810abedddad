import pytest
from pyspark.sql import functions as F

from revlens.operators import reports
from revlens.plans import evaluation, runs

from .oracle import assert_matches

CASES = [
    (runs.run_manifest_models, runs.RUN_MANIFEST_MODELS_SQL),
    (runs.model_comparison, runs.MODEL_COMPARISON_SQL),
    (runs.best_binary_model, runs.BEST_BINARY_MODEL_SQL),
    (runs.run_summary, runs.RUN_SUMMARY_SQL),
    (runs.binary_leaderboard, runs.BINARY_LEADERBOARD_SQL),
    (runs.model_metrics, runs.MODEL_METRICS_SQL),
    (runs.current_run_per_path, runs.CURRENT_RUN_PER_PATH_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL),
    (evaluation.regression_metrics, evaluation.REGRESSION_METRICS_SQL),
    (evaluation.confusion_counts, evaluation.CONFUSION_COUNTS_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.confusion_matrix_percent, evaluation.CONFUSION_MATRIX_PERCENT_SQL),
    (evaluation.decoded_predictions, evaluation.DECODED_PREDICTIONS_SQL),
    (evaluation.confusion_by_class_name, evaluation.CONFUSION_BY_CLASS_NAME_SQL),
    (evaluation.prediction_audit, evaluation.PREDICTION_AUDIT_SQL),
    (evaluation.audit_accuracy, evaluation.AUDIT_ACCURACY_SQL),
    (evaluation.browse_wrong_predictions, evaluation.BROWSE_WRONG_PREDICTIONS_SQL),
    (evaluation.prediction_sample, evaluation.PREDICTION_SAMPLE_SQL),
    (evaluation.metric_consistency, evaluation.METRIC_CONSISTENCY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_run_metrics_match_expected_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    job = evaluation.run_metrics_from_predictions
    assert_matches(job(spark, tables), tables, evaluation.RUN_METRICS_FROM_PREDICTIONS_SQL)


def test_binned_auc_is_close_to_exact(spark, sf001):
    exact = {(r.run_id, r.model): r for r in evaluation.roc_auc(spark, sf001).collect()}
    binned = evaluation.roc_auc_binned(spark, sf001).collect()
    assert len(binned) == len(exact)
    for r in binned:
        e = exact[(r.run_id, r.model)]
        assert (r.positives, r.negatives) == (e.positives, e.negatives)
        if e.auc is None:
            assert r.auc is None
        else:
            assert abs(r.auc - e.auc) <= 0.005


def test_binned_auc_groups_many_distinct_scores(spark):
    # Made-up scores: 5,000 distinct values, so thresholds are grouped five at a time.
    rows = [("g", float(i % 3 == 0), i / 5000.0 + (0.3 if i % 3 == 0 else 0.0)) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, label double, score double")
    from revlens.operators import metrics

    exact = metrics.roc_auc(df, ["g"]).collect()[0].auc
    binned = metrics.roc_auc_binned(df, ["g"], num_bins=1000).collect()[0].auc
    assert abs(exact - binned) <= 0.005
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import array_to_vector

    raw = df.select("label", array_to_vector(F.array(1 - F.col("score"), F.col("score"))).alias("rawPrediction"))
    mllib = BinaryClassificationEvaluator(numBins=1000).evaluate(raw)
    assert abs(mllib - binned) <= 0.001


def test_golden_binary_metrics(spark):
    from revlens.operators import metrics

    rows = [(1.0, 0.9), (1.0, 0.8), (1.0, 0.7), (1.0, 0.6), (0.0, 0.6), (1.0, 0.4), (0.0, 0.3), (0.0, 0.2)]
    df = spark.createDataFrame([("g", l, s, float(s > 0.5)) for l, s in rows], "g string, label double, score double, prediction double")
    assert abs(metrics.roc_auc(df, ["g"]).collect()[0].auc - 0.9) < 1e-12
    m = metrics.classification_metrics(df, ["g"]).collect()[0]
    for v in (m.accuracy, m.precision, m.recall, m.f1):
        assert abs(v - 0.75) < 1e-9


def test_golden_multiclass_metrics(spark):
    from revlens.operators import metrics

    rows = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (2.0, 0.0)]
    df = spark.createDataFrame([("g", l, p) for l, p in rows], "g string, label double, prediction double")
    m = metrics.classification_metrics(df, ["g"]).collect()[0]
    assert abs(m.accuracy - 0.5) < 1e-9
    assert abs(m.precision - 0.416667) < 1e-6
    assert abs(m.recall - 0.5) < 1e-9
    assert abs(m.f1 - 0.452381) < 1e-6


def test_golden_regression_metrics(spark):
    from revlens.operators import metrics

    rows = [(5.0, 4.5), (1.0, 2.0), (3.0, 3.0), (4.0, 5.5)]
    df = spark.createDataFrame([("g", l, p) for l, p in rows], "g string, label double, prediction double")
    for weight in (None, "w"):
        m = metrics.regression_metrics(df.withColumn("w", F.lit(1)), ["g"], weight=weight).collect()[0]
        assert abs(m.rmse - 0.935414) < 1e-6 and abs(m.mae - 0.75) < 1e-12 and abs(m.r2 - 0.6) < 1e-12


def test_metrics_equal_mllib_evaluators(spark, sf001):
    from pyspark.ml.evaluation import (
        BinaryClassificationEvaluator,
        MulticlassClassificationEvaluator,
        RegressionEvaluator,
    )
    from pyspark.ml.functions import array_to_vector

    from revlens.operators import metrics

    preds = spark.read.parquet(f"{sf001}/test_predictions.parquet")
    one = preds.select("run_id", "model").distinct().orderBy("run_id", "model").first()
    lr = preds.where((F.col("run_id") == one.run_id) & (F.col("model") == "logistic_regression"))
    lr = lr.where(F.col("label").isNotNull() & F.col("prediction").isNotNull() & F.col("probability").isNotNull())
    ours = metrics.classification_metrics(lr, []).first()
    for name, value in [("accuracy", ours.accuracy), ("weightedPrecision", ours.precision),
                        ("weightedRecall", ours.recall), ("weightedFMeasure", ours.f1)]:
        theirs = MulticlassClassificationEvaluator(metricName=name).evaluate(lr)
        assert abs(theirs - value) < 1e-9, name
    scored = lr.withColumn("score", F.get("probability", 1))
    exact = metrics.roc_auc(scored, []).first().auc
    raw = lr.select("label", array_to_vector("probability").alias("rawPrediction"))
    mllib = BinaryClassificationEvaluator(numBins=0).evaluate(raw)
    assert abs(exact - mllib) < 1e-9
    reg = preds.where((F.col("model") == "rating_prediction") & F.col("label").isNotNull()
                      & F.col("prediction").isNotNull() & (F.col("run_id") == one.run_id))
    ours = metrics.regression_metrics(reg, []).first()
    for name, value in [("rmse", ours.rmse), ("mae", ours.mae), ("r2", ours.r2)]:
        assert abs(RegressionEvaluator(metricName=name).evaluate(reg) - value) < 1e-9, name


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matrix_cells_sum_to_row_counts(spark, request, which):
    tables = request.getfixturevalue(which)
    matrix = evaluation.confusion_matrix(spark, tables)
    cells = F.col("predicted_0") + F.col("predicted_1") + F.coalesce(F.col("predicted_2"), F.lit(0))
    sums = {(r.run_id, r.model): r.n for r in matrix.groupBy("run_id", "model").agg(F.sum(cells).alias("n")).collect()}
    counts = evaluation.confusion_counts(spark, tables).where(
        F.col("label").isin(0.0, 1.0, 2.0) & F.col("prediction").isin(0.0, 1.0, 2.0)
    )
    expected = {(r.run_id, r.model): r.n for r in counts.groupBy("run_id", "model").agg(F.sum("count").alias("n")).collect()}
    assert sums == expected
    percent = evaluation.confusion_matrix_percent(spark, tables)
    row = F.col("predicted_0") + F.col("predicted_1") + F.coalesce(F.col("predicted_2"), F.lit(0.0))
    assert percent.where((F.abs(row - 100) > 1e-9) & (row != 0)).count() == 0


def test_missing_metrics_give_null_strings(spark):
    fields = "accuracy double, f1 double, auc double, rmse double, mae double, r2 double, precision double, recall double"
    rows = [("r", "local", "logistic_regression", 0.9, None, None, None, None, None, None, None, 1.0)]
    models = spark.createDataFrame(rows, f"run_id string, mode string, model string, {fields}, train_time_sec double")
    found = reports.model_comparison(models).first()
    assert found.Primary_Metric is None and found.Secondary_Metric is None
