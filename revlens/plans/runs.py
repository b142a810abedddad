"""Report jobs over training-run manifests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import reports
from revlens.sources.sinks import write_report
from revlens.sources.tables import read_table
from revlens.workspace import job_dir


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "training_runs")


def run_manifest_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run and trained model, as the reports read them."""
    return reports.run_models(_runs(spark, tables_dir))


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One formatted comparison line per run and model; also written as a headed CSV per run."""
    table = reports.model_comparison(reports.run_models(_runs(spark, tables_dir)))
    write_report(table, job_dir(spark, tables_dir, "reports", "model_comparison"), partition_by=["run_id"], replace=True)
    return table


def best_binary_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's best binary model by recorded AUC, a tie going to the forest."""
    return reports.best_binary_model(_runs(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of each training run."""
    return reports.run_summary(_runs(spark, tables_dir))


def binary_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models with an AUC per run, display names, rounded metrics."""
    return reports.binary_leaderboard(reports.run_models(_runs(spark, tables_dir)))


def model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics the report shows for each run's logistic, naive Bayes and rating models."""
    return reports.model_metrics(reports.run_models(_runs(spark, tables_dir)))


def current_run_per_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run whose artifacts are current in each model folder."""
    return reports.current_run_per_path(_runs(spark, tables_dir))


# Expected-result SQL (DuckDB dialect) for the jobs above.

_MODELS = """
  SELECT run_id, training_date, coalesce(mode, 'unknown') AS mode, unnest(models) AS m FROM training_runs
"""

RUN_MANIFEST_MODELS_SQL = f"""
SELECT run_id, training_date, mode, m.name AS model, m.type, m.auc, m.accuracy, m.f1, m.precision, m.recall,
       m.rmse, m.mae, m.r2, m.train_time_sec, m.path, m.labels
FROM ({_MODELS})
"""


def _r(x: str, d: int) -> str:
    return f"round(({x})::DECIMAL(38, 12), {d})::DOUBLE"


def _f4(x: str) -> str:
    return f"printf('%.4f', {_r(x, 4)})"


MODEL_COMPARISON_SQL = f"""
WITH m AS (SELECT run_id, m.* FROM ({_MODELS}))
SELECT run_id,
  CASE name WHEN 'logistic_regression' THEN 'Logistic Regression (Binary)'
            WHEN 'random_forest' THEN 'Random Forest (Binary)'
            WHEN 'naive_bayes' THEN 'Naive Bayes (Multi-class)'
            WHEN 'rating_prediction' THEN 'Linear Regression (Rating)' END AS Model,
  CASE name WHEN 'logistic_regression' THEN 'Binary Sentiment' WHEN 'random_forest' THEN 'Binary Sentiment'
            WHEN 'naive_bayes' THEN 'Multi-class Sentiment' WHEN 'rating_prediction' THEN 'Rating Prediction' END
    AS Task,
  CASE WHEN name IN ('logistic_regression', 'random_forest') THEN 'AUC: ' || {_f4('auc')}
       WHEN name = 'naive_bayes' THEN 'Accuracy: ' || {_f4('accuracy')}
       WHEN name = 'rating_prediction' THEN 'RMSE: ' || {_f4('rmse')} END AS Primary_Metric,
  CASE WHEN name IN ('logistic_regression', 'random_forest') THEN 'Acc: ' || {_f4('accuracy')} || ' / F1: ' || {_f4('f1')}
       WHEN name = 'naive_bayes' THEN 'F1: ' || {_f4('f1')}
       WHEN name = 'rating_prediction' THEN 'R2: ' || {_f4('r2')} END AS Secondary_Metric,
  {_r('train_time_sec', 2)} AS Train_Time_Sec
FROM m
"""

BEST_BINARY_MODEL_SQL = """
WITH c AS (
  SELECT run_id, list_filter(coalesce(models, []), lambda m: m.name IN ('logistic_regression', 'random_forest')
                                                      AND m.auc IS NOT NULL) AS c
  FROM training_runs
), b AS (
  SELECT run_id, list_sort(list_transform(c, lambda m: {'auc': m.auc, 'forest': m.name = 'random_forest', 'name': m.name}),
                           'DESC')[1] AS best
  FROM c
)
SELECT run_id, best.name AS best_model, best.auc AS best_auc FROM b
"""

RUN_SUMMARY_SQL = """
SELECT run_id, CAST(len(coalesce(models, [])) AS INTEGER) AS models_trained,
       CAST(substr(training_date, 1, 10) AS DATE) AS training_day, total_samples, raw_samples,
       sample_fraction * 100 AS sample_percent, coalesce(mode, 'unknown') AS mode, master_url,
       list_max(list_filter(list_transform(coalesce(models, []), lambda m: m.auc), lambda a: a IS NOT NULL)) AS best_auc
FROM training_runs
"""

BINARY_LEADERBOARD_SQL = f"""
WITH m AS (SELECT run_id, m.* FROM ({_MODELS}))
SELECT run_id,
       array_to_string(list_transform(string_split(name, '_'), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS model,
       {_r('auc', 4)} AS auc, {_r('accuracy', 4)} AS accuracy, {_r('f1', 4)} AS f1
FROM m WHERE auc IS NOT NULL
"""

MODEL_METRICS_SQL = f"""
WITH m AS (SELECT run_id, m.* FROM ({_MODELS})),
l AS (
  SELECT run_id, name AS model, 'auc' AS metric, auc AS value FROM m WHERE name = 'logistic_regression'
  UNION ALL SELECT run_id, name, 'accuracy', accuracy FROM m WHERE name = 'logistic_regression'
  UNION ALL SELECT run_id, name, 'accuracy', accuracy FROM m WHERE name = 'naive_bayes'
  UNION ALL SELECT run_id, name, 'f1', f1 FROM m WHERE name = 'naive_bayes'
  UNION ALL SELECT run_id, name, 'precision', precision FROM m WHERE name = 'naive_bayes'
  UNION ALL SELECT run_id, name, 'rmse', rmse FROM m WHERE name = 'rating_prediction'
  UNION ALL SELECT run_id, name, 'mae', mae FROM m WHERE name = 'rating_prediction'
  UNION ALL SELECT run_id, name, 'r2', r2 FROM m WHERE name = 'rating_prediction'
)
SELECT run_id, model, metric, {_r('value', 4)} AS value FROM l WHERE value IS NOT NULL
"""

CURRENT_RUN_PER_PATH_SQL = """
SELECT models_path, arg_max(run_id, (training_date, run_id)) AS run_id, max(training_date) AS training_date,
       count(*) AS runs
FROM training_runs GROUP BY 1
"""
