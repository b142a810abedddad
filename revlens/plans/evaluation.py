"""Evaluation jobs over logged test predictions (and run manifests for class names)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import display_class
from revlens.operators import metrics, reports
from revlens.schema import BINARY_MODELS, CLASSIFIERS, NAIVE_BAYES, RATING
from revlens.sources.sinks import write_report
from revlens.sources.tables import read_table
from revlens.workspace import job_dir

KEYS = ["run_id", "model"]


def _preds(spark: SparkSession, tables_dir: str, models: tuple[str, ...] | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "test_predictions")
    if models is not None:
        df = df.where(F.col("model").isin(*models))
    return df


def _score() -> Column:
    return F.get(F.col("probability"), 1)


def class_count(model: Column) -> Column:
    """Classes of each classifier: three for naive Bayes, two for the binary models."""
    return F.when(model == F.lit(NAIVE_BAYES), F.lit(3)).otherwise(F.lit(2))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC area of each run's binary models from their logged scores."""
    df = _preds(spark, tables_dir, BINARY_MODELS).where(F.col("probability").isNotNull())
    return metrics.roc_auc(df.withColumn("score", _score()), KEYS)


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC area through about a thousand thresholds, as MLlib's default evaluator draws it."""
    df = _preds(spark, tables_dir, BINARY_MODELS).where(F.col("probability").isNotNull())
    return metrics.roc_auc_binned(df.withColumn("score", _score()), KEYS, num_bins=1000)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 per run and classifier."""
    return metrics.classification_metrics(_preds(spark, tables_dir, CLASSIFIERS), KEYS)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE, MAE and R2 of each run's rating model."""
    return metrics.regression_metrics(_preds(spark, tables_dir, (RATING,)), ["run_id"])


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per observed (label, prediction) pair of each run and classifier."""
    return metrics.confusion_counts(_preds(spark, tables_dir, CLASSIFIERS), KEYS)


def _matrix(spark: SparkSession, tables_dir: str, percent: bool) -> DataFrame:
    counts = metrics.confusion_counts(_preds(spark, tables_dir, CLASSIFIERS), KEYS)
    groups = counts.select(*KEYS).distinct().withColumn("k", class_count(F.col("model")))
    return metrics.confusion_matrix(counts, groups, KEYS, percent=percent)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Square confusion matrix of each run and classifier, missing cells 0."""
    return _matrix(spark, tables_dir, percent=False)


def confusion_matrix_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix with cells as percentages of their actual-class row."""
    return _matrix(spark, tables_dir, percent=True)


def naive_bayes_labels(runs: DataFrame) -> DataFrame:
    """(run_id, class_names): the stored naive Bayes class order of each run, null when absent."""
    entry = F.get(F.filter(F.coalesce(F.col("models"), F.array()), lambda m: m["name"] == F.lit(NAIVE_BAYES)), 0)
    return runs.select("run_id", entry["labels"].alias("class_names"))


def _decode(value: Column) -> Column:
    nb = F.col("model") == F.lit(NAIVE_BAYES)
    return F.when(nb, display_class(value, F.col("class_names"))).otherwise(display_class(value))


def _with_class_names(spark: SparkSession, tables_dir: str, df: DataFrame) -> DataFrame:
    names = naive_bayes_labels(read_table(spark, tables_dir, "training_runs"))
    return df.join(names, "run_id", "left")


def decoded_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifier predictions with readable actual and predicted class names."""
    df = _with_class_names(spark, tables_dir, _preds(spark, tables_dir, CLASSIFIERS))
    return df.select(
        "run_id", "model", "review_id", _decode(F.col("label")).alias("actual_name"),
        _decode(F.col("prediction")).alias("predicted_name"),
    )


def confusion_by_class_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full K-by-K confusion grid of each run and classifier, labelled by class names."""
    counts = metrics.confusion_counts(_preds(spark, tables_dir, CLASSIFIERS), KEYS)
    groups = counts.select(*KEYS).distinct().withColumn("k", class_count(F.col("model")))
    grid = groups.select(
        *KEYS,
        F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("i"),
        F.sequence(F.lit(0), F.col("k") - 1).alias("js"),
    ).select(*KEYS, "i", F.explode("js").alias("j"))
    grid = grid.select(*KEYS, "i", "j", F.col("i").cast("double").alias("label"),
                       F.col("j").cast("double").alias("prediction"))
    cells = counts.select(*KEYS, "label", "prediction", F.col("count").alias("cell"))
    joined = grid.join(cells, [*KEYS, "label", "prediction"], "left").select(
        *KEYS, "i", "j", F.coalesce(F.col("cell"), F.lit(0)).cast("bigint").alias("count")
    )
    named = _with_class_names(spark, tables_dir, joined)
    return named.select(
        *KEYS,
        _decode(F.col("i").cast("double")).alias("actual_name"),
        _decode(F.col("j").cast("double")).alias("predicted_name"),
        "count",
    )


def run_metrics_from_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every metric of every run and model in one query over one scan of the predictions.

    The predictions are first counted per (run, model, label, prediction,
    score), and that grouped table is checkpointed to the shared folder; AUC,
    class-weighted and regression metrics are all computed from it. Without
    the checkpoint each branch's model filter would be pushed into its own
    scan of the predictions.
    """
    cells = (
        _preds(spark, tables_dir)
        .groupBy(*KEYS, "label", "prediction", _score().alias("score"))
        .agg(F.count(F.lit(1)).alias("w"))
        .checkpoint()
    )
    base = cells.groupBy(*KEYS).agg(
        F.coalesce(
            F.sum(F.when(F.col("label").isNotNull() & F.col("prediction").isNotNull(), F.col("w"))), F.lit(0)
        ).cast("bigint").alias("rows")
    )
    auc = metrics.roc_auc(cells.where(F.col("model").isin(*BINARY_MODELS)), KEYS, weight="w").select(*KEYS, "auc")
    counts = metrics.confusion_counts(cells.where(F.col("model").isin(*CLASSIFIERS)), KEYS, weight="w")
    cls = metrics.class_metrics_from_counts(counts, KEYS).drop("rows")
    reg = metrics.regression_metrics(cells.where(F.col("model") == F.lit(RATING)), KEYS, weight="w").drop("rows")
    out = base.join(auc, KEYS, "left").join(cls, KEYS, "left").join(reg, KEYS, "left")
    return out.select(*KEYS, "rows", "auc", "accuracy", "precision", "recall", "f1", "rmse", "mae", "r2")


def prediction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged binary prediction marked correct or wrong."""
    audit = reports.audit_predictions(_preds(spark, tables_dir, BINARY_MODELS))
    return audit.select("run_id", "model", "review_id", "actual", "predicted", "is_correct")


def audit_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of logged binary predictions matching the actual sentiment."""
    audit = reports.audit_predictions(_preds(spark, tables_dir, BINARY_MODELS))
    return reports.audit_accuracy(audit, KEYS)


def browse_wrong_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten wrong binary predictions of each run and model, with text."""
    audit = reports.audit_predictions(_preds(spark, tables_dir, BINARY_MODELS))
    return reports.browse_predictions(audit, read_table(spark, tables_dir, "reviews"), show="wrong", n=10)


def prediction_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 1,000 logistic predictions per run with text; also written as headed CSV per run."""
    sample = reports.prediction_sample(_preds(spark, tables_dir), read_table(spark, tables_dir, "reviews"), 1000).checkpoint()
    write_report(sample, job_dir(spark, tables_dir, "reports", "lr_predictions_sample"), partition_by=["run_id"], replace=True)
    return sample


def metric_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded test metrics of each run and model next to the same metrics recomputed from its logged rows.

    Logged rows are a sample of each test set, so differences are expected to
    be small, not zero; a large gap flags a run whose manifest and prediction
    log disagree. One row per run, model and metric present in both.
    """
    recomputed = run_metrics_from_predictions(spark, tables_dir)
    recorded = reports.run_models(read_table(spark, tables_dir, "training_runs"))
    names = ["auc", "accuracy", "precision", "recall", "f1", "rmse", "mae", "r2"]

    def long(df: DataFrame, value: str) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias(value)) for n in names])
        return df.select(*KEYS, F.inline(entries)).where(F.col(value).isNotNull())

    joined = long(recorded, "recorded").join(long(recomputed, "recomputed"), [*KEYS, "metric"])
    return joined.withColumn("difference", F.col("recomputed") - F.col("recorded"))


# Expected-result SQL (DuckDB dialect) for the jobs above.

_BIN = "('logistic_regression', 'random_forest')"
_CLS = "('logistic_regression', 'random_forest', 'naive_bayes')"

ROC_AUC_SQL = f"""
WITH s AS (
  SELECT run_id, model, label, probability[2] AS score FROM test_predictions
  WHERE model IN {_BIN} AND label IS NOT NULL AND probability IS NOT NULL AND probability[2] IS NOT NULL
), pts AS (
  SELECT run_id, model, score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS n
  FROM s GROUP BY ALL
), c AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY run_id, model ORDER BY score
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM pts
)
SELECT run_id, model, sum(p)::BIGINT AS positives, sum(n)::BIGINT AS negatives,
       CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (below + n / 2.0)) / (sum(p)::DOUBLE * sum(n)) END AS auc
FROM c GROUP BY 1, 2
"""

_CELLS = f"""
  SELECT run_id, model, label, prediction, count(*) AS c FROM test_predictions
  WHERE model IN {_CLS} AND label IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL
"""

CONFUSION_COUNTS_SQL = f"""
SELECT run_id, model, label, prediction, c AS count FROM ({_CELLS})
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH cells AS ({_CELLS}),
cls AS (
  SELECT run_id, model, label AS cls FROM cells UNION SELECT run_id, model, prediction FROM cells
), pc AS (
  SELECT k.run_id, k.model, k.cls,
         coalesce((SELECT sum(c) FROM cells x WHERE x.run_id = k.run_id AND x.model = k.model AND x.label = k.cls), 0) AS actual,
         coalesce((SELECT sum(c) FROM cells x WHERE x.run_id = k.run_id AND x.model = k.model AND x.prediction = k.cls), 0) AS predicted,
         coalesce((SELECT sum(c) FROM cells x WHERE x.run_id = k.run_id AND x.model = k.model AND x.label = k.cls
                   AND x.prediction = k.cls), 0) AS tp
  FROM cls k
), r AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS p,
            CASE WHEN actual > 0 THEN tp / actual ELSE 0 END AS r
  FROM pc
), f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1 FROM r)
SELECT run_id, model, sum(actual)::BIGINT AS rows, sum(tp) / sum(actual) AS accuracy,
       sum(actual * p) / sum(actual) AS precision, sum(actual * r) / sum(actual) AS recall,
       sum(actual * f1) / sum(actual) AS f1
FROM f GROUP BY 1, 2
"""

REGRESSION_METRICS_SQL = """
SELECT run_id, count(*) AS rows, sqrt(avg((prediction - label) ^ 2)) AS rmse, avg(abs(prediction - label)) AS mae,
       CASE WHEN min(label) <> max(label) THEN 1 - avg((prediction - label) ^ 2) / var_pop(label) END AS r2
FROM test_predictions
WHERE model = 'rating_prediction' AND label IS NOT NULL AND prediction IS NOT NULL
GROUP BY 1
"""

_MATRIX = f"""
WITH cells AS ({_CELLS}),
g AS (SELECT DISTINCT run_id, model, CASE WHEN model = 'naive_bayes' THEN 3 ELSE 2 END AS k FROM cells),
grid AS (SELECT run_id, model, k, unnest(range(k)) AS actual FROM g),
m AS (
  SELECT grid.run_id, grid.model, grid.k, grid.actual,
         (SELECT sum(c) FROM cells x WHERE x.run_id = grid.run_id AND x.model = grid.model AND x.label = grid.actual) AS tot,
         coalesce((SELECT sum(c) FROM cells x WHERE x.run_id = grid.run_id AND x.model = grid.model
                   AND x.label = grid.actual AND x.prediction = 0), 0) AS c0,
         coalesce((SELECT sum(c) FROM cells x WHERE x.run_id = grid.run_id AND x.model = grid.model
                   AND x.label = grid.actual AND x.prediction = 1), 0) AS c1,
         coalesce((SELECT sum(c) FROM cells x WHERE x.run_id = grid.run_id AND x.model = grid.model
                   AND x.label = grid.actual AND x.prediction = 2), 0) AS c2
  FROM grid
)
"""

CONFUSION_MATRIX_SQL = _MATRIX + """
SELECT run_id, model, CAST(actual AS INTEGER) AS actual, c0::BIGINT AS predicted_0, c1::BIGINT AS predicted_1,
       CASE WHEN k > 2 THEN c2::BIGINT END AS predicted_2
FROM m
"""

CONFUSION_MATRIX_PERCENT_SQL = _MATRIX + """
SELECT run_id, model, CAST(actual AS INTEGER) AS actual,
       coalesce(c0 * 100.0 / tot, 0.0) AS predicted_0, coalesce(c1 * 100.0 / tot, 0.0) AS predicted_1,
       CASE WHEN k > 2 THEN coalesce(c2 * 100.0 / tot, 0.0) END AS predicted_2
FROM m
"""

_NAMES = """
names AS (
  SELECT run_id, (list_filter(models, lambda m: m.name = 'naive_bayes'))[1].labels AS class_names FROM training_runs
)
"""


def _decode_sql(v: str) -> str:
    return f"""CASE WHEN model = 'naive_bayes' THEN
         CASE WHEN class_names IS NULL THEN CAST({v} AS VARCHAR)
              WHEN {v} = floor({v}) AND {v} >= 0 AND {v} < len(class_names)
              THEN upper(substr(class_names[CAST({v} AS INTEGER) + 1], 1, 1))
                   || lower(substr(class_names[CAST({v} AS INTEGER) + 1], 2)) END
       ELSE CASE WHEN {v} = 0 THEN 'Negative' WHEN {v} = 1 THEN 'Positive' END END"""


DECODED_PREDICTIONS_SQL = f"""
WITH {_NAMES}
SELECT p.run_id, p.model, p.review_id, {_decode_sql('label')} AS actual_name,
       {_decode_sql('prediction')} AS predicted_name
FROM test_predictions p LEFT JOIN names USING (run_id)
WHERE p.model IN {_CLS}
"""

CONFUSION_BY_CLASS_NAME_SQL = f"""
WITH cells AS ({_CELLS}), {_NAMES},
g AS (SELECT DISTINCT run_id, model, CASE WHEN model = 'naive_bayes' THEN 3 ELSE 2 END AS k FROM cells),
grid AS (SELECT run_id, model, unnest(range(k))::DOUBLE AS i FROM g),
grid2 AS (SELECT grid.*, unnest(range(g.k))::DOUBLE AS j FROM grid JOIN g USING (run_id, model)),
x AS (
  SELECT grid2.run_id, grid2.model, i, j, coalesce(cells.c, 0)::BIGINT AS count
  FROM grid2 LEFT JOIN cells ON cells.run_id = grid2.run_id AND cells.model = grid2.model
       AND cells.label = grid2.i AND cells.prediction = grid2.j
)
SELECT run_id, model, {_decode_sql('i')} AS actual_name, {_decode_sql('j')} AS predicted_name, count
FROM x LEFT JOIN names USING (run_id)
"""

_AUDIT = f"""
  SELECT *, CASE sentiment WHEN 'positive' THEN 'Positive' WHEN 'negative' THEN 'Negative' END AS actual,
         CASE WHEN prediction = 1 THEN 'Positive' WHEN prediction = 0 THEN 'Negative' END AS predicted,
         coalesce((prediction = 1 AND sentiment = 'positive') OR (prediction = 0 AND sentiment = 'negative'), false)
           AS is_correct
  FROM test_predictions WHERE model IN {_BIN}
"""

PREDICTION_AUDIT_SQL = f"SELECT run_id, model, review_id, actual, predicted, is_correct FROM ({_AUDIT})"

AUDIT_ACCURACY_SQL = f"""
SELECT run_id, model, count(*) FILTER (WHERE is_correct) AS correct, count(*) AS total,
       round((count(*) FILTER (WHERE is_correct) * 100.0 / count(*))::DECIMAL(38, 10), 1)::DOUBLE AS percent
FROM ({_AUDIT}) GROUP BY 1, 2
"""

_BODIES = "bodies AS (SELECT review_id, max(review_body) AS review_body FROM reviews GROUP BY 1)"

BROWSE_WRONG_PREDICTIONS_SQL = f"""
WITH a AS ({_AUDIT}), {_BODIES},
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, model
                               ORDER BY review_id, probability[2] NULLS FIRST, prediction NULLS FIRST) AS rn
  FROM a WHERE NOT is_correct
)
SELECT run_id, model, review_id, bodies.review_body, actual, predicted
FROM r LEFT JOIN bodies USING (review_id) WHERE rn <= 10
"""

PREDICTION_SAMPLE_SQL = f"""
WITH {_BODIES},
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id
                               ORDER BY review_id, probability[2] NULLS FIRST, prediction NULLS FIRST) AS rn
  FROM test_predictions WHERE model = 'logistic_regression'
)
SELECT run_id, review_id, bodies.review_body, sentiment, label, prediction, probability
FROM r LEFT JOIN bodies USING (review_id) WHERE rn <= 1000
"""

RUN_METRICS_FROM_PREDICTIONS_SQL = f"""
WITH base AS (
  SELECT run_id, model, count(*) FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL) AS rows
  FROM test_predictions GROUP BY 1, 2
), auc AS ({ROC_AUC_SQL}), cls AS ({CLASSIFICATION_METRICS_SQL}),
reg AS (
  SELECT run_id, 'rating_prediction' AS model, rmse, mae, r2 FROM ({REGRESSION_METRICS_SQL})
)
SELECT base.run_id, base.model, base.rows, auc.auc, cls.accuracy, cls.precision, cls.recall, cls.f1,
       reg.rmse, reg.mae, reg.r2
FROM base LEFT JOIN auc USING (run_id, model) LEFT JOIN cls USING (run_id, model) LEFT JOIN reg USING (run_id, model)
"""

_METRIC_NAMES = ["auc", "accuracy", "precision", "recall", "f1", "rmse", "mae", "r2"]

METRIC_CONSISTENCY_SQL = (
    f"WITH recomputed AS ({RUN_METRICS_FROM_PREDICTIONS_SQL}), "
    "recorded AS (SELECT run_id, m.name AS model, m.* FROM (SELECT run_id, unnest(models) AS m FROM training_runs)), "
    "a AS (" + " UNION ALL ".join(
        f"SELECT run_id, model, '{n}' AS metric, {n} AS recorded FROM recorded WHERE {n} IS NOT NULL" for n in _METRIC_NAMES
    ) + "), b AS (" + " UNION ALL ".join(
        f"SELECT run_id, model, '{n}' AS metric, {n} AS recomputed FROM recomputed WHERE {n} IS NOT NULL"
        for n in _METRIC_NAMES
    ) + ") SELECT run_id, model, metric, recorded, recomputed, recomputed - recorded AS difference "
    "FROM a JOIN b USING (run_id, model, metric)"
)
