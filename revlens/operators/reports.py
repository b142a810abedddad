"""Reports over run manifests and logged predictions.

Manifest reports work on the ``models`` array of each run row with array
functions, so a run never leaves its row and nothing is shuffled. Prediction
reports group by run and model; their per-group row limits use a ranked
window filter that Spark turns into a partial limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import display_class
from revlens.schema import FOREST, LOGISTIC, NAIVE_BAYES, RATING

_MODEL_FIELDS = [
    "type", "auc", "accuracy", "f1", "precision", "recall", "rmse", "mae", "r2", "train_time_sec", "path", "labels",
]


def _mode(col: str = "mode") -> Column:
    return F.coalesce(F.col(col), F.lit("unknown"))


def run_models(runs: DataFrame) -> DataFrame:
    """One row per run and models entry, as reports read them; missing mode is ``unknown``."""
    return runs.select(
        "run_id", "training_date", _mode().alias("mode"), F.explode("models").alias("m")
    ).select("run_id", "training_date", "mode", F.col("m.name").alias("model"), *[F.col(f"m.{f}").alias(f) for f in _MODEL_FIELDS])


def _fmt(x: Column, digits: int) -> Column:
    return F.when(x.isNotNull(), F.format_string(f"%.{digits}f", F.round(x, digits)))


# Display name and task of each model, in report order.
MODEL_TITLES = {
    LOGISTIC: ("Logistic Regression (Binary)", "Binary Sentiment"),
    FOREST: ("Random Forest (Binary)", "Binary Sentiment"),
    NAIVE_BAYES: ("Naive Bayes (Multi-class)", "Multi-class Sentiment"),
    RATING: ("Linear Regression (Rating)", "Rating Prediction"),
}


def _by_name(name: Column, values: dict[str, Column]) -> Column:
    out = None
    for k, v in values.items():
        out = F.when(name == F.lit(k), v) if out is None else out.when(name == F.lit(k), v)
    return out


def model_comparison(models: DataFrame) -> DataFrame:
    """The comparison report: Model, Task, Primary_Metric, Secondary_Metric, Train_Time_Sec.

    A metric string that needs a missing value is null.
    """
    name = F.col("model")
    binary = F.concat(F.lit("Acc: "), _fmt(F.col("accuracy"), 4), F.lit(" / F1: "), _fmt(F.col("f1"), 4))
    primary = _by_name(
        name,
        {
            LOGISTIC: F.concat(F.lit("AUC: "), _fmt(F.col("auc"), 4)),
            FOREST: F.concat(F.lit("AUC: "), _fmt(F.col("auc"), 4)),
            NAIVE_BAYES: F.concat(F.lit("Accuracy: "), _fmt(F.col("accuracy"), 4)),
            RATING: F.concat(F.lit("RMSE: "), _fmt(F.col("rmse"), 4)),
        },
    )
    secondary = _by_name(
        name,
        {
            LOGISTIC: binary,
            FOREST: binary,
            NAIVE_BAYES: F.concat(F.lit("F1: "), _fmt(F.col("f1"), 4)),
            RATING: F.concat(F.lit("R2: "), _fmt(F.col("r2"), 4)),
        },
    )
    return models.select(
        "run_id",
        _by_name(name, {k: F.lit(v[0]) for k, v in MODEL_TITLES.items()}).alias("Model"),
        _by_name(name, {k: F.lit(v[1]) for k, v in MODEL_TITLES.items()}).alias("Task"),
        primary.alias("Primary_Metric"),
        secondary.alias("Secondary_Metric"),
        F.round("train_time_sec", 2).alias("Train_Time_Sec"),
    )


def best_binary_model(runs: DataFrame) -> DataFrame:
    """Each run's binary model with the highest recorded AUC; a tie goes to the forest."""
    candidates = F.filter(
        F.coalesce(F.col("models"), F.array()),
        lambda m: m["name"].isin(LOGISTIC, FOREST) & m["auc"].isNotNull(),
    )
    ranked = F.transform(
        candidates, lambda m: F.struct(m["auc"].alias("auc"), (m["name"] == FOREST).alias("forest"), m["name"].alias("name"))
    )
    best = F.array_max(ranked)
    return runs.select("run_id", best["name"].alias("best_model"), best["auc"].alias("best_auc"))


def run_summary(runs: DataFrame) -> DataFrame:
    """Headline figures of each run."""
    aucs = F.filter(F.transform(F.coalesce(F.col("models"), F.array()), lambda m: m["auc"]), lambda a: a.isNotNull())
    return runs.select(
        "run_id",
        F.size(F.coalesce(F.col("models"), F.array())).cast("int").alias("models_trained"),
        F.to_date(F.substring("training_date", 1, 10)).alias("training_day"),
        "total_samples",
        "raw_samples",
        (F.col("sample_fraction") * 100).alias("sample_percent"),
        _mode().alias("mode"),
        "master_url",
        F.array_max(aucs).alias("best_auc"),
    )


def display_model_name(name: Column) -> Column:
    """'logistic_regression' -> 'Logistic Regression'."""
    return F.initcap(F.regexp_replace(name, "_", " "))


def binary_leaderboard(models: DataFrame) -> DataFrame:
    """Models with an AUC, display names, 4-decimal AUC, accuracy and F1."""
    return models.where(F.col("auc").isNotNull()).select(
        "run_id",
        display_model_name(F.col("model")).alias("model"),
        F.round("auc", 4).alias("auc"),
        F.round("accuracy", 4).alias("accuracy"),
        F.round("f1", 4).alias("f1"),
    )


# Metrics the report shows for each model, in display order.
SHOWN_METRICS = {
    LOGISTIC: ["auc", "accuracy"],
    NAIVE_BAYES: ["accuracy", "f1", "precision"],
    RATING: ["rmse", "mae", "r2"],
}


def model_metrics(models: DataFrame) -> DataFrame:
    """Long table (run_id, model, metric, value) of the shown metrics, 4 decimals, nulls skipped."""
    parts = []
    for name, metrics in SHOWN_METRICS.items():
        entries = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics])
        parts.append(
            models.where(F.col("model") == F.lit(name)).select("run_id", "model", F.inline(entries))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value").isNotNull()).select("run_id", "model", "metric", F.round("value", 4).alias("value"))


def current_run_per_path(runs: DataFrame) -> DataFrame:
    """Per models_path, the latest run (greatest training_date, then run_id) and the run count."""
    latest = F.max(F.struct("training_date", "run_id"))
    g = runs.groupBy("models_path").agg(latest.alias("latest"), F.count(F.lit(1)).alias("runs"))
    return g.select("models_path", F.col("latest.run_id").alias("run_id"),
                    F.col("latest.training_date").alias("training_date"), "runs")


def _sentiment_name(s: Column) -> Column:
    return F.when(s == F.lit("positive"), F.lit("Positive")).when(s == F.lit("negative"), F.lit("Negative"))


def is_correct(prediction: Column, sentiment: Column) -> Column:
    """True for (1, positive) and (0, negative); false otherwise, nulls included."""
    ok = ((prediction == 1.0) & (sentiment == F.lit("positive"))) | ((prediction == 0.0) & (sentiment == F.lit("negative")))
    return F.coalesce(ok, F.lit(False))


def audit_predictions(preds: DataFrame) -> DataFrame:
    """Adds actual, predicted and is_correct to binary predictions."""
    return preds.withColumn("actual", _sentiment_name(F.col("sentiment"))).withColumn(
        "predicted", display_class("prediction")
    ).withColumn("is_correct", is_correct(F.col("prediction"), F.col("sentiment")))


def audit_accuracy(audit: DataFrame, keys: list[str]) -> DataFrame:
    """Correct, total and percent (1 decimal) per group, over every row."""
    g = audit.groupBy(*keys).agg(
        F.count_if(F.col("is_correct")).alias("correct"), F.count(F.lit(1)).alias("total")
    )
    return g.select(*keys, "correct", "total",
                    F.round(F.try_divide(F.col("correct") * 100.0, F.col("total")), 1).alias("percent"))


def first_rows(df: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group in ``order``.

    A row_number filter with a small ``n`` is planned with a partial group
    limit ahead of the shuffle, so a large group sends at most ``n`` rows per
    task.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def attach_bodies(rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Adds each row's review_body (null when the review is absent).

    Only reviews whose id occurs in ``rows`` are read further; copies of a
    review share their body, so any one copy is taken.
    """
    ids = rows.select("review_id").distinct()
    bodies = (
        reviews.select("review_id", "review_body")
        .join(ids, "review_id", "left_semi")
        .groupBy("review_id")
        .agg(F.max("review_body").alias("review_body"))
    )
    return rows.join(bodies, "review_id", "left")


def prediction_order() -> list[Column]:
    return [
        F.asc("review_id"),
        F.asc_nulls_first(F.get(F.col("probability"), 1)),
        F.asc_nulls_first("prediction"),
    ]


def prediction_sample(preds: DataFrame, reviews: DataFrame, n: int = 1000) -> DataFrame:
    """Up to ``n`` logistic predictions per run in key order, with review text."""
    rows = first_rows(preds.where(F.col("model") == F.lit(LOGISTIC)), ["run_id"], prediction_order(), n)
    return attach_bodies(rows, reviews).select(
        "run_id", "review_id", "review_body", "sentiment", "label", "prediction", "probability"
    )


def browse_predictions(audit: DataFrame, reviews: DataFrame, show: str = "wrong", n: int = 10) -> DataFrame:
    """The first ``n`` all, correct or wrong predictions per run and model, with text."""
    if show == "wrong":
        audit = audit.where(~F.col("is_correct"))
    elif show == "correct":
        audit = audit.where(F.col("is_correct"))
    elif show != "all":
        raise ValueError(f"show must be all, correct or wrong, not {show!r}")
    rows = first_rows(audit, ["run_id", "model"], prediction_order(), n)
    return attach_bodies(rows, reviews).select(
        "run_id", "model", "review_id", "review_body", "actual", "predicted"
    )
