"""Training and scoring jobs.

Each model is saved, with its fitted featurizer, under the shared folder of
the session (``revlens.workspace``). A job that needs a model reuses the
saved one when it is complete and trains it otherwise; scoring jobs always
score with the model loaded back from storage.

All fits and held-out predictions read a written feature table
(``revlens.plans.feature_table``), so texts are tokenized once.

The full training job (``train_sentiment_models``) samples 30% of the
trainable rows, splits them 80/20 by review key, fits and evaluates four
models and writes models, reports and a manifest into a folder of its own.
That folder is published when it is complete; until then, scoring jobs go on
with the run before.
"""

from __future__ import annotations

import datetime
import getpass
import time
import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators import features, metrics, models, prepare, reports, sampling
from revlens.plans.feature_table import ALL, BINARY, ensure_features, reviews_version, write_features
from revlens.schema import (
    BINARY_MODELS,
    FOREST,
    LOGISTIC,
    NAIVE_BAYES,
    RATING,
    SAMPLE_FRACTION,
    SEED,
    TRAIN_RATIO,
    TRAINING_RUN_SCHEMA,
)
from revlens.sources.published import publish, published
from revlens.sources.sinks import write_manifest, write_report
from revlens.sources.tables import read_table, table_path
from revlens.workspace import job_dir

META_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("train_time_sec", T.DoubleType()),
        T.StructField("class_names", T.ArrayType(T.StringType())),
    ]
)

# Folder names of the saved models.
MODEL_FOLDERS = {
    LOGISTIC: "sentiment_lr_model",
    FOREST: "sentiment_rf_model",
    NAIVE_BAYES: "sentiment_nb_model",
    RATING: "rating_prediction_model",
}

MODEL_TYPES = {
    LOGISTIC: "binary_classification",
    FOREST: "binary_classification",
    NAIVE_BAYES: "multi_class_classification",
    RATING: "regression",
}


def read_meta(spark: SparkSession, path: str) -> dict | None:
    """The metadata written beside a saved model, or None when the model is absent or incomplete."""
    try:
        rows = spark.read.schema(META_SCHEMA).json(path + "_meta").collect()
    except AnalysisException:
        return None
    return rows[0].asDict() if rows else None


def write_meta(spark: SparkSession, path: str, meta: dict) -> None:
    """Marks a saved model complete; written after the model itself."""
    write_manifest(spark.createDataFrame([meta], META_SCHEMA), path + "_meta", replace=True)


def _timed_fit(fit, train: DataFrame):
    start = time.perf_counter()
    model = fit(train)
    return model, round(time.perf_counter() - start, 3)


# Preparation shared by the jobs.

def binary_rows(reviews: DataFrame) -> DataFrame:
    """Non-neutral trainable rows with label and numeric features."""
    rows = prepare.spread(prepare.trainable_rows(reviews))
    return prepare.with_numeric_features(prepare.binary_targets(rows))


def all_sentiment_rows(reviews: DataFrame) -> DataFrame:
    """Every trainable row with sentiment and numeric features."""
    rows = prepare.spread(prepare.trainable_rows(reviews))
    return prepare.with_numeric_features(prepare.with_sentiment(rows))


def class_label(names: list[str], col: str = "sentiment"):
    """Index of a class name in a stored class list, as a double."""
    return (F.array_position(F.array(*[F.lit(n) for n in names]), F.col(col)) - 1).cast("double")


def featurize_binary(train: DataFrame, featurizer) -> DataFrame:
    """Training rows as (label, features), spread over the cores and kept for the fits."""
    return prepare.spread(featurizer.transform(train).select("label", "features")).persist(StorageLevel.MEMORY_AND_DISK)


def fit_learner(data: DataFrame, learner: str, balanced: bool = False):
    """One binary learner on featurized rows; returns (its fitted stages, seconds)."""

    def fit(d: DataFrame):
        if learner == LOGISTIC:
            return [models.fit_logistic(d, weight_col="weight" if balanced else None)]
        return models.fit_forest(d)

    return _timed_fit(fit, data)


def fit_binary(train: DataFrame, learner: str):
    """Fits a featurizer and one binary learner on rows with texts; returns (model, seconds, rows)."""
    featurizer = features.fit_featurizer(train)
    data = featurize_binary(train, featurizer)
    try:
        fitted, secs = fit_learner(data, learner)
        rows = data.count()
    finally:
        data.unpersist()
    return models.combine(featurizer, *fitted), secs, rows


def ensure_model(spark: SparkSession, path: str, train_fn) -> tuple:
    """Loads the saved model at ``path``; trains, saves and then loads it when it is not there."""
    meta = read_meta(spark, path)
    if meta is None:
        model, secs, rows, names = train_fn()
        models.save_model(model, path, replace=True)
        meta = {"name": path.rsplit("/", 1)[-1], "train_rows": rows, "train_time_sec": secs, "class_names": names}
        write_meta(spark, path, meta)
    return models.load_model(path), meta


def model_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a job over ``tables_dir`` keeps the saved model ``name``."""
    return job_dir(spark, tables_dir, "models", reviews_version(spark, tables_dir), name)


def _binary_model(spark: SparkSession, tables_dir: str, learner: str, balanced: bool = False):
    """(saved model, held-out rows with features) of one binary learner, trained first if need be."""
    table = ensure_features(spark, tables_dir)
    name = MODEL_FOLDERS[learner] + ("_balanced" if balanced else "")

    def train_fn():
        train = table.binary("train")
        if balanced:
            train = sampling.with_class_weights(train, counts_from=train.select("label"))
        fitted, secs = fit_learner(train, learner, balanced)
        return models.combine(table.featurizer(BINARY), *fitted), secs, train.count(), None

    model, _ = ensure_model(spark, model_path(spark, tables_dir, name), train_fn)
    return model, table.binary("test")


def _binary_predictions(model, test: DataFrame) -> DataFrame:
    pred = models.after_features(model).transform(test)
    return pred.select("review_id", "label", models.positive_probability().alias("prob_positive"), "prediction")


def train_logistic_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic positive-versus-negative classifier; its held-out predictions."""
    model, test = _binary_model(spark, tables_dir, LOGISTIC)
    return _binary_predictions(model, test)


def train_logistic_balanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic classifier with inverse-frequency class weights; its held-out predictions."""
    model, test = _binary_model(spark, tables_dir, LOGISTIC, balanced=True)
    return _binary_predictions(model, test)


def train_forest_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest positive-versus-negative classifier; its held-out predictions."""
    model, test = _binary_model(spark, tables_dir, FOREST)
    return _binary_predictions(model, test)


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most important slots of the sentiment forest, also written beside the model."""
    model, _ = _binary_model(spark, tables_dir, FOREST)
    table = models.feature_importance(spark, model.stages, k=20)
    write_report(table, model_path(spark, tables_dir, MODEL_FOLDERS[FOREST]) + "_importance", replace=True)
    return table


def fit_multiclass(train: DataFrame, names: list[str]):
    """Naive Bayes over the stored class order, on featurized rows; refuses a class with no training rows."""
    train = train.withColumn("label", class_label(names))
    models.require_all_classes(train, names)
    fitted, secs = _timed_fit(models.fit_naive_bayes, train)
    return [fitted, models.class_decoder(names)], secs


def train_naive_bayes_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-class naive Bayes sentiment model; its held-out predictions with class names."""
    table = ensure_features(spark, tables_dir)

    def train_fn():
        names = models.fit_class_index(table.rows(ALL)).labels
        fitted, secs = fit_multiclass(table.rows(ALL, "train"), names)
        return models.combine(table.featurizer(ALL), *fitted), secs, table.rows(ALL, "train").count(), list(names)

    model, meta = ensure_model(spark, model_path(spark, tables_dir, MODEL_FOLDERS[NAIVE_BAYES]), train_fn)
    pred = models.after_features(model).transform(table.rows(ALL, "test").withColumn("label", class_label(meta["class_names"])))
    return pred.select("review_id", "sentiment", "label", "prediction", "predicted_sentiment")


def _rated(rows: DataFrame) -> DataFrame:
    return rows.withColumn("label", F.col("star_rating").cast("double"))


def train_rating_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear regression of the star rating; its held-out predictions."""
    table = ensure_features(spark, tables_dir)

    def train_fn():
        train = _rated(table.rows(ALL, "train"))
        fitted, secs = _timed_fit(models.fit_rating, train)
        return models.combine(table.featurizer(ALL), fitted), secs, train.count(), None

    model, _ = ensure_model(spark, model_path(spark, tables_dir, MODEL_FOLDERS[RATING]), train_fn)
    return models.after_features(model).transform(_rated(table.rows(ALL, "test"))).select("review_id", "label", "prediction")


def score_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trainable review scored in one batch by the saved logistic model."""
    model, _ = _binary_model(spark, tables_dir, LOGISTIC)
    rows = all_sentiment_rows(read_table(spark, tables_dir, "reviews"))
    pred = model.transform(rows)
    return pred.select(
        "review_id", "sentiment", models.positive_probability().alias("prob_positive"), "prediction"
    )


# The full training run.

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("task", T.StringType()),
        T.StructField("auc", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("train_time_sec", T.DoubleType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
    ]
)


def _binary_metrics(pred: DataFrame) -> dict:
    scored = pred.withColumn("score", models.positive_probability())
    auc = metrics.roc_auc(scored, []).collect()[0]
    cls = metrics.classification_metrics(pred, []).collect()[0]
    return {"auc": auc.auc, "accuracy": cls.accuracy, "precision": cls.precision, "recall": cls.recall,
            "f1": cls.f1, "test_rows": cls.rows}


def run_training(
    spark: SparkSession,
    reviews: DataFrame,
    models_dir: str,
    output_dir: str,
    fraction: float = SAMPLE_FRACTION,
    train_ratio: float = TRAIN_RATIO,
    seed: int = SEED,
    data_path: str | None = None,
) -> DataFrame:
    """Prepares, samples, splits, fits and evaluates the four models and writes every artifact.

    Each artifact has a fixed name under ``models_dir`` or ``output_dir`` and
    replaces the artifact of that name from an earlier run (nothing else in
    the folders is touched). The manifest (``model_metadata``) is emptied first
    and written last, so it marks a complete run even after a stopped rerun; give
    each run folders of its own where other jobs read the earlier run meanwhile.
    Returns one row of held-out metrics per model.
    """
    models_dir = models_dir.rstrip("/")
    output_dir = output_dir.rstrip("/")
    write_manifest(spark.createDataFrame([], TRAINING_RUN_SCHEMA), f"{output_dir}/model_metadata", replace=True)
    sampled = sampling.sample_reviews(prepare.trainable_rows(reviews), fraction, seed)
    table = write_features(prepare.with_numeric_features(prepare.with_sentiment(sampled)), f"{output_dir}/features", train_ratio, seed)
    results = []

    def save(name: str, task: str, stages: list, secs: float, train: DataFrame, **found) -> None:
        path = f"{models_dir}/{MODEL_FOLDERS[name]}"
        models.save_model(models.combine(table.featurizer(task), *stages), path, replace=True)
        results.append({"name": name, "type": MODEL_TYPES[name], "path": path, "train_time_sec": secs, "train_rows": train.count(), **found})

    def held_out(stages: list, test: DataFrame) -> DataFrame:
        # Kept for the several metrics and reports read from it; it holds no texts or features.
        columns = {"review_id", "sentiment", "label", "prediction", "probability"}
        pred = PipelineModel(stages=stages).transform(test)
        return pred.select(*[x for x in pred.columns if x in columns]).persist(StorageLevel.MEMORY_AND_DISK)

    def write_confusion(pred: DataFrame, suffix: str) -> None:
        write_report(metrics.confusion_counts(pred, []).orderBy("label", "prediction"), f"{output_dir}/confusion_matrix{suffix}", replace=True)

    for learner in BINARY_MODELS:
        train = table.binary("train")
        stages, secs = fit_learner(train, learner)
        pred = held_out(stages, table.binary("test"))
        save(learner, BINARY, stages, secs, train, **_binary_metrics(pred))
        if learner == LOGISTIC:
            write_confusion(pred, "")
            shown = reports.attach_bodies(pred.orderBy("review_id").limit(1000), reviews).orderBy("review_id")
            write_report(shown.select("review_body", "sentiment", "label", "prediction", "probability"), f"{output_dir}/lr_predictions_sample", replace=True)
        else:
            write_confusion(pred, "_rf")
            write_report(models.feature_importance(spark, stages, k=20), f"{output_dir}/rf_feature_importance", replace=True)
        pred.unpersist()

    names = models.fit_class_index(table.rows(ALL)).labels
    train = table.rows(ALL, "train")
    stages, secs = fit_multiclass(train, names)
    pred = held_out(stages, table.rows(ALL, "test").withColumn("label", class_label(names)))
    cls = metrics.classification_metrics(pred, []).collect()[0]
    save(NAIVE_BAYES, ALL, stages, secs, train, accuracy=cls.accuracy, precision=cls.precision, recall=cls.recall, f1=cls.f1,
         test_rows=cls.rows, labels=list(names))
    write_confusion(pred, "_nb")
    pred.unpersist()

    fitted, secs = _timed_fit(models.fit_rating, _rated(train))
    r = metrics.regression_metrics(fitted.transform(_rated(table.rows(ALL, "test"))), []).collect()[0]
    save(RATING, ALL, [fitted], secs, train, rmse=r.rmse, mae=r.mae, r2=r.r2, test_rows=r.rows)

    renamed = {"model": "name", "task": "type"}
    result = spark.createDataFrame([tuple(x.get(renamed.get(f.name, f.name)) for f in RESULT_SCHEMA.fields) for x in results], RESULT_SCHEMA)
    run = _manifest(spark, results, data_path, models_dir, output_dir, table.rows(ALL).count(), reviews.count(), fraction)
    comparison = reports.model_comparison(reports.run_models(run))
    write_report(comparison.drop("run_id"), f"{output_dir}/model_comparison", replace=True)
    write_report(result, f"{output_dir}/model_results", replace=True)
    write_manifest(run, f"{output_dir}/model_metadata", replace=True)
    return spark.read.option("header", True).schema(RESULT_SCHEMA).csv(f"{output_dir}/model_results")


def _manifest(spark, entries, data_path, models_dir, output_dir, total_samples, raw_rows, fraction) -> DataFrame:
    sc = spark.sparkContext
    master = sc.master
    entry_fields = [f.name for f in TRAINING_RUN_SCHEMA["models"].dataType.elementType.fields]
    row = {
        "run_id": "run_" + uuid.uuid4().hex[:12],
        "training_date": datetime.datetime.now().strftime("%Y-%m-%d %H:%M:%S"),
        "user": sc.sparkUser() or getpass.getuser(),
        "mode": "local" if master.startswith("local") else "cluster",
        "master_url": master,
        "data_source": "reviews_table",
        "data_path": data_path,
        "models_path": models_dir + "/",
        "output_path": output_dir + "/",
        "total_samples": int(total_samples),
        "raw_samples": int(raw_rows),
        "sample_fraction": float(fraction),
        "models": [tuple(e.get(f) for f in entry_fields) for e in entries],
    }
    return spark.createDataFrame([tuple(row[f.name] for f in TRAINING_RUN_SCHEMA.fields)], TRAINING_RUN_SCHEMA)


def _runs_dir(spark: SparkSession, tables_dir: str) -> str:
    return job_dir(spark, tables_dir, "run", reviews_version(spark, tables_dir))


def run_dirs(spark: SparkSession, tables_dir: str) -> tuple[str, str] | None:
    """The models and output folders of the newest complete training run over ``tables_dir``, or None."""
    folder = published(spark, f"{_runs_dir(spark, tables_dir)}/published")
    return folder and (f"{folder}/models", f"{folder}/output")


def train_sentiment_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole training job over a table folder: one row of held-out metrics per model.

    Earlier runs stay as they are, and the newest complete one is in use while this one trains.
    """
    base = _runs_dir(spark, tables_dir)
    folder = f"{base}/run-{uuid.uuid4().hex[:12]}"
    reviews = read_table(spark, tables_dir, "reviews")
    result = run_training(spark, reviews, f"{folder}/models", f"{folder}/output", data_path=table_path(tables_dir, "reviews"))
    publish(spark, f"{base}/published", folder)
    return result


def ensure_run_dirs(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    """As ``run_dirs``, running the training job if there is no complete run."""
    if run_dirs(spark, tables_dir) is None:
        train_sentiment_models(spark, tables_dir)
    return run_dirs(spark, tables_dir)


def ensure_run_model(spark: SparkSession, tables_dir: str, name: str = LOGISTIC):
    """A model of the newest complete training run over this folder, running the job if there is none."""
    return models.load_model(f"{ensure_run_dirs(spark, tables_dir)[0]}/{MODEL_FOLDERS[name]}")


def score_review_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text requests scored by the saved logistic model of the training run."""
    model = ensure_run_model(spark, tables_dir, LOGISTIC)
    requests = read_table(spark, tables_dir, "scoring_requests")
    return score_requests(model, requests)


def score_requests(model, requests: DataFrame) -> DataFrame:
    scored = models.score_text(model, requests, "text")
    return scored.select(
        "request_id", "requested_at", "sentiment", "confidence", "prob_negative", "prob_positive",
        F.col("review_length").cast("int").alias("review_length"), F.col("word_count").cast("int").alias("word_count"),
    )


def score_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request day (UTC): distinct scored requests, mean positive probability and positive share.

    Retried copies of a request are identical, so each request_id counts once.
    """
    model = ensure_run_model(spark, tables_dir, LOGISTIC)
    requests = read_table(spark, tables_dir, "scoring_requests").dropDuplicates(["request_id"])
    scored = score_requests(model, requests)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int")).alias("day")
    return scored.groupBy(day).agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("prob_positive").alias("mean_prob_positive"),
        F.avg((F.col("sentiment") == F.lit("Positive")).cast("double")).alias("positive_share"),
    )
