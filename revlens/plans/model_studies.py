"""Studies of the trained models: a run's own report, class balancing, ageing and regularisation."""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.operators import features, metrics, models, sampling
from revlens.plans import training
from revlens.plans.feature_table import BINARY, ensure_features
from revlens.schema import FOREST, LOGISTIC, NAIVE_BAYES, SEED, TRAIN_RATIO
from revlens.sources.published import publish, published
from revlens.sources.runs import read_run
from revlens.sources.sinks import write_report
from revlens.sources.tables import read_table

METRICS = ["auc", "accuracy", "f1", "precision", "recall", "rmse", "mae", "r2"]
CONFUSION_TABLES = {LOGISTIC: "confusion_matrix", FOREST: "confusion_matrix_rf", NAIVE_BAYES: "confusion_matrix_nb"}
#: Regularisation strengths that tuning compares, and its cross-validation folds.
STRENGTHS, FOLDS = [0.001, 0.01, 0.1, 1.0], 3
#: Strengths fitted at the same time; each fit keeps its own copy of the training rows.
FITS_AT_ONCE = 2


def _named_values(values: dict[str, Column]) -> Column:
    """One (item, value) struct per entry, as an array."""
    return F.array(*[F.struct(F.lit(k).alias("item"), v.cast("double").alias("value")) for k, v in values.items()])


def run_report(run: dict[str, DataFrame]) -> DataFrame:
    """Section, model, item and value of everything that a finished run saved about itself."""
    manifest = run["manifest"]
    columns = ["section", "model", "item", "value"]
    summary = {x: F.col(x) for x in ("raw_samples", "total_samples", "sample_fraction")} | {"models": F.size("models")}
    parts = [manifest.select(F.lit("summary").alias("section"), F.lit("all").alias("model"), F.inline(_named_values(summary)))]
    each = manifest.select(F.explode("models").alias("m")).select(
        F.lit("metrics").alias("section"), F.col("m.name").alias("model"), F.inline(_named_values({x: F.col(f"m.{x}") for x in METRICS})))
    parts.append(each.where("value is not null"))
    for model, table in CONFUSION_TABLES.items():
        pair = F.concat_ws("/", F.col("label").cast("int"), F.col("prediction").cast("int"))
        parts.append(run[table].select(
            F.lit("confusion").alias("section"), F.lit(model).alias("model"), pair.alias("item"), F.col("count").cast("double").alias("value")))
    parts.append(run["rf_feature_importance"].where("importance > 0").select(
        F.lit("importance").alias("section"), F.lit(FOREST).alias("model"), F.col("feature").alias("item"), F.col("importance").alias("value")))
    return reduce(DataFrame.unionByName, [x.select(columns) for x in parts])


def trained_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report on the newest complete training run, from its saved files; also written beside them."""
    _, output_dir = training.ensure_run_dirs(spark, tables_dir)
    report = run_report(read_run(spark, output_dir))
    write_report(report, f"{output_dir}/run_report", replace=True)
    return report


def _label_counts() -> list[Column]:
    return [F.count_if(F.col("label") == 1).alias("positives"), F.count_if(F.col("label") == 0).alias("negatives")]


def compare_class_balancing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logistic model with and without class weights, on the same held-out reviews."""
    plain, weighted = training.train_logistic_sentiment(spark, tables_dir), training.train_logistic_balanced(spark, tables_dir)
    scored = plain.withColumn("balanced", F.lit(False)).unionByName(weighted.withColumn("balanced", F.lit(True)))
    right, negative = F.col("label") == F.col("prediction"), F.col("prediction") == 0
    rates = scored.groupBy("balanced").agg(
        *_label_counts(), F.avg(right.cast("double")).alias("accuracy"),
        F.avg(F.when(F.col("label") == 1, right.cast("double"))).alias("positive_recall"),
        F.avg(F.when(F.col("label") == 0, right.cast("double"))).alias("negative_recall"),
        F.coalesce(F.avg(F.when(negative, right.cast("double"))), F.lit(0.0)).alias("negative_precision"))
    areas = metrics.roc_auc(scored, ["balanced"], score="prob_positive").select("balanced", "auc")
    return rates.join(areas, "balanced").select(
        "balanced", "positives", "negatives", "auc", "accuracy", "positive_recall", "negative_recall", "negative_precision")


def cut_day(rows: DataFrame, share: float = TRAIN_RATIO):
    """The earliest review day with at least ``share`` of the rows on or before it; None without rows."""
    days = rows.groupBy("review_date").count()
    # One row per calendar day, so the unpartitioned window stays small at any table size.
    running = days.select("review_date", F.sum("count").over(Window.orderBy("review_date")).alias("seen"), F.sum("count").over(Window.partitionBy()).alias("rows"))
    return running.where(F.col("seen") >= F.lit(share) * F.col("rows")).agg(F.min("review_date")).first()[0]


def evaluate_on_later_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logistic model fitted on the older 80% of reviews, tested on each later month."""
    rows = training.binary_rows(read_table(spark, tables_dir, "reviews")).where("review_date is not null")
    day = F.lit(cut_day(rows)).cast("date")

    def fit():
        return *training.fit_binary(rows.where(F.col("review_date") <= day), LOGISTIC), None

    path = training.model_path(spark, tables_dir, training.MODEL_FOLDERS[LOGISTIC] + "_older")
    model, _ = training.ensure_model(spark, path, fit)
    scored = model.transform(rows.where(F.col("review_date") > day)).select(
        F.trunc("review_date", "month").alias("review_month"), "label", "prediction", models.positive_probability().alias("score"))
    counts = scored.groupBy("review_month").agg(
        *_label_counts(), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
    areas = metrics.roc_auc(scored, ["review_month"]).select("review_month", "auc")
    return counts.join(areas, "review_month", "left").select("review_month", "positives", "negatives", "auc", "accuracy")


def publish_if_better(spark: SparkSession, log: str, current: str, candidate: str, test: DataFrame) -> DataFrame:
    """Tests two saved binary models on the same rows and publishes the candidate if its ROC area is larger.

    ``test`` needs ``label`` and what the models' featurizers read. Until the last step, the model published before
    stays in use; where there is none yet, the current one is published first. Returns one row per model.
    """
    if published(spark, log) is None:
        publish(spark, log, current)
    scored = [models.load_model(path).transform(test).select(
        F.lit(name).alias("model"), "label", "prediction", models.positive_probability().alias("score")) for name, path in (("current", current), ("candidate", candidate))]
    both = scored[0].unionByName(scored[1]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = both.groupBy("model").agg(F.count(F.lit(1)).alias("test_rows"), F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
        found = {x.model: x for x in counts.join(metrics.roc_auc(both, ["model"]).select("model", "auc"), "model", "left").collect()}
    finally:
        both.unpersist()
    areas = {x: (found[x].auc if x in found else None) or 0.0 for x in ("current", "candidate")}
    better = areas["candidate"] > areas["current"]
    if published(spark, log) != (candidate if better else current):
        publish(spark, log, candidate if better else current)
    rows = [(x, *((found[x].test_rows, found[x].auc, found[x].accuracy) if x in found else (0, None, None)), (x == "candidate") == better) for x in areas]
    return spark.createDataFrame(rows, "model string, test_rows long, auc double, accuracy double, published boolean")


def publish_better_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logistic model on the older 80% of reviews against one retrained on all; scoring gets the better one."""
    rows = training.binary_rows(read_table(spark, tables_dir, "reviews")).where("review_date is not null")
    train, test = sampling.split_train_test(rows, TRAIN_RATIO, SEED)
    day = F.lit(cut_day(rows)).cast("date")
    folder = training.model_path(spark, tables_dir, "serving")
    trained = []
    for name, own in (("current", train.where(F.col("review_date") <= day)), ("candidate", train)):
        _, meta = training.ensure_model(spark, f"{folder}/{name}", lambda own=own: (*training.fit_binary(own, LOGISTIC), None))
        trained.append((name, meta["train_rows"]))
    result = publish_if_better(spark, f"{folder}/published", f"{folder}/current", f"{folder}/candidate", test)
    result = spark.createDataFrame(trained, "model string, train_rows long").join(result, "model")
    write_report(result, f"{folder}/comparison", replace=True)
    return result


def score_with_each(rows: DataFrame, fitted: dict) -> DataFrame:
    """(reg_param, label, score) of every row under every model of ``fitted``, which is keyed by strength; reads the rows once."""
    scores = []
    for i, (strength, model) in enumerate(fitted.items()):
        rows = model.transform(rows, {model.probabilityCol: f"probability_{i}", model.rawPredictionCol: "", model.predictionCol: ""})
        scores.append(F.struct(F.lit(strength).alias("reg_param"), models.positive_probability(f"probability_{i}").alias("score")))
    return rows.select("label", F.inline(F.array(*scores)))


def cross_validate(counts: DataFrame, strengths: list[float], folds: int = FOLDS) -> dict[float, float]:
    """Mean left-out ROC area of each regularisation strength, from term counts.

    Rows of one review share a fold. Everything fitted, term weights included,
    sees only the other folds.
    """
    fold = F.pmod(F.xxhash64("review_id"), F.lit(folds))
    scored: list[DataFrame] = []
    try:
        for k in range(folds):
            own = counts.where(fold != k)
            weighted = PipelineModel(stages=[features.idf().fit(own), features.assembler()])
            data = training.featurize_binary(own, weighted)
            try:
                data.count()
                with ThreadPool(FITS_AT_ONCE) as pool:
                    fit = inheritable_thread_target(counts.sparkSession)(lambda x: models.fit_logistic(data, reg=x))
                    fitted = dict(zip(strengths, pool.map(fit, strengths)))
            finally:
                data.unpersist()
            left_out = score_with_each(weighted.transform(counts.where(fold == k)), fitted)
            # The areas read the scores several times.
            scored.append(left_out.withColumn("fold", F.lit(k)).persist(StorageLevel.MEMORY_AND_DISK))
            scored[-1].count()
        areas = metrics.roc_auc(reduce(DataFrame.unionByName, scored), ["fold", "reg_param"]).where("auc is not null").collect()
    finally:
        for part in scored:
            part.unpersist()
    found = {x: [row.auc for row in areas if row.reg_param == x] for x in strengths}
    return {x: sum(own) / len(own) for x, own in found.items() if own}


def tune_logistic_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated regularisation strengths; the winner is refitted, saved and tested on held-out reviews."""
    table = ensure_features(spark, tables_dir)
    means = cross_validate(table.binary_counts("train"), STRENGTHS)
    best = max(STRENGTHS, key=lambda x: means.get(x, -1.0))

    def fit():
        train = table.binary("train")
        return models.combine(table.featurizer(BINARY), models.fit_logistic(train, reg=best)), None, train.count(), None

    path = training.model_path(spark, tables_dir, f"{training.MODEL_FOLDERS[LOGISTIC]}_tuned_{best}")
    model, _ = training.ensure_model(spark, path, fit)
    scored = score_with_each(table.binary("test"), {best: model.stages[-1]}).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scored.count()
        area = metrics.roc_auc(scored, []).first()
    finally:
        scored.unpersist()
    return spark.createDataFrame(
        [(x, means.get(x), x == best, area.auc if area and x == best else None) for x in STRENGTHS],
        "reg_param double, mean_auc double, chosen boolean, test_auc double")
