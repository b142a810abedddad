"""Jobs that ask where models go wrong: calibration, errors by kind of review, retrainings, words behind features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import sentiment
from revlens.operators import features, models, prepare
from revlens.schema import BINARY_MODELS, NAIVE_BAYES, RATING
from revlens.sources.tables import read_table

# A token no, nor or not, or one that ends in n't, in lower-cased text.
NEGATION_PATTERN = r"(?:\A|\s)(?:no|nor|not)(?=\s|\z)|n't(?=\s|\z)"


def model_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean positive probability against the observed positive share, in ten bins per run and binary model."""
    logged = read_table(spark, tables_dir, "test_predictions").where(
        F.col("model").isin(*BINARY_MODELS) & F.col("label").isNotNull() & F.col("probability").isNotNull())
    score = F.get("probability", F.lit(1))
    # Counting the edges passed puts a score on an edge into the upper bin, without rounding.
    edges = reduce(lambda a, b: a + b, [(score >= k / 10).cast("int") for k in range(1, 10)])
    bins = logged.groupBy("run_id", "model", edges.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(score).alias("mean_score"), F.avg((F.col("label") == 1.0).cast("double")).alias("positive_share"))
    return bins.withColumn("gap", F.col("mean_score") - F.col("positive_share"))


def prediction_errors_by_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error rates of the binary models by category, rating, verified flag and negated wording.

    Predictions are counted per review first, and only short columns of the reviews are shuffled.
    """
    logged = read_table(spark, tables_dir, "test_predictions").where(
        F.col("model").isin(*BINARY_MODELS) & F.col("label").isNotNull() & F.col("prediction").isNotNull())
    counts = logged.groupBy("run_id", "model", "review_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") != F.col("prediction")).alias("wrong"))
    kinds = read_table(spark, tables_dir, "reviews").groupBy("review_id").agg(
        F.min("product_category").alias("product_category"), F.min("star_rating").cast("string").alias("star_rating"),
        F.min("verified_purchase").alias("verified_purchase"), F.max(F.lower("review_body").rlike(NEGATION_PATTERN)).alias("negated"))
    values = {x: F.col(x) for x in ("product_category", "star_rating", "verified_purchase")}
    values["negated"] = F.coalesce("negated", F.lit(False)).cast("string")
    slices = F.array(*[F.struct(F.lit(name).alias("slice"), value.alias("value")) for name, value in values.items()])
    found = counts.join(kinds, "review_id", "left").select("run_id", "model", "rows", "wrong", F.inline(slices))
    found = found.groupBy("run_id", "model", "slice", "value").agg(F.sum("rows").alias("rows"), F.sum("wrong").alias("wrong"))
    return found.withColumn("error_rate", F.col("wrong") / F.col("rows"))


def run_metric_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trained model's main metric against the model that it replaced in the same folder."""
    entries = read_table(spark, tables_dir, "training_runs").select("run_id", "models_path", "training_date", F.inline("models"))
    value = F.when(F.col("name").isin(*BINARY_MODELS), F.col("auc")).when(F.col("name") == NAIVE_BAYES, F.col("accuracy")).when(
        F.col("name") == RATING, F.col("rmse"))
    before = Window.partitionBy("models_path", "name").orderBy("training_date", "run_id")
    pairs = entries.withColumn("value", value).select(
        "run_id", F.col("name").alias("model"), "value", F.lag("run_id").over(before).alias("previous_run_id"),
        F.lag("value").over(before).alias("previous_value"))
    change = F.col("value") - F.col("previous_value")
    return pairs.withColumn("change", change).withColumn("worse", F.when(F.col("model") == RATING, change > 0).otherwise(change < 0))


def words_behind_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word with its hashed feature and the number of reviews, positive and negative ones, that hold it."""
    rows = prepare.trainable_rows(read_table(spark, tables_dir, "reviews")).select("review_body", sentiment("star_rating").alias("sentiment"))
    tokens = features.stop_word_remover().transform(features.tokenizer().transform(rows))
    words = tokens.select("sentiment", F.explode(F.array_distinct("filtered_words")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("sentiment") == "positive").alias("positive_reviews"),
        F.count_if(F.col("sentiment") == "negative").alias("negative_reviews"))
    hashed = features.hashing_tf("single", "hashed").transform(words.withColumn("single", F.array("word")))
    slot = F.get(features.vector_entries("hashed"), F.lit(0))["slot"]
    return hashed.select("word", models.feature_name(slot).alias("feature"), "reviews", "positive_reviews", "negative_reviews")


# Expected-result SQL (DuckDB dialect) for the jobs above.

MODEL_CALIBRATION_SQL = """
WITH s AS (
  SELECT run_id, model, label, probability[2] AS score FROM test_predictions
  WHERE model IN ('logistic_regression', 'random_forest') AND label IS NOT NULL AND probability IS NOT NULL
)
SELECT run_id, model, CAST(least(floor(score::DECIMAL(18, 12) * 10), 9) AS INTEGER) AS bin, count(*) AS rows, avg(score) AS mean_score,
       count(*) FILTER (label = 1) / count(*) AS positive_share, avg(score) - count(*) FILTER (label = 1) / count(*) AS gap
FROM s GROUP BY ALL
"""

PREDICTION_ERRORS_BY_SLICE_SQL = r"""
WITH k AS (
  SELECT review_id, min(product_category) AS c, min(star_rating)::VARCHAR AS s, min(verified_purchase) AS v,
         bool_or(regexp_matches(lower(review_body), '(^|[\t-\r ])(no|nor|not)([\t-\r ]|$)|n''t([\t-\r ]|$)')) AS n
  FROM reviews GROUP BY 1
), p AS (
  SELECT run_id, model, (label != prediction)::INT AS wrong, c, s, v, coalesce(n, false)::VARCHAR AS n
  FROM test_predictions LEFT JOIN k USING (review_id)
  WHERE model IN ('logistic_regression', 'random_forest') AND label IS NOT NULL AND prediction IS NOT NULL
), l AS (
  SELECT run_id, model, 'product_category' AS slice, c AS value, wrong FROM p
  UNION ALL SELECT run_id, model, 'star_rating', s, wrong FROM p
  UNION ALL SELECT run_id, model, 'verified_purchase', v, wrong FROM p
  UNION ALL SELECT run_id, model, 'negated', n, wrong FROM p
)
SELECT run_id, model, slice, value, count(*) AS rows, sum(wrong)::BIGINT AS wrong, sum(wrong) / count(*) AS error_rate FROM l GROUP BY ALL
"""

RUN_METRIC_CHANGES_SQL = """
WITH m AS (SELECT run_id, models_path, training_date, unnest(models) AS m FROM training_runs),
v AS (
  SELECT run_id, models_path, training_date, m.name AS model,
         CASE WHEN m.name IN ('logistic_regression', 'random_forest') THEN m.auc WHEN m.name = 'naive_bayes' THEN m.accuracy
              WHEN m.name = 'rating_prediction' THEN m.rmse END AS value
  FROM m
), p AS (
  SELECT run_id, model, value, lag(run_id) OVER w AS previous_run_id, lag(value) OVER w AS previous_value
  FROM v WINDOW w AS (PARTITION BY models_path, model ORDER BY training_date, run_id)
)
SELECT *, value - previous_value AS change,
       CASE WHEN model = 'rating_prediction' THEN value > previous_value ELSE value < previous_value END AS worse
FROM p
"""
