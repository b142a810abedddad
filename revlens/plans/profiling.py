"""Profiling and preparation jobs over the review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions import is_trainable, unit_hash
from revlens.operators import prepare, profile, sampling
from revlens.schema import REVIEW_COLUMNS, SAMPLE_FRACTION, SEED, TRAIN_RATIO
from revlens.sources.tables import read_table


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "reviews")


def sentiment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment of every review row from its star rating."""
    return prepare.sentiment_labels(_reviews(spark, tables_dir))


def review_text_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and both word counts of every review body."""
    return prepare.text_measures(_reviews(spark, tables_dir))


def trainable_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows usable for training with sentiment and the four numeric features."""
    return prepare.trainable_reviews(_reviews(spark, tables_dir))


def binary_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-versus-negative target of every non-neutral trainable row."""
    df = prepare.binary_targets(prepare.trainable_rows(_reviews(spark, tables_dir)))
    return df.select("review_id", "star_rating", "sentiment", "label")


def rating_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Star-rating regression target of every trainable row."""
    df = prepare.rating_targets(prepare.trainable_rows(_reviews(spark, tables_dir)))
    return df.select("review_id", "sentiment", "label")


def sentiment_class_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class numbers of the three sentiments by descending frequency among trainable rows."""
    df = prepare.with_sentiment(prepare.trainable_rows(_reviews(spark, tables_dir)))
    return prepare.class_index_table(df)


def sample_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reproducible 30% sample of trainable rows, all columns."""
    df = prepare.trainable_rows(_reviews(spark, tables_dir))
    return sampling.sample_reviews(df, SAMPLE_FRACTION, SEED).select(*REVIEW_COLUMNS)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side (train or test) of every trainable row, 80/20 by review key."""
    df = prepare.with_sentiment(prepare.trainable_rows(_reviews(spark, tables_dir)))
    return df.select("review_id", "sentiment", sampling.split_side(df, TRAIN_RATIO, SEED).alias("side"))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverse-frequency weights of the two binary classes over non-neutral trainable rows."""
    df = prepare.binary_targets(prepare.trainable_rows(_reviews(spark, tables_dir)))
    return sampling.class_weight_table(df)


def data_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows surviving each preparation stage, in one aggregate over the table."""
    reviews = _reviews(spark, tables_dir)
    return data_funnel_of(reviews)


def data_funnel_of(reviews: DataFrame, fraction: float = SAMPLE_FRACTION, train_ratio: float = TRAIN_RATIO,
                   seed: int = SEED) -> DataFrame:
    trainable = is_trainable("review_body", "star_rating")
    sampled = trainable & (unit_hash("review_id", seed, "sample") < F.lit(fraction))
    binary = sampled & (F.col("star_rating") != 3)
    train = binary & (unit_hash("review_id", seed, "split") < F.lit(train_ratio))
    counts = reviews.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(trainable).alias("trainable_rows"),
        F.count_if(sampled).alias("sampled_rows"),
        F.count_if(binary).alias("binary_rows"),
        F.count_if(train).alias("train_rows"),
    )
    return counts.select(
        "raw_rows",
        "trainable_rows",
        "sampled_rows",
        "binary_rows",
        "train_rows",
        (F.col("binary_rows") - F.col("train_rows")).alias("test_rows"),
        F.col("sampled_rows").alias("multiclass_rows"),
        F.try_divide(F.col("sampled_rows").cast("double"), F.col("raw_rows")).alias("retention"),
        F.try_divide(F.col("train_rows").cast("double"), F.col("binary_rows")).alias("train_share"),
        F.try_divide((F.col("binary_rows") - F.col("train_rows")).cast("double"), F.col("binary_rows")).alias(
            "test_share"
        ),
    )


def column_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and non-null count of every review column, with the row count."""
    return profile.column_overview(_reviews(spark, tables_dir))


def review_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five review rows in key order."""
    return profile.review_preview(_reviews(spark, tables_dir), 5)


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten review columns with the most nulls."""
    return profile.missing_values(_reviews(spark, tables_dir), 10)


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per star rating."""
    return profile.rating_distribution(_reviews(spark, tables_dir))


def sentiment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of reviews per sentiment."""
    return profile.sentiment_share(_reviews(spark, tables_dir))


def length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review length histogram per sentiment, 60 bins below 2,000 characters."""
    return profile.length_histogram(_reviews(spark, tables_dir), 2000, 60)


def length_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean length and words per sentiment."""
    return profile.length_by_sentiment(_reviews(spark, tables_dir))


def verified_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each verified-purchase flag value."""
    return profile.verified_share(_reviews(spark, tables_dir))


def votes_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean helpful and total votes per sentiment."""
    return profile.votes_by_sentiment(_reviews(spark, tables_dir))


def sentiment_length_and_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, length, words and votes per sentiment in one pass."""
    return profile.sentiment_length_and_votes(_reviews(spark, tables_dir))


def category_sentiment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment profile broken down by product category."""
    return profile.category_sentiment_profile(_reviews(spark, tables_dir))


def product_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, mean rating and sentiment counts per product."""
    return profile.product_sentiment_summary(_reviews(spark, tables_dir))


def duplicate_review_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids loaded more than once, with exact copies told from later crawls."""
    return profile.duplicate_review_ids(_reviews(spark, tables_dir))


def reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: volume, products, mean rating, sentiment mix and verified share."""
    return profile.reviewer_activity(_reviews(spark, tables_dir))


def monthly_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per month and sentiment with each sentiment's share of its month."""
    return profile.monthly_sentiment_trend(_reviews(spark, tables_dir))


def helpfulness_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how helpfully reviews of each star rating are voted on."""
    return profile.helpfulness_by_rating(_reviews(spark, tables_dir))


def vine_sentiment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment shares of sponsored (vine) against organic reviews per category."""
    return profile.vine_sentiment_share(_reviews(spark, tables_dir))


def category_rating_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean rating of each category against the category's overall mean."""
    return profile.category_rating_drift(_reviews(spark, tables_dir))


def reviewer_duplicate_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each reviewer's rows repeat a row or a review id, to find double-counted crawls."""
    return profile.reviewer_duplicate_share(_reviews(spark, tables_dir))


def product_parent_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products, reviews, mean rating and sentiment counts per product family."""
    return profile.product_parent_rollup(_reviews(spark, tables_dir))


def hot_product_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all reviews held by the twenty largest products and product families."""
    reviews = _reviews(spark, tables_dir)
    return profile.hot_key_share(reviews, reviews.count(), 20)


def rating_by_length_decile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating and sentiment shares per decile of review length."""
    return profile.rating_by_length_decile(_reviews(spark, tables_dir))


# Expected-result SQL (DuckDB dialect) stating what each job above returns, over
# views named after the tables. Rounding goes through DECIMAL so that ties
# round half up on the decimal value, as Spark's round does.

_SENTIMENT = (
    "CASE WHEN star_rating >= 4 THEN 'positive' WHEN star_rating <= 2 THEN 'negative' ELSE 'neutral' END"
)
_TRAINABLE = "review_body IS NOT NULL AND review_body <> '' AND star_rating IS NOT NULL"
# Runs of characters outside Unicode White_Space (Z categories plus the ASCII controls and NEL).
_WORDS = "len(regexp_extract_all(coalesce(review_body, ''), '[^\\s\\x{0B}\\x{85}\\p{Z}]+'))"
_LENGTH = "length(coalesce(review_body, ''))"


def _u(purpose: str) -> str:
    return f"(('0x' || substr(md5('42:{purpose}:' || review_id), 1, 8))::BIGINT / 4294967296.0)"


SENTIMENT_LABELS_SQL = f"SELECT review_id, star_rating, {_SENTIMENT} AS sentiment FROM reviews"

REVIEW_TEXT_MEASURES_SQL = f"""
SELECT review_id,
       CAST({_LENGTH} AS INTEGER) AS review_length,
       CAST(CASE WHEN review_body IS NOT NULL THEN len(string_split(review_body, ' ')) END AS INTEGER)
         AS space_word_count,
       CAST({_WORDS} AS INTEGER) AS whitespace_word_count
FROM reviews
"""

TRAINABLE_REVIEWS_SQL = f"""
SELECT review_id, review_body, review_headline, star_rating, {_SENTIMENT} AS sentiment,
       helpful_votes, total_votes, verified_purchase,
       CAST(length(review_body) AS INTEGER) AS review_length,
       CAST(len(string_split(review_body, ' ')) AS INTEGER) AS word_count,
       CASE WHEN total_votes > 0 THEN coalesce(helpful_votes::DOUBLE / total_votes, 0.0) ELSE 0.0 END
         AS helpfulness_ratio,
       CASE WHEN verified_purchase = 'Y' THEN 1.0 ELSE 0.0 END AS is_verified
FROM reviews WHERE {_TRAINABLE}
"""

BINARY_TARGETS_SQL = f"""
SELECT review_id, star_rating, {_SENTIMENT} AS sentiment,
       CASE WHEN star_rating >= 4 THEN 1.0 ELSE 0.0 END AS label
FROM reviews WHERE {_TRAINABLE} AND star_rating <> 3
"""

RATING_TARGETS_SQL = f"""
SELECT review_id, {_SENTIMENT} AS sentiment, CAST(star_rating AS DOUBLE) AS label
FROM reviews WHERE {_TRAINABLE}
"""

SENTIMENT_CLASS_INDEX_SQL = f"""
WITH c AS (SELECT {_SENTIMENT} AS sentiment, count(*) AS rows FROM reviews WHERE {_TRAINABLE} GROUP BY 1)
SELECT sentiment, CAST(row_number() OVER (ORDER BY rows DESC, sentiment) - 1 AS DOUBLE) AS class_index, rows
FROM c
"""

SAMPLE_REVIEWS_SQL = f"SELECT * FROM reviews WHERE {_TRAINABLE} AND {_u('sample')} < 0.3"

TRAIN_TEST_SPLIT_SQL = f"""
SELECT review_id, {_SENTIMENT} AS sentiment,
       CASE WHEN {_u('split')} < 0.8 THEN 'train' ELSE 'test' END AS side
FROM reviews WHERE {_TRAINABLE}
"""

CLASS_WEIGHTS_SQL = f"""
WITH c AS (
  SELECT CASE WHEN star_rating >= 4 THEN 1.0 ELSE 0.0 END AS label, count(*) AS rows
  FROM reviews WHERE {_TRAINABLE} AND star_rating <> 3 GROUP BY 1
)
SELECT label, rows, (sum(rows) OVER ())::DOUBLE / (count(*) OVER () * rows) AS weight FROM c
"""

DATA_FUNNEL_SQL = f"""
WITH f AS (
  SELECT ({_TRAINABLE}) AS t,
         ({_TRAINABLE}) AND {_u('sample')} < 0.3 AS s,
         ({_TRAINABLE}) AND {_u('sample')} < 0.3 AND star_rating <> 3 AS b,
         ({_TRAINABLE}) AND {_u('sample')} < 0.3 AND star_rating <> 3 AND {_u('split')} < 0.8 AS tr
  FROM reviews
), c AS (
  SELECT count(*) AS raw_rows, count(*) FILTER (WHERE t) AS trainable_rows,
         count(*) FILTER (WHERE s) AS sampled_rows, count(*) FILTER (WHERE b) AS binary_rows,
         count(*) FILTER (WHERE tr) AS train_rows
  FROM f
)
SELECT raw_rows, trainable_rows, sampled_rows, binary_rows, train_rows,
       binary_rows - train_rows AS test_rows, sampled_rows AS multiclass_rows,
       CASE WHEN raw_rows > 0 THEN sampled_rows::DOUBLE / raw_rows END AS retention,
       CASE WHEN binary_rows > 0 THEN train_rows::DOUBLE / binary_rows END AS train_share,
       CASE WHEN binary_rows > 0 THEN (binary_rows - train_rows)::DOUBLE / binary_rows END AS test_share
FROM c
"""

_TYPES = {"star_rating": "int", "helpful_votes": "int", "total_votes": "int", "review_date": "date"}

COLUMN_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{_TYPES.get(c, 'string')}' AS type, count({c}) AS non_null, "
    f"count(*) AS rows FROM reviews"
    for c in REVIEW_COLUMNS
)

REVIEW_PREVIEW_SQL = """
SELECT * FROM reviews
ORDER BY review_id NULLS FIRST, helpful_votes NULLS FIRST, total_votes NULLS FIRST LIMIT 5
"""

MISSING_VALUES_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM reviews"
        for c in REVIEW_COLUMNS
    )
    + ") ORDER BY nulls DESC, \"column\" LIMIT 10"
)

RATING_DISTRIBUTION_SQL = """
SELECT star_rating, count(*) AS reviews FROM reviews WHERE star_rating IS NOT NULL GROUP BY 1
"""

SENTIMENT_SHARE_SQL = f"""
WITH c AS (SELECT {_SENTIMENT} AS sentiment, count(*) AS n FROM reviews GROUP BY 1)
SELECT sentiment, round((n / sum(n) OVER ())::DECIMAL(38, 12), 3)::DOUBLE AS share FROM c
"""

VERIFIED_SHARE_SQL = """
WITH c AS (SELECT verified_purchase, count(*) AS n FROM reviews WHERE verified_purchase IS NOT NULL GROUP BY 1)
SELECT verified_purchase, round((n / sum(n) OVER ())::DECIMAL(38, 12), 3)::DOUBLE AS share FROM c
"""

LENGTH_HISTOGRAM_SQL = f"""
WITH l AS (SELECT {_SENTIMENT} AS sentiment, {_LENGTH} AS length FROM reviews),
b AS (SELECT sentiment, CAST(floor(length * 60 / 2000) AS INTEGER) AS bin FROM l WHERE length < 2000)
SELECT sentiment, bin, bin * 2000.0 / 60 AS lo, (bin + 1) * 2000.0 / 60 AS hi, count(*) AS reviews
FROM b GROUP BY 1, 2
"""

LENGTH_BY_SENTIMENT_SQL = f"""
SELECT {_SENTIMENT} AS sentiment,
       round(avg({_LENGTH})::DECIMAL(38, 10), 1)::DOUBLE AS mean_length,
       round(avg({_WORDS})::DECIMAL(38, 10), 1)::DOUBLE AS mean_words
FROM reviews GROUP BY 1
"""

VOTES_BY_SENTIMENT_SQL = f"""
SELECT {_SENTIMENT} AS sentiment,
       round(avg(helpful_votes)::DECIMAL(38, 10), 2)::DOUBLE AS mean_helpful_votes,
       round(avg(total_votes)::DECIMAL(38, 10), 2)::DOUBLE AS mean_total_votes
FROM reviews GROUP BY 1
"""

SENTIMENT_LENGTH_AND_VOTES_SQL = f"""
SELECT {_SENTIMENT} AS sentiment, count(*) AS reviews,
       round(avg({_LENGTH})::DECIMAL(38, 10), 1)::DOUBLE AS mean_length,
       round(avg({_WORDS})::DECIMAL(38, 10), 1)::DOUBLE AS mean_words,
       round(avg(helpful_votes)::DECIMAL(38, 10), 2)::DOUBLE AS mean_helpful_votes,
       round(avg(total_votes)::DECIMAL(38, 10), 2)::DOUBLE AS mean_total_votes
FROM reviews GROUP BY 1
"""

CATEGORY_SENTIMENT_PROFILE_SQL = f"""
SELECT product_category, {_SENTIMENT} AS sentiment, count(*) AS reviews,
       avg({_LENGTH}) AS mean_length, avg(helpful_votes) AS mean_helpful_votes,
       avg(total_votes) AS mean_total_votes
FROM reviews GROUP BY 1, 2
"""

PRODUCT_SENTIMENT_SUMMARY_SQL = f"""
SELECT product_id, count(*) AS reviews, count(star_rating) AS rated, avg(star_rating) AS mean_rating,
       count(*) FILTER (WHERE star_rating >= 4) AS positive,
       count(*) FILTER (WHERE {_SENTIMENT} = 'neutral') AS neutral,
       count(*) FILTER (WHERE star_rating <= 2) AS negative
FROM reviews GROUP BY 1
"""

DUPLICATE_REVIEW_IDS_SQL = """
WITH c AS (SELECT review_id, count(*) AS copies FROM reviews GROUP BY 1 HAVING count(*) > 1),
d AS (SELECT review_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM reviews) GROUP BY 1),
v AS (SELECT review_id, count(*) AS vote_versions
      FROM (SELECT DISTINCT review_id, helpful_votes, total_votes FROM reviews) GROUP BY 1)
SELECT c.review_id, copies, distinct_rows, vote_versions FROM c JOIN d USING (review_id) JOIN v USING (review_id)
"""

REVIEWER_ACTIVITY_SQL = f"""
SELECT customer_id, count(*) AS reviews, count(DISTINCT product_id) AS products, avg(star_rating) AS mean_rating,
       count(*) FILTER (WHERE star_rating >= 4) AS positive,
       count(*) FILTER (WHERE {_SENTIMENT} = 'neutral') AS neutral,
       count(*) FILTER (WHERE star_rating <= 2) AS negative,
       avg(CASE WHEN verified_purchase = 'Y' THEN 1.0 ELSE 0.0 END) AS verified_share
FROM reviews GROUP BY 1
"""

MONTHLY_SENTIMENT_TREND_SQL = f"""
WITH c AS (
  SELECT date_trunc('month', review_date)::DATE AS month, {_SENTIMENT} AS sentiment, count(*) AS reviews
  FROM reviews GROUP BY 1, 2
)
SELECT month, sentiment, reviews,
       round((reviews / sum(reviews) OVER (PARTITION BY month))::DECIMAL(38, 12), 3)::DOUBLE AS share
FROM c
"""

HELPFULNESS_BY_RATING_SQL = """
SELECT star_rating, count(*) AS reviews,
       count(*) FILTER (WHERE total_votes > 0 AND helpful_votes IS NOT NULL) AS voted,
       avg(CASE WHEN total_votes > 0 AND helpful_votes IS NOT NULL THEN helpful_votes::DOUBLE / total_votes END)
         AS mean_helpfulness,
       avg(helpful_votes) AS mean_helpful_votes, avg(total_votes) AS mean_total_votes
FROM reviews GROUP BY 1
"""

VINE_SENTIMENT_SHARE_SQL = f"""
WITH c AS (
  SELECT product_category, vine, {_SENTIMENT} AS sentiment, count(*) AS reviews FROM reviews GROUP BY 1, 2, 3
)
SELECT product_category, vine, sentiment, reviews,
       round((reviews / sum(reviews) OVER (PARTITION BY product_category, vine))::DECIMAL(38, 12), 3)::DOUBLE AS share
FROM c
"""

CATEGORY_RATING_DRIFT_SQL = """
WITH g AS (
  SELECT product_category, date_trunc('month', review_date)::DATE AS month, count(star_rating) AS rated,
         sum(star_rating) AS rating_sum
  FROM reviews GROUP BY 1, 2
), w AS (
  SELECT *, sum(rating_sum) OVER (PARTITION BY product_category) / sum(rated) OVER (PARTITION BY product_category)
              AS category_mean
  FROM g
)
SELECT product_category, month, rated, CASE WHEN rated > 0 THEN rating_sum / rated END AS mean_rating,
       category_mean, CASE WHEN rated > 0 THEN rating_sum / rated END - category_mean AS difference
FROM w
"""

REVIEWER_DUPLICATE_SHARE_SQL = """
WITH c AS (SELECT customer_id, count(*) AS reviews, count(DISTINCT review_id) AS distinct_ids FROM reviews GROUP BY 1),
d AS (SELECT customer_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM reviews) GROUP BY 1)
SELECT c.customer_id, reviews, distinct_rows, distinct_ids,
       round(((reviews - distinct_ids) / reviews)::DECIMAL(38, 12), 4)::DOUBLE AS repeat_share
FROM c JOIN d ON c.customer_id IS NOT DISTINCT FROM d.customer_id
"""

PRODUCT_PARENT_ROLLUP_SQL = f"""
SELECT product_parent, count(DISTINCT product_id) AS products, count(*) AS reviews, avg(star_rating) AS mean_rating,
       count(*) FILTER (WHERE star_rating >= 4) AS positive,
       count(*) FILTER (WHERE {_SENTIMENT} = 'neutral') AS neutral,
       count(*) FILTER (WHERE star_rating <= 2) AS negative
FROM reviews GROUP BY 1
"""

HOT_PRODUCT_SHARE_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  WITH c AS (SELECT {key} AS key, count(*) AS reviews FROM reviews GROUP BY 1),
  r AS (SELECT *, row_number() OVER (ORDER BY reviews DESC, key ASC NULLS FIRST) AS rank FROM c)
  SELECT '{level}' AS level, CAST(rank AS INTEGER) AS rank, key, reviews,
         reviews / (SELECT count(*) FROM reviews)::DOUBLE AS share,
         sum(reviews) OVER (ORDER BY rank) / (SELECT count(*) FROM reviews)::DOUBLE AS running_share
  FROM r WHERE rank <= 20)"""
    for level, key in (("product", "product_id"), ("family", "product_parent"))
)
