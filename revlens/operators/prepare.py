"""Labels, trainable rows, training targets and the derived numeric features."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import (
    binary_label,
    helpfulness_ratio,
    is_trainable,
    is_verified,
    review_length,
    sentiment,
    space_word_count,
    whitespace_word_count,
)


def spread(df: DataFrame) -> DataFrame:
    """Repartitions an input with fewer partitions than the cluster has cores.

    Tokenizing and model fits are CPU-heavy per row; a table stored in a few
    large row groups would otherwise run them on a few cores. Inputs that
    already have enough partitions are returned unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def with_sentiment(reviews: DataFrame, out: str = "sentiment") -> DataFrame:
    return reviews.withColumn(out, sentiment("star_rating"))


def sentiment_labels(reviews: DataFrame) -> DataFrame:
    """Every review row with its sentiment; repeated rows stay."""
    return reviews.select("review_id", "star_rating", sentiment("star_rating").alias("sentiment"))


def text_measures(reviews: DataFrame) -> DataFrame:
    """Length and both word counts of every review body."""
    return reviews.select(
        "review_id",
        review_length("review_body").alias("review_length"),
        space_word_count("review_body").alias("space_word_count"),
        whitespace_word_count("review_body").alias("whitespace_word_count"),
    )


def trainable_rows(reviews: DataFrame) -> DataFrame:
    """Rows usable for training: a non-empty body and a rating. All columns kept."""
    return reviews.where(is_trainable("review_body", "star_rating"))


def with_numeric_features(df: DataFrame, body: str = "review_body") -> DataFrame:
    """Adds the four numeric model inputs by the training definitions.

    Training and batch scoring both call this, so a saved model always sees
    the features it was fitted on.
    """
    return (
        df.withColumn("review_length", review_length(body))
        .withColumn("word_count", space_word_count(body))
        .withColumn("helpfulness_ratio", helpfulness_ratio("helpful_votes", "total_votes"))
        .withColumn("is_verified", is_verified("verified_purchase"))
    )


def trainable_reviews(reviews: DataFrame) -> DataFrame:
    """Trainable rows with sentiment and the four numeric features."""
    df = with_numeric_features(trainable_rows(reviews).withColumn("sentiment", sentiment("star_rating")))
    return df.select(
        "review_id",
        "review_body",
        "review_headline",
        "star_rating",
        "sentiment",
        "helpful_votes",
        "total_votes",
        "verified_purchase",
        "review_length",
        "word_count",
        "helpfulness_ratio",
        "is_verified",
    )


def binary_targets(df: DataFrame) -> DataFrame:
    """Drops neutral rows and adds ``label``: 1.0 positive, 0.0 negative."""
    return (
        df.withColumn("label", binary_label("star_rating"))
        .where(F.col("label").isNotNull())
        .withColumn("sentiment", sentiment("star_rating"))
    )


def rating_targets(df: DataFrame) -> DataFrame:
    """Adds ``label``, the star rating as a double; neutral rows and odd ratings stay."""
    return df.withColumn("label", F.col("star_rating").cast("double")).withColumn(
        "sentiment", sentiment("star_rating")
    )


def class_index_table(df: DataFrame, col: str = "sentiment") -> DataFrame:
    """Classes numbered by descending row count, ties by name: (sentiment, class_index, rows).

    The class list is tiny (one row per class), so its window sees at most a
    handful of rows after the grouped count.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.desc("rows"), F.asc(col))
    return counts.select(
        col, (F.row_number().over(w) - 1).cast("double").alias("class_index"), "rows"
    )
