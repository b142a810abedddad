"""Profiles of the whole review table, before any training filter.

Each profile is one grouped aggregation with map-side partial aggregation,
so a hot product or category sends one partial row per task, not its rows.
Shares divide by a total taken over the grouped result, which holds one row
per group.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import review_length, sentiment, whitespace_word_count
from revlens.schema import REVIEW_COLUMNS


def _type_name(dtype) -> str:
    return dtype.simpleString()


def review_cells(reviews: DataFrame, max_length: int = 2000, bins: int = 60) -> DataFrame:
    """Sums over reviews alike in rating, verified flag and length bin, from one scan.

    ``bin`` is that of ``length_histogram``, null from ``max_length`` on. ``rows``, ``voted`` and ``c0``, ``c1``, ... (non-null
    values of each column) are counts; the others are sums. Every profile by rating, sentiment, flag or length adds up from these few rows.
    """
    length, helpful, total = review_length("review_body"), F.col("helpful_votes"), F.col("total_votes")
    voted = (total > 0) & helpful.isNotNull()
    part = F.when(length < max_length, F.floor(length * F.lit(bins) / F.lit(max_length)).cast("int"))
    return reviews.groupBy("star_rating", "verified_purchase", part.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(length).alias("length"),
        F.sum(whitespace_word_count("review_body")).alias("words"),
        F.sum(helpful).alias("helpful_votes"),
        F.sum(total).alias("total_votes"),
        F.count_if(voted).alias("voted"),
        F.sum(F.when(voted, helpful.cast("double") / total)).alias("helpfulness"),
        *[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(reviews.columns)],
    )


def column_overview(reviews: DataFrame) -> DataFrame:
    """(column, type, non_null, rows) for every column, from one aggregate."""
    cols = list(reviews.columns)
    aggs = [F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(cols)]
    wide = reviews.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    types = {f.name: _type_name(f.dataType) for f in reviews.schema.fields}
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"), F.lit(types[c]).alias("type"), F.col(f"c{i}").alias("non_null")
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(entries), "rows")


def review_preview(reviews: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by review_id, helpful_votes, total_votes (nulls first)."""
    return reviews.orderBy(
        F.asc_nulls_first("review_id"), F.asc_nulls_first("helpful_votes"), F.asc_nulls_first("total_votes")
    ).limit(n)


def missing_values(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` columns with most nulls, ties by name; empty strings are not null."""
    cols = list(reviews.columns)
    wide = reviews.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    entries = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("nulls")) for i, c in enumerate(cols)]
    )
    return wide.select(F.inline(entries)).orderBy(F.desc("nulls"), F.asc("column")).limit(k)


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Rows per non-null rating, ascending; out-of-range ratings included."""
    return (
        reviews.where(F.col("star_rating").isNotNull())
        .groupBy("star_rating")
        .agg(F.count(F.lit(1)).alias("reviews"))
        .orderBy("star_rating")
    )


def _share(counts: DataFrame, key: str, digits: int) -> DataFrame:
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(key, F.round(F.col("n") / total, digits).alias("share")).orderBy(
        F.desc("share"), F.asc(key)
    )


def sentiment_share(reviews: DataFrame) -> DataFrame:
    """Share of each sentiment among all rows, largest first, 3 decimals."""
    counts = reviews.groupBy(sentiment("star_rating").alias("sentiment")).agg(F.count(F.lit(1)).alias("n"))
    return _share(counts, "sentiment", 3)


def verified_share(reviews: DataFrame) -> DataFrame:
    """Share of each exact verified flag value among rows that have one, 3 decimals."""
    counts = (
        reviews.where(F.col("verified_purchase").isNotNull())
        .groupBy("verified_purchase")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _share(counts, "verified_purchase", 3)


def length_histogram(reviews: DataFrame, max_length: int = 2000, bins: int = 60) -> DataFrame:
    """Rows per sentiment and equal-width length bin, for lengths below ``max_length``."""
    length = review_length("review_body")
    df = reviews.select(sentiment("star_rating").alias("sentiment"), length.alias("length")).where(
        F.col("length") < max_length
    )
    b = F.floor(F.col("length") * F.lit(bins) / F.lit(max_length)).cast("int")
    counts = df.groupBy("sentiment", b.alias("bin")).agg(F.count(F.lit(1)).alias("reviews"))
    return counts.select(
        "sentiment",
        "bin",
        (F.col("bin") * F.lit(float(max_length)) / F.lit(bins)).alias("lo"),
        ((F.col("bin") + 1) * F.lit(float(max_length)) / F.lit(bins)).alias("hi"),
        "reviews",
    ).orderBy("sentiment", "bin")


def sentiment_profile(reviews: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Rows, mean length, mean words and mean votes per sentiment (and optional keys), unrounded."""
    keys = [F.col(c) for c in (by or [])] + [sentiment("star_rating").alias("sentiment")]
    return reviews.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(review_length("review_body")).alias("mean_length"),
        F.avg(whitespace_word_count("review_body")).alias("mean_words"),
        F.avg("helpful_votes").alias("mean_helpful_votes"),
        F.avg("total_votes").alias("mean_total_votes"),
    )


def length_by_sentiment(reviews: DataFrame) -> DataFrame:
    """Mean length and word count per sentiment, 1 decimal."""
    p = sentiment_profile(reviews)
    return p.select(
        "sentiment", F.round("mean_length", 1).alias("mean_length"), F.round("mean_words", 1).alias("mean_words")
    ).orderBy("sentiment")


def votes_by_sentiment(reviews: DataFrame) -> DataFrame:
    """Mean helpful and total votes per sentiment, nulls skipped, 2 decimals."""
    p = reviews.groupBy(sentiment("star_rating").alias("sentiment")).agg(
        F.round(F.avg("helpful_votes"), 2).alias("mean_helpful_votes"),
        F.round(F.avg("total_votes"), 2).alias("mean_total_votes"),
    )
    return p.orderBy("sentiment")


def sentiment_length_and_votes(reviews: DataFrame) -> DataFrame:
    """Counts, mean length and words (1 decimal) and mean votes (2 decimals) per sentiment, one pass."""
    p = sentiment_profile(reviews)
    return p.select(
        "sentiment",
        "reviews",
        F.round("mean_length", 1).alias("mean_length"),
        F.round("mean_words", 1).alias("mean_words"),
        F.round("mean_helpful_votes", 2).alias("mean_helpful_votes"),
        F.round("mean_total_votes", 2).alias("mean_total_votes"),
    ).orderBy("sentiment")


def category_sentiment_profile(reviews: DataFrame) -> DataFrame:
    """Per exact product category and sentiment: rows, mean length and mean votes."""
    keys = [F.col("product_category"), sentiment("star_rating").alias("sentiment")]
    return reviews.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(review_length("review_body")).alias("mean_length"),
        F.avg("helpful_votes").alias("mean_helpful_votes"),
        F.avg("total_votes").alias("mean_total_votes"),
    )


def product_sentiment_summary(reviews: DataFrame) -> DataFrame:
    """Per product: rows, rated rows, mean rating and rows per sentiment.

    Only algebraic aggregates are used, so the hot products are combined
    map-side and each task ships one partial row per product.
    """
    s = sentiment("star_rating")
    return reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("star_rating").alias("rated"),
        F.avg("star_rating").alias("mean_rating"),
        F.count_if(s == F.lit("positive")).alias("positive"),
        F.count_if(s == F.lit("neutral")).alias("neutral"),
        F.count_if(s == F.lit("negative")).alias("negative"),
    )


def _null_aware_digest(cols: list[str]):
    """A 64-bit digest of several columns that tells a null from any value."""
    parts = []
    for c in cols:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def duplicate_review_ids(reviews: DataFrame) -> DataFrame:
    """Review ids with more than one row: copies, distinct rows and distinct vote pairs.

    Rows are compared through a null-aware 64-bit digest of all fifteen
    columns, so only the key and two small digests are shuffled, never the
    review text.
    """
    cols = [c for c in REVIEW_COLUMNS if c in reviews.columns]
    df = reviews.select(
        "review_id",
        _null_aware_digest(cols).alias("row_digest"),
        _null_aware_digest(["helpful_votes", "total_votes"]).alias("vote_digest"),
    )
    return (
        df.groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("row_digest").alias("distinct_rows"),
            F.count_distinct("vote_digest").alias("vote_versions"),
        )
        .where(F.col("copies") > 1)
    )


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: rows, distinct products, mean rating, sentiment counts and verified share.

    A few reviewers write very many reviews; the aggregates are algebraic
    (distinct products excepted), so their rows are combined map-side.
    """
    s = sentiment("star_rating")
    return reviews.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("product_id").alias("products"),
        F.avg("star_rating").alias("mean_rating"),
        F.count_if(s == F.lit("positive")).alias("positive"),
        F.count_if(s == F.lit("neutral")).alias("neutral"),
        F.count_if(s == F.lit("negative")).alias("negative"),
        F.avg(F.col("verified_purchase").eqNullSafe(F.lit("Y")).cast("double")).alias("verified_share"),
    )


def monthly_sentiment_trend(reviews: DataFrame) -> DataFrame:
    """Rows per review month and sentiment, with the sentiment's share of that month (3 decimals).

    Rows count in the month of their review date however late they arrive;
    a null date is a month of its own.
    """
    month = F.trunc("review_date", "month").alias("month")
    counts = reviews.groupBy(month, sentiment("star_rating").alias("sentiment")).agg(
        F.count(F.lit(1)).alias("reviews")
    )
    per_month = Window.partitionBy("month")
    return counts.select(
        "month", "sentiment", "reviews", F.round(F.col("reviews") / F.sum("reviews").over(per_month), 3).alias("share")
    )


def helpfulness_by_rating(reviews: DataFrame) -> DataFrame:
    """Per star rating (null a group of its own): rows, rows with votes, mean helpfulness of voted rows.

    Helpfulness is helpful_votes / total_votes over rows with total_votes above 0
    and a non-null helpful_votes; mean votes skip nulls.
    """
    voted = (F.col("total_votes") > 0) & F.col("helpful_votes").isNotNull()
    ratio = F.when(voted, F.col("helpful_votes").cast("double") / F.col("total_votes"))
    return reviews.groupBy("star_rating").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(voted).alias("voted"),
        F.avg(ratio).alias("mean_helpfulness"),
        F.avg("helpful_votes").alias("mean_helpful_votes"),
        F.avg("total_votes").alias("mean_total_votes"),
    )


def vine_sentiment_share(reviews: DataFrame) -> DataFrame:
    """Per product category, vine flag and sentiment: rows and their share of the (category, flag) group.

    Categories and flags are compared exactly; nulls are groups of their own.
    Shares are rounded half up to 3 decimals.
    """
    counts = reviews.groupBy("product_category", "vine", sentiment("star_rating").alias("sentiment")).agg(
        F.count(F.lit(1)).alias("reviews")
    )
    group = Window.partitionBy("product_category", "vine")
    return counts.withColumn("share", F.round(F.col("reviews") / F.sum("reviews").over(group), 3))


def category_rating_drift(reviews: DataFrame) -> DataFrame:
    """Per product category and review month: rated rows, mean rating and its gap to the category's mean.

    The category mean weights every rated row equally; it is taken over the
    monthly groups of the category, a small table.
    """
    month = F.trunc("review_date", "month").alias("month")
    g = reviews.groupBy("product_category", month).agg(
        F.count("star_rating").alias("rated"), F.sum("star_rating").alias("rating_sum")
    )
    category = Window.partitionBy("product_category")
    overall = F.sum("rating_sum").over(category) / F.sum("rated").over(category)
    mean = F.try_divide(F.col("rating_sum").cast("double"), F.col("rated"))
    return g.select(
        "product_category", "month", "rated", mean.alias("mean_rating"), overall.alias("category_mean"),
        (mean - overall).alias("difference"),
    )


def reviewer_duplicate_share(reviews: DataFrame) -> DataFrame:
    """Per reviewer: rows, distinct rows, distinct review ids and the share of rows that repeat an id.

    Rows are compared through the same null-aware digest as duplicate_review_ids.
    """
    cols = [c for c in REVIEW_COLUMNS if c in reviews.columns]
    df = reviews.select("customer_id", "review_id", _null_aware_digest(cols).alias("row_digest"))
    g = df.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("row_digest").alias("distinct_rows"),
        F.count_distinct("review_id").alias("distinct_ids"),
    )
    return g.withColumn("repeat_share", F.round((F.col("reviews") - F.col("distinct_ids")) / F.col("reviews"), 4))


def product_parent_rollup(reviews: DataFrame) -> DataFrame:
    """Per product family (product_parent; null a family of its own): products, rows, mean rating, sentiments.

    A family holding a hot product is large; every aggregate except the
    distinct product count is algebraic, and that count is planned as a
    two-level aggregate keyed by family and product.
    """
    s = sentiment("star_rating")
    return reviews.groupBy("product_parent").agg(
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("reviews"),
        F.avg("star_rating").alias("mean_rating"),
        F.count_if(s == F.lit("positive")).alias("positive"),
        F.count_if(s == F.lit("neutral")).alias("neutral"),
        F.count_if(s == F.lit("negative")).alias("negative"),
    )


def hot_key_share(reviews: DataFrame, total: int, k: int = 20) -> DataFrame:
    """The ``k`` largest products and product families: rank, rows, share and running share of all rows.

    Each level is a grouped count and a distributed top-k (ties by key, nulls
    first); the running share is a window over the ``k`` rows kept.
    """
    parts = []
    for level, key in (("product", "product_id"), ("family", "product_parent")):
        counts = reviews.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("reviews"))
        top = counts.orderBy(F.desc("reviews"), F.asc_nulls_first("key")).limit(k)
        order = Window.orderBy(F.desc("reviews"), F.asc_nulls_first("key"))
        parts.append(top.select(
            F.lit(level).alias("level"),
            F.row_number().over(order).alias("rank"),
            "key",
            "reviews",
            (F.col("reviews") / F.lit(float(total))).alias("share"),
            (F.sum("reviews").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
             / F.lit(float(total))).alias("running_share"),
        ))
    return parts[0].unionByName(parts[1])


def rating_by_length_decile(reviews: DataFrame, rel_error: float = 0.001) -> DataFrame:
    """Per decile of body length: its bounds, rows, mean rating and sentiment shares.

    Decile edges come from an approximate quantile pass (nine numbers, within
    ``rel_error`` in rank), then every row is bucketed by them. Equal edges
    merge deciles, so fewer than ten rows can come back.
    """
    lengths = reviews.select(review_length("review_body").cast("double").alias("length"),
                             "star_rating", sentiment("star_rating").alias("sentiment"))
    edges = lengths.approxQuantile("length", [i / 10 for i in range(1, 10)], rel_error)
    splits = [float("-inf"), *sorted(set(edges)), float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="length", outputCol="decile").transform(lengths)
    g = bucketed.groupBy("decile").agg(
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        F.count(F.lit(1)).alias("reviews"),
        F.avg("star_rating").alias("mean_rating"),
        F.avg((F.col("sentiment") == F.lit("positive")).cast("double")).alias("positive_share"),
        F.avg((F.col("sentiment") == F.lit("negative")).cast("double")).alias("negative_share"),
    )
    return g.select(F.col("decile").cast("int").alias("decile"), "min_length", "max_length", "reviews",
                    "mean_rating", "positive_share", "negative_share")
