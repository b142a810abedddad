"""The exploratory report says what the single profiles say."""

import pytest
from pyspark.sql import functions as F

from revlens.operators import profile
from revlens.plans import dashboards


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_exploratory_report_equals_the_single_profiles(spark, request, which):
    tables = request.getfixturevalue(which)
    reviews = spark.read.parquet(f"{tables}/reviews.parquet")
    found = {(x.section, x.item, x.metric): x.value for x in dashboards.eda_report(spark, tables).collect()}
    single = {
        "columns": (profile.column_overview(reviews), F.col("column"), ["non_null", "rows"]),
        "missing_values": (profile.missing_values(reviews), F.col("column"), ["nulls"]),
        "ratings": (profile.rating_distribution(reviews), F.col("star_rating"), ["reviews"]),
        "sentiment_share": (profile.sentiment_share(reviews), F.col("sentiment"), ["share"]),
        "length_histogram": (profile.length_histogram(reviews), F.concat_ws(":", "sentiment", "bin"), ["lo", "hi", "reviews"]),
        "by_sentiment": (profile.sentiment_length_and_votes(reviews), F.col("sentiment"),
                         ["reviews", "mean_length", "mean_words", "mean_helpful_votes", "mean_total_votes"]),
        "verified_share": (profile.verified_share(reviews), F.col("verified_purchase"), ["share"]),
        "helpfulness_by_rating": (profile.helpfulness_by_rating(reviews), F.col("star_rating"), ["reviews", "voted", "mean_helpfulness"]),
    }
    expected = {}
    for section, (table, item, metrics) in single.items():
        for row in table.withColumn("item", item.cast("string")).collect():
            expected |= {(section, row["item"], x): row[x] for x in metrics}
    own = {k: v for k, v in found.items() if k[0] != "largest_keys"}
    assert set(own) == set(expected) and len(own) < len(found)
    assert all(own[k] == pytest.approx(expected[k], abs=1e-9) for k in own)
