"""Column expressions on made-up edge rows."""

import pytest
from pyspark.sql import functions as F

from revlens.functions import (
    display_class,
    helpfulness_ratio,
    is_trainable,
    is_verified,
    review_length,
    sentiment,
    space_word_count,
    unit_hash,
    whitespace_word_count,
)


def test_text_measures(spark):
    rows = [("A  b\tC\nd ",), (" x",), ("   ",), ("Hi, you!",), ("a b",), (None,), ("",)]
    df = spark.createDataFrame(rows, "t string")
    got = df.select(review_length("t"), space_word_count("t"), whitespace_word_count("t")).collect()
    assert [tuple(r) for r in got] == [(9, 4, 4), (2, 2, 1), (3, 4, 0), (8, 2, 2), (3, 1, 2), (0, None, 0), (0, 1, 0)]


def test_length_counts_code_points(spark):
    df = spark.createDataFrame([("é😀",)], "t string")
    assert df.select(review_length("t")).first()[0] == 2


def test_sentiment_of_every_rating(spark):
    df = spark.createDataFrame([(r,) for r in [0, 1, 2, 3, 4, 5, 6, None]], "r int")
    got = [r[0] for r in df.select(sentiment("r")).collect()]
    assert got == ["negative", "negative", "negative", "neutral", "positive", "positive", "positive", "neutral"]


def test_numeric_features(spark):
    rows = [(3, 4, "Y"), (5, 2, "y"), (0, 0, "N"), (1, None, None), (None, 4, "")]
    df = spark.createDataFrame(rows, "h int, t int, v string")
    got = df.select(helpfulness_ratio("h", "t"), is_verified("v")).collect()
    assert [tuple(r) for r in got] == [(0.75, 1.0), (2.5, 0.0), (0.0, 0.0), (0.0, 0.0), (0.0, 0.0)]


def test_trainable_keeps_spaces_and_na(spark):
    rows = [("   ", 3), ("NA", 5), ("", 5), (None, 5), ("ok", None)]
    df = spark.createDataFrame(rows, "b string, r int")
    assert [r[0] for r in df.select(is_trainable("b", "r")).collect()] == [True, True, False, False, False]


def test_unit_hash_is_uniform_and_keyed(spark):
    df = spark.range(20000).select(F.concat(F.lit("R"), F.col("id").cast("string")).alias("k"))
    u = df.select(unit_hash("k", 42, "sample").alias("u"), unit_hash("k", 42, "split").alias("v"))
    stats = u.agg(F.min("u"), F.max("u"), F.avg((F.col("u") < 0.3).cast("double")),
                  F.corr("u", "v")).first()
    assert 0.0 <= stats[0] and stats[1] < 1.0
    assert abs(stats[2] - 0.3) < 0.02
    assert abs(stats[3]) < 0.05


@pytest.mark.parametrize(
    "value,names,expected",
    [(0.0, None, "Negative"), (1.0, None, "Positive"), (2.0, None, None),
     (1.0, ["POSITIVE", "negative", "neutral"], "Negative"), (0.0, ["POSITIVE", "x"], "Positive"),
     (2.0, ["a", "b"], None), (1.0, "null", "1.0"), (None, ["a"], None)],
)
def test_display_class(spark, value, names, expected):
    if names is None:
        col = display_class(F.lit(value).cast("double"))
    elif names == "null":
        col = display_class(F.lit(value).cast("double"), F.lit(None).cast("array<string>"))
    else:
        col = display_class(F.lit(value).cast("double"), F.array(*[F.lit(n) for n in names]))
    assert spark.range(1).select(col).first()[0] == expected
