import pytest

from revlens.plans import model_quality, record_quality
from revlens.schema import REVIEW_SCHEMA

from .oracle import assert_matches

CASES = [
    (record_quality.late_review_share, record_quality.LATE_REVIEW_SHARE_SQL),
    (record_quality.review_text_quality, record_quality.REVIEW_TEXT_QUALITY_SQL),
    (model_quality.model_calibration, model_quality.MODEL_CALIBRATION_SQL),
    (model_quality.prediction_errors_by_slice, model_quality.PREDICTION_ERRORS_BY_SLICE_SQL),
    (model_quality.run_metric_changes, model_quality.RUN_METRIC_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql)


def _review(**values):
    return tuple(values.get(x) for x in REVIEW_SCHEMA.names)


def test_latest_crawl_keeps_one_whole_row(spark):
    rows = [_review(review_id="a", total_votes=3, helpful_votes=1, vine="N"), _review(review_id="a", total_votes=3, helpful_votes=2),
            _review(review_id="a", helpful_votes=9, vine="Y"), _review(review_id="b"), _review(review_id="b")]
    clean = record_quality.latest_crawl(spark.createDataFrame(rows, REVIEW_SCHEMA))
    assert clean.schema.names == REVIEW_SCHEMA.names
    assert sorted(map(tuple, clean.collect())) == [rows[1], rows[3]]
    assert record_quality.latest_crawl(clean).exceptAll(clean).count() == 0


def test_current_reviews_are_one_row_per_id(spark, odd):
    reviews = spark.read.parquet(f"{odd}/reviews.parquet")
    clean = record_quality.current_reviews(spark, odd)
    assert clean.count() == reviews.select("review_id").distinct().count()
    assert clean.exceptAll(reviews.distinct()).count() == 0


def test_words_behind_features(spark, sf0001):
    found = {x.word: x for x in model_quality.words_behind_features(spark, sf0001).collect()}
    reviews = spark.read.parquet(f"{sf0001}/reviews.parquet").where("review_body != '' and star_rating is not null").collect()
    for word in ("good", "great", "broke"):
        stars = [x.star_rating for x in reviews if word in x.review_body.lower().split()]
        if stars:
            row = found[word]
            assert (row.reviews, row.positive_reviews, row.negative_reviews) == (len(stars), sum(s >= 4 for s in stars), sum(s <= 2 for s in stars))
    assert "the" not in found and all(x.feature.startswith("tfidf_hash_") for x in found.values())
    assert "good" not in found or found["good"].feature == "tfidf_hash_6168"
