import pytest

from revlens.plans import profiling as jobs

from .oracle import assert_matches

CASES = [
    (jobs.sentiment_labels, jobs.SENTIMENT_LABELS_SQL),
    (jobs.review_text_measures, jobs.REVIEW_TEXT_MEASURES_SQL),
    (jobs.trainable_reviews, jobs.TRAINABLE_REVIEWS_SQL),
    (jobs.binary_targets, jobs.BINARY_TARGETS_SQL),
    (jobs.rating_targets, jobs.RATING_TARGETS_SQL),
    (jobs.sentiment_class_index, jobs.SENTIMENT_CLASS_INDEX_SQL),
    (jobs.sample_reviews, jobs.SAMPLE_REVIEWS_SQL),
    (jobs.train_test_split, jobs.TRAIN_TEST_SPLIT_SQL),
    (jobs.class_weights, jobs.CLASS_WEIGHTS_SQL),
    (jobs.data_funnel, jobs.DATA_FUNNEL_SQL),
    (jobs.column_overview, jobs.COLUMN_OVERVIEW_SQL),
    (jobs.review_preview, jobs.REVIEW_PREVIEW_SQL),
    (jobs.missing_values, jobs.MISSING_VALUES_SQL),
    (jobs.rating_distribution, jobs.RATING_DISTRIBUTION_SQL),
    (jobs.sentiment_share, jobs.SENTIMENT_SHARE_SQL),
    (jobs.verified_share, jobs.VERIFIED_SHARE_SQL),
    (jobs.length_histogram, jobs.LENGTH_HISTOGRAM_SQL),
    (jobs.length_by_sentiment, jobs.LENGTH_BY_SENTIMENT_SQL),
    (jobs.votes_by_sentiment, jobs.VOTES_BY_SENTIMENT_SQL),
    (jobs.sentiment_length_and_votes, jobs.SENTIMENT_LENGTH_AND_VOTES_SQL),
    (jobs.category_sentiment_profile, jobs.CATEGORY_SENTIMENT_PROFILE_SQL),
    (jobs.product_sentiment_summary, jobs.PRODUCT_SENTIMENT_SUMMARY_SQL),
    (jobs.duplicate_review_ids, jobs.DUPLICATE_REVIEW_IDS_SQL),
    (jobs.reviewer_activity, jobs.REVIEWER_ACTIVITY_SQL),
    (jobs.monthly_sentiment_trend, jobs.MONTHLY_SENTIMENT_TREND_SQL),
    (jobs.helpfulness_by_rating, jobs.HELPFULNESS_BY_RATING_SQL),
    (jobs.vine_sentiment_share, jobs.VINE_SENTIMENT_SHARE_SQL),
    (jobs.category_rating_drift, jobs.CATEGORY_RATING_DRIFT_SQL),
    (jobs.reviewer_duplicate_share, jobs.REVIEWER_DUPLICATE_SHARE_SQL),
    (jobs.product_parent_rollup, jobs.PRODUCT_PARENT_ROLLUP_SQL),
    (jobs.hot_product_share, jobs.HOT_PRODUCT_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql)


def test_length_deciles_cover_every_row_in_order(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    rows = sorted(jobs.rating_by_length_decile(spark, sf001).collect(), key=lambda r: r.decile)
    assert sum(r.reviews for r in rows) == reviews.count()
    assert all(a.max_length <= b.min_length for a, b in zip(rows, rows[1:]))
    assert 5 <= len(rows) <= 10
    big = max(rows, key=lambda r: r.reviews)
    assert big.reviews <= 0.2 * reviews.count() or big.min_length == big.max_length
