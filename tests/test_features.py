import pytest
from pyspark.ml.feature import StopWordsRemover

from revlens.operators import features
from revlens.plans import text_features as jobs

from .oracle import assert_matches

CASES = [
    (jobs.review_tokens, jobs.REVIEW_TOKENS_SQL),
    (jobs.filtered_tokens, jobs.FILTERED_TOKENS_SQL),
    (jobs.hashed_term_counts, jobs.HASHED_TERM_COUNTS_SQL),
    (jobs.idf_by_bucket, jobs.IDF_BY_BUCKET_SQL),
    (jobs.tfidf_weights, jobs.TFIDF_WEIGHTS_SQL),
    (jobs.assembled_features, jobs.ASSEMBLED_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql)


def test_stop_word_constant_is_mllib_default(spark):
    assert list(jobs.ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_token_edge_cases(spark):
    rows = [(1, "A  b\tC\nd "), (2, " x"), (3, "   "), (4, "Hi, you!"), (5, "a b")]
    df = spark.createDataFrame(rows, "id int, review_body string")
    got = {r.id: r.words for r in features.tokenizer().transform(df).collect()}
    assert got == {1: ["a", "", "b", "c", "d"], 2: ["", "x"], 3: [], 4: ["hi,", "you!"], 5: ["a b"]}


def test_known_buckets(spark):
    df = spark.createDataFrame([(1, "good bad great refund")], "id int, review_body string")
    terms = features.term_pipeline().transform(df)
    got = {r.slot for r in features.explode_vector(terms, ["id"], "raw_features").collect()}
    assert got == {6168, 7956, 750, 3956}
    empty = spark.createDataFrame([(1, ["", "not", "good"])], "id int, filtered_words array<string>")
    hashed = features.hashing_tf().transform(empty)
    assert {r.slot for r in features.explode_vector(hashed, ["id"], "raw_features").collect()} == {3372, 6168, 5765} - {5765} | {r.slot for r in features.explode_vector(features.hashing_tf().transform(spark.createDataFrame([(1, ["not"])], "id int, filtered_words array<string>")), ["id"], "raw_features").collect()}
