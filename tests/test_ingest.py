import pytest

from revlens.plans import ingest

from .oracle import assert_matches

CASES = [
    (ingest.ingest_reviews_raw, ingest.INGEST_REVIEWS_RAW_SQL),
    (ingest.ingest_rejected_lines, ingest.INGEST_REJECTED_LINES_SQL),
    (ingest.ingest_file_summary, ingest.INGEST_FILE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_matches(job(spark, tables), tables, sql)


def test_only_one_trailing_return_is_removed_and_numbers_hold_no_line_break(spark):
    from pyspark.sql import functions as F

    from revlens.schema import REVIEW_COLUMNS
    from revlens.sources.review_files import classify_lines

    def line(**own):
        return "\t".join(own.get(x, "2015-01-01" if x == "review_date" else "1") for x in REVIEW_COLUMNS)

    # Deliberately broken lines, made up for this test.
    lines = [line() + "\r", line() + "\r\r", "\r\r", line(star_rating="5\n")]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_no int, line string")
    kinds = [x.kind for x in classify_lines(rows).orderBy(F.col("line_no")).collect()]
    assert kinds == ["record", "rejected", "rejected", "rejected"]


def test_merged_reviews_keep_the_record_with_the_most_votes(spark, scratch_dir):
    from revlens.schema import REVIEW_COLUMNS, REVIEW_HEADER, REVIEW_SCHEMA
    from revlens.sources.review_files import quarantine

    def record(review_id, total, helpful, body):
        own = {"review_id": review_id, "total_votes": total, "helpful_votes": helpful, "review_body": body, "star_rating": 5}
        return tuple(own.get(x) for x in REVIEW_COLUMNS)

    def lines(rows):
        texts = ["\t".join("" if x is None else str(x) for x in row) for row in rows]
        return spark.createDataFrame(list(enumerate([REVIEW_HEADER, *texts, "broken\tline"])), "line_no long, line string").selectExpr("'a.tsv' file_name", "*")

    # Reviews made up for this test.
    old = spark.createDataFrame([record("a", 3, 1, "old"), record("a", 3, 1, "old"), record("b", None, None, "old"), record("c", 9, 9, "old")], REVIEW_SCHEMA)
    new = [record("a", 3, 2, "new"), record("b", 0, 0, "new"), record("c", 8, 9, "new"), record("d", None, 4, "new"), record(None, 7, 7, "new")]
    ingest.merge_reviews(old, lines(new), f"{scratch_dir}/once")
    once = spark.read.parquet(f"{scratch_dir}/once/reviews")
    assert {(x.review_id, x.total_votes, x.helpful_votes, x.review_body) for x in once.collect()} == {
        ("a", 3, 2, "new"), ("b", 0, 0, "new"), ("c", 9, 9, "old"), ("d", None, 4, "new")}
    assert sorted(x.reason for x in quarantine(spark, f"{scratch_dir}/once/lines").collect()) == ["field_count", "missing_id"]
    ingest.merge_reviews(once, lines(new[::-1]), f"{scratch_dir}/again")
    again = spark.read.parquet(f"{scratch_dir}/again/reviews")
    assert again.count() == 4 and again.exceptAll(once).count() == 0


def test_merged_reviews_of_a_table_folder(spark, sf001):
    found = ingest.merge_review_files(spark, sf001)
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet").select("review_id")
    new = ingest.ingest_reviews_raw(spark, sf001).where("review_id is not null").select("review_id")
    assert found.count() == reviews.union(new).distinct().count()
