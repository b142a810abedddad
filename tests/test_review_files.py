"""Review line parsing in both dialects on made-up review files."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revlens.schema import REVIEW_HEADER
from revlens.sources import review_files

from .quoted_oracle import expected_rows


def _row(body, rating="5", date="2015-01-02", rid="R1"):
    fields = ["US", "C1", rid, "P1", "G1", "Item", "Books", rating, "1", "2", "N", "Y", "Head", body, date]
    return "\t".join(fields)


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_raw_dialect_keeps_quotes_and_rejects_bad_lines(spark):
    # Made-up review file with bad values, repeated headers and blank lines.
    lines = [
        REVIEW_HEADER,
        _row('"say ""hi"""', rid="R1"),
        _row("NA", rid="R2") + "\r",
        "",
        "\r",
        REVIEW_HEADER,
        _row("ok", rating="4 stars", rid="R3"),
        _row("ok", date="2013-02-30", rid="R4"),
        _row("ok", rid="R5") + "\textra",
        _row("", rating="", date="", rid="R6"),
    ]
    df = _lines(spark, {"f.tsv": lines})
    kept = {r.review_id: r for r in review_files.parse_review_lines(df).collect()}
    assert set(kept) == {"R1", "R2", "R6"}
    assert kept["R1"].review_body == '"say ""hi"""'
    assert kept["R2"].review_body == "NA" and kept["R2"].review_date == datetime.date(2015, 1, 2)
    assert kept["R6"].review_body is None and kept["R6"].star_rating is None and kept["R6"].review_date is None
    rejected = {r.line_no: r.reason for r in review_files.rejected_review_lines(df).collect()}
    assert rejected == {7: "bad_integer", 8: "bad_date", 9: "field_count"}


def test_quoted_dialect_joins_lines_and_unescapes(spark):
    # Made-up review file exercising quoting across lines.
    lines = [
        REVIEW_HEADER,
        _row('"say ""hi"""', rid="R1"),
        _row('"first line', rid="R2").split("\t2015")[0],
        'second line"\t2015-01-03',
        _row('quote "in" middle', rid="R3"),
        _row('""', rid="R4"),
        "",
        _row('"closed"then text', rid="R5"),
        _row('"never closed', rid="R6"),
        _row("lost", rid="R7"),
    ]
    df = _lines(spark, {"g.tsv": lines})
    kept = {r.review_id: r for r in review_files.parse_quoted_review_lines(df).collect()}
    assert set(kept) == {"R1", "R2", "R3", "R4", "R5"}
    assert kept["R1"].review_body == 'say "hi"'
    assert kept["R2"].review_body == "first line\nsecond line"
    assert kept["R2"].review_date == datetime.date(2015, 1, 3)
    assert kept["R3"].review_body == 'quote "in" middle'
    assert kept["R4"].review_body is None
    assert kept["R5"].review_body == "closedthen text"


def test_quoted_state_is_per_file(spark):
    # Made-up files: an unclosed quote in one file must not affect the other.
    files = {
        "a.tsv": [REVIEW_HEADER, _row('"open', rid="A1")],
        "b.tsv": [REVIEW_HEADER, _row("fine", rid="B1")],
    }
    kept = [r.review_id for r in review_files.parse_quoted_review_lines(_lines(spark, files)).collect()]
    assert kept == ["B1"]


# Made-up field values chosen to stress quoting: quotes at the start, doubled, mid-text and unclosed,
# tabs and newlines inside quotes, empty fields, bad numbers and dates.
_PIECES = ['"', '""', "a", "b c", "\t", "\n", "5", "-3", "x", "2015-01-02", "2015-02-30", "NA", " ", "\r"]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.lists(st.sampled_from(_PIECES), max_size=4), min_size=1, max_size=6),
                min_size=1, max_size=8))
def test_quoted_parser_matches_brute_force_on_random_files(spark, files):
    lines = []
    for f, records in enumerate(files):
        text_lines = [REVIEW_HEADER]
        for pieces in records:
            body = "".join(pieces)
            text_lines += _row(body, rid=f"R{f}x{len(text_lines)}").split("\n")
        for i, line in enumerate(text_lines):
            lines.append((f"file{f}.tsv", i + 1, line))
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = sorted((tuple(r) for r in review_files.parse_quoted_review_lines(df, chunk_lines=2).collect()), key=str)
    exp = sorted(expected_rows(df.collect()), key=str)
    assert got == exp


def test_line_numbers_survive_many_splits_per_file(spark, scratch_dir):
    # Made-up files of numbered lines, read with small splits so each file spans many tasks.
    for f in range(3):
        with open(f"{scratch_dir}/part{f}.tsv", "w", encoding="utf-8") as out:
            for i in range(1, 4001):
                out.write(f"file{f} line {i} é\r\n" if i % 7 else f"file{f} line {i}\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        lines = review_files.read_review_lines(spark, scratch_dir)
        assert lines.rdd.getNumPartitions() > 3
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(rows) == 12000
    for r in rows:
        name, word, number = r.line.rstrip("\r").split(" ")[:3]
        assert r.file_name.endswith(f"/part{name[-1]}.tsv") and int(number) == r.line_no
