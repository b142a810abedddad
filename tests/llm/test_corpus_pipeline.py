"""Stages of the corpus pipeline on made-up rows, repeated and missing ones among them."""

import random

import corpus_pipeline


def prose(seed, words=60):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(500)}" for _ in range(words))


def test_stages_keep_one_copy_and_all_clean_documents(spark):
    base = prose(1)
    rows = [(1, base), (1, base), (2, base + " more"), (3, prose(3)), (3, prose(3)), (4, None), (5, ""), (None, prose(6)), (None, prose(6))]
    docs = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in rows], "doc_id long, text string, n_chars long, dedup_id string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(x.doc_id or 0 for x in kept.collect()) == [0, 0, 1, 3, 4, 5]

    lines = docs.limit(0).union(spark.createDataFrame(
        [(1, prose(7) + "\n" + prose(8), 0, "x"), (2, prose(8), 0, "x"), (3, prose(8) + "\n" + prose(9), 0, "x"), (4, None, 0, "x"), (5, "", 0, "x")], docs.schema))
    cleaned = corpus_pipeline.drop_repeated_lines(spark, lines, "")
    assert cleaned.columns == docs.columns
    assert {x.doc_id: (x.text, x.n_chars) for x in cleaned.collect()} == {
        1: (prose(7) + "\n" + prose(8), len(prose(7) + prose(8)) + 1), 3: (prose(9), len(prose(9))), 4: (None, None), 5: ("", 0)}
