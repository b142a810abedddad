"""Repeated word windows, whitening and ranked search against plain versions, on small made-up rows with odd ones among them."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from revlens.llm import ranked_search, repeated_windows, whitening

WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha") for b in ("lan", "mer", "nis", "pol", "rut", "sav", "tek")]
SCHEMA = "doc_id long, text string, row long, anchor string, term string, shard int"


def prose(seed, words=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


def texts():
    """Copies, shared passages, repetition inside one text, short, empty, null, very long and oddly spaced texts."""
    shared = prose(1, 30)
    rows = [prose(2), f"{prose(3, 25)} {shared} {prose(4, 25)}", f"{shared}\n{prose(5, 9)}", prose(2), prose(2).upper(), None, "", " \n\t", "one", shared[:-3]]
    rows += ["again " * 70, prose(6, 30_000) + " " + shared, "é🙂 " + shared.replace(" ", " \r\n ") + " ", prose(7, 19), prose(7, 20), prose(7, 20)]
    return dict(enumerate(rows, 1))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 7, "x", None, 1) for i, t in texts().items()], SCHEMA)


def plain_windows(rows):
    seen, found = set(), {}
    for doc, text in sorted(rows.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        found[doc] = (len(words), sum(gone), " ".join(x for x, y in zip(words, gone) if not y))
    return found


@pytest.mark.parametrize("frequent", [500, 1])
def test_repeated_windows(docs, monkeypatch, frequent):
    monkeypatch.setattr(repeated_windows, "FREQUENT", frequent)
    found = {x.doc_id: (x.n_words, x.n_removed, x.kept) for x in repeated_windows.without_repeated_windows(docs).collect()}
    assert found == plain_windows(texts()) and any(x[1] for x in found.values())
    assert repeated_windows.without_repeated_windows(docs.limit(0)).count() == 0


def test_repeated_rows_count_as_one_document_and_rows_without_an_id_stay(spark):
    rows = [(1, prose(1)), (1, prose(1)), (2, prose(1)), (None, prose(1)), (None, None)]
    found = repeated_windows.without_repeated_windows(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x.doc_id or 0, x.n_words, x.n_removed) for x in found) == [(0, 0, 0), (0, 60, 0), (1, 60, 0), (1, 60, 0), (2, 60, 60)]


def test_repeated_windows_of_a_table_folder(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = {x.doc_id: x.kept_sha256 for x in repeated_windows.repeated_word_windows(spark, scratch_dir).collect()}
    assert found == {i: hashlib.sha256(x[2].encode()).hexdigest() for i, x in plain_windows(texts()).items()}


def test_backward_search_finds_the_first_place_of_each_window():
    pick = np.random.default_rng(2)
    rows = [pick.integers(0, 3, size).astype(np.uint64) for size in pick.integers(20, 33, 40)]
    rows += [rows[3], np.concatenate([rows[5][2:], rows[6][:2]])]
    sizes, order = np.array([len(x) for x in rows]), pick.permutation(sum(map(len, rows)))
    starts = np.cumsum(sizes) - sizes
    first: dict[bytes, int] = {}
    for row, start in zip(rows, starts):
        for k in range(len(row) - 19):
            first[row[k : k + 20].tobytes()] = min(order[start + k], first.get(row[k : k + 20].tobytes(), len(order)))
    index = repeated_windows.WordIndex(np.concatenate(rows), starts, order)
    found = list(zip(*index.first_places(starts + np.arange(len(rows)), sizes)))
    assert len(found) == (sizes - 19).sum() and all(first[rows[i][k : k + 20].tobytes()] == place for i, k, place in found)


def test_whitened_vectors_equal_a_dense_solution(spark):
    pick = np.random.default_rng(5)
    rows = pick.normal(size=(60, 7)) * [3, 1, 2, 0.5, 1, 0.1, 0]
    odd = [(90, None), (91, [1.0, None]), (92, [float("nan")] * 7), (93, [float("inf")] * 7), (94, rows[0].tolist()), (None, rows[1].tolist()), (95, [1.0, 2.0])]
    table = spark.createDataFrame([*((i, x.tolist()) for i, x in enumerate(rows)), *odd], "vec_id long, embedding array<double>")
    steps = np.floor(256 * np.vstack([rows, [1.0, 2.0, 0, 0, 0, 0, 0]])).astype(np.int64)
    n, sums = len(steps), steps.sum(axis=0)
    centred = steps - sums / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    vectors = whitening.whole_numbers(table)
    found = whitening.whiten(vectors, whitening.fit_whitening(vectors)).collect()
    assert len(found) == 4 * (n + 2)
    for x in found:
        k = {94: 0, None: 1, 95: n - 1}.get(x.vec_id, x.vec_id)
        expected = centred[k] @ directions[:, -x.component] / math.sqrt(variances[-x.component])
        assert abs(abs(x.whitened) - abs(expected)) < 1e-9 and x.n == n and x.deviation == ((n * steps[k] - sums) ** 2).sum()
        assert abs(x.explained - variances[-x.component] / variances.sum()) < 1e-12 and x.identity_error < 1e-9


def test_whitening_with_equal_or_without_variances(spark):
    square = [[1.0, 0.0, 0.0], [-1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, -1.0, 0.0]]
    for rows, components in ((square, 2), ([[1.0, 2.0]] * 3, 0), ([], 0), ([[]], 0)):
        vectors = whitening.whole_numbers(spark.createDataFrame([(i, x) for i, x in enumerate(rows)], "vec_id long, embedding array<float>"))
        found = whitening.whiten(vectors, whitening.fit_whitening(vectors)).collect()
        assert len(found) == components * len(rows) and all(abs(x.explained - 0.5) < 1e-9 and x.identity_error < 1e-9 for x in found)


def plain_ranks(rows, queries, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = [(i, Counter(terms(t))) for i, t in rows]
    n, total = sum(bool(x) for _, x in held), sum(sum(x.values()) for _, x in held)
    often = Counter(t for _, x in held for t in x)
    found = set()
    for item, text in queries:
        scores = []
        for i, x in held:
            damping = 10 + 90 * sum(x.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * often[t] + 1))) * (10**9 * x[t] // (1000 * x[t] + 8 * damping)) for t in set(terms(text)) if x[t])
            scores.append((-score, i))
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)}
    return found


@pytest.mark.parametrize("entries,query_bytes", [(1 << 22, 1 << 24), (300, 200)])
def test_ranked_search(spark, docs, monkeypatch, entries, query_bytes):
    monkeypatch.setattr(ranked_search, "SHARD_ENTRIES", entries)
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    rows = [*texts().items(), *((i, prose(i, 5 + i % 40)) for i in range(100, 500)), (100, prose(8)), (501, "Éa b_1"), (502, "éa")]
    queries = [(1, prose(1, 30)), (2, "tek: HALAN, baLAN?"), (3, None), (4, ""), (5, "unknown"), (6, prose(9, 5000)), (7, "Éa 1")]
    table = spark.createDataFrame([*rows, (None, prose(1))], "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame([(i, t, "x") for i, t in queries], "item_id long, text string, term string")
    index = ranked_search.index_documents(table)
    assert {tuple(x) for x in ranked_search.search(index, asked).collect()} == plain_ranks(rows, queries, 10)
    assert ranked_search.search(index, asked.limit(0)).count() == 0
    assert ranked_search.search(ranked_search.index_documents(docs.limit(0)), asked).count() == 0


def test_blocks_of_numbers_come_back():
    values = np.array([0, 255, 256, 70_000, 1, 2, 1 << 40, 3])
    assert [ranked_search.unpack(x.as_py()).tolist() for x in ranked_search.pack(values, np.array([0, 2, 4, 6]))] == [[0, 255], [256, 70_000], [1, 2], [1 << 40, 3]]
