"""Each text operator against a plain version, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest

from revlens.llm import (
    decontamination, embedding_dedup, line_dedup, ngram_join, page_text, personal_data, pieces, repeated_text, token_files, toxicity)

WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "ha") for b in ("lan", "mer", "nis", "pol", "rut", "sav", "tek")]
SCHEMA = "doc_id long, text string, key string, id long, component_id string"


def prose(seed, words=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


def texts():
    """Copies, near copies, short, empty, null, very long and oddly spaced texts."""
    base = prose(1)
    near = base.split()
    near[7] = "changed"
    rows = [base, base, " ".join(near), base.upper(), prose(2), "", None, "  \n\t", "two words", "two  words", prose(3, 30_000), "É€ 🙂\r\n" + prose(2)]
    rows += [prose(4, 20) + "\n" + prose(5, 20), prose(6, 15) + "\n" + prose(5, 20) + " "]
    return dict(enumerate(rows, 1))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, 7, "x") for i, t in texts().items()], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def components(ids, links):
    found = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


@pytest.mark.parametrize("width,num,den", [(3, 90, 100), (5, 4, 5)])
def test_similar_documents(docs, none, width, num, den):
    sets = {}
    for i, text in texts().items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b])]
    found = {x.doc_id: (x.n_shingles, x.component_id, x.n_links) for x in ngram_join.similar_documents(docs, width, num, den).collect()}
    roots = components(sets, links)
    assert links and found == {i: (len(s), roots[i], sum(i in x for x in links)) for i, s in sets.items()}
    assert ngram_join.similar_documents(none).count() == 0


def test_thinned_postings_connect_the_same_documents():
    pick = np.random.default_rng(1)
    for size, keys in ((0, 1), (1, 1), (300, 250), (300, 40)):
        rows = pick.integers(0, keys, size), pick.integers(1, 60, size)
        thin = ngram_join.thin_postings(*rows)
        found = []
        for key, ids in (rows, thin):
            links = [(a, b) for k in np.unique(key) for a, b in zip(ids[key == k], ids[key == k][1:])]
            found.append(components(range(1, 60), links))
        assert found[0] == found[1]
    copies = ngram_join.thin_postings(np.tile(np.arange(100), 50), np.repeat(np.arange(50), 100))
    assert len(copies[0]) == 100 + 50


def test_sets_that_link_share_a_selective_key():
    pick = np.random.default_rng(2)
    classes = np.zeros(1 << ngram_join.COUNTER_BITS, np.uint8)
    for num, den in ((90, 100), (4, 5), (19, 20)):
        for size in (*range(den // (den - num), 40), 300):
            own = np.unique(pick.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2))
            for gone in range(size * (den - num) // den + 1):
                new = pick.integers(0, 1 << 63, size).astype(np.uint64)
                common = size - gone
                more = common * den // num - size
                if more >= 0 and gone + more:
                    other = np.unique(np.concatenate([pick.permutation(own)[gone:], new[:more]]))
                    keys = [ngram_join.selective_keys(x, classes, num, den) for x in (own, other)]
                    assert len(np.intersect1d(*keys)), (num, den, size, gone, more)


def test_quoted_passages_do_not_chain_documents_together(spark):
    def passage(seed, words):
        pick = random.Random(seed)
        return " ".join(str(pick.randrange(10**9)) for _ in range(words))

    # Made up for the test: each document quotes one passage of the document before it and one of the next.
    rows = [(i, " ".join([passage(f"own {i}", 200), passage(i, 120), passage(i + 1, 120)])) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, rows[0][1] + " more")], "doc_id long, text string")
    classes = spark.sparkContext.broadcast(ngram_join._frequency_classes(docs, 3))
    found = {x.id: x.component_id for x in ngram_join.candidate_clusters(docs, 3, classes, 90, 100).collect()}
    assert found[0] == found[300]
    assert max(list(found.values()).count(x) for x in set(found.values())) < 50
    assert [x.doc_id for x in ngram_join.similar_documents(docs, 3, 90, 100).where("n_links > 0").orderBy("doc_id").collect()] == [0, 300]


def test_repeated_lines_go_and_come_back(spark, docs, none):
    def kept(rows, index=None):
        return {x.doc_id: x.text for x in line_dedup.without_repeated_lines(rows, index).collect()}

    cleaned = kept(docs)
    assert cleaned[2] == cleaned[4] == "" and cleaned[7] is None and cleaned[14] == prose(6, 15)
    assert cleaned[13] == texts()[13] and cleaned[9] == "two words"
    index = line_dedup.add_documents(None, docs.where("doc_id < 13"))
    index = line_dedup.add_documents(index, docs.where("doc_id >= 13"))
    assert kept(docs, index) == cleaned
    index = line_dedup.remove_documents(index, docs.where("doc_id = 13"))
    assert kept(docs.where("doc_id = 14"), index)[14] == texts()[14]
    assert kept(none) == {}


def test_cuckoo_filter_deletes_what_it_holds():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 3000)
    held = line_dedup.CuckooFilter.of(keys)
    assert held.contains(keys).all() and held.contains(keys + 1).mean() < 0.01
    for key in keys[:1500].tolist():
        held.remove(key)
    assert held.contains(keys[1500:]).all() and held.contains(keys[:1500]).mean() < 0.01


def test_filters_of_one_shard_stay_small():
    lines = [line_dedup.line_key(f"line number {k}") for k in range(400_000)]
    keys = np.array([x for x, tail in lines if tail % line_dedup.SHARDS == 3])
    held = line_dedup.CuckooFilter.of(keys)
    assert held.contains(keys).all() and held.table.nbytes < 5 * len(keys)


def test_repeated_lines_equal_a_plain_version_whatever_the_columns_are_called(spark):
    pick = random.Random(8)
    lines = ["", "short", "  Padded line here\t", "padded LINE here", *(prose(k, 4) for k in range(12))]
    rows = [(pick.randrange(40), "\n".join(pick.choice(lines) for _ in range(pick.randrange(6)))) for _ in range(60)] + [(None, lines[4]), (41, None)]
    held = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else []:
            held.setdefault(line.strip(" \t\n\x0b\x0c\r").lower(), set()).add(doc_id)

    def kept(doc_id, text):
        own = [x for x in text.split("\n") if len(key := x.strip(" \t\n\x0b\x0c\r").lower()) < 10 or doc_id is None or min(held[key]) == doc_id]
        return "\n".join(own)

    names = ["dedup_id", "dedup_lines", "row", "n_lines", "drop", "key", "shard"]
    table = spark.createDataFrame([(*x, *range(len(names))) for x in rows], "doc_id long, text string, " + ", ".join(f"{x} long" for x in names))
    found = line_dedup.without_repeated_lines(table)
    assert found.columns == table.columns
    order = lambda x: (x[0] is None, x[0] or 0, x[1] or "")
    assert sorted(((x.doc_id, x.text) for x in found.collect()), key=order) == sorted(((i, t if t is None else kept(i, t)) for i, t in rows), key=order)


def test_repeated_passages(docs, none):
    data = {i: (t or "").encode() for i, t in texts().items()}
    seen: dict[bytes, int] = {}
    for text in data.values():
        for k in range(len(text) - 199):
            seen[text[k : k + 200]] = seen.get(text[k : k + 200], 0) + 1
    for row in repeated_text.without_repeats(docs).collect():
        text = data[row.doc_id]
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 199):
            if seen[text[k : k + 200]] > 1:
                gone[k : k + 200] = True
        assert bytes(row.kept) == bytes(np.frombuffer(text, np.uint8)[~gone]) and row.n_removed == gone.sum()
    assert repeated_text.without_repeats(none).count() == 0


def test_repeated_passages_in_texts_without_an_id_stay(spark):
    rows = spark.createDataFrame([(1, prose(1)), (None, prose(1)), (None, None)], "doc_id long, text string")
    found = sorted((x.doc_id or 0, x.n_bytes, x.n_removed) for x in repeated_text.without_repeats(rows).collect())
    assert found == [(0, 0, 0), (0, len(prose(1)), 0), (1, len(prose(1)), 0)]


def test_repeated_passages_where_ids_repeat(spark):
    shared = prose(1)
    rows = [(1, shared + " one"), (1, prose(2)), (1, prose(3, 90) + " " + shared), (2, prose(4)), (2, prose(4)), (3, prose(5)), (3, None)]
    found = repeated_text.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x.doc_id, x.n_bytes, x.n_removed) for x in found) == sorted(
        (i, len(t or ""), len(shared) if shared in (t or "") else len(t) if t == prose(4) else 0) for i, t in rows)


def test_deep_shallow_order():
    pick = random.Random(3)
    rows = [bytes(pick.choice(b"ab") for _ in range(pick.randrange(70))) for _ in range(400)] + [b"a" * 60] * 40 + [b"a" * 61, b""]
    order, shared = repeated_text.deep_shallow_sort(rows)
    found = [rows[i] for i in order]
    assert found == sorted(rows)
    assert all(c == len(os.path.commonprefix([a, b])) for a, b, c in zip(found, found[1:], shared[1:]))


def test_similar_vectors(spark):
    pick = np.random.default_rng(5)
    rows = [pick.normal(size=16) for _ in range(40)]
    rows += [rows[0] + 0.08 * pick.normal(size=16) * k for k in range(12)] + [rows[1] * 3, rows[1]]
    vectors = {i: x.tolist() for i, x in enumerate(rows)} | {90: None, 91: [], 92: [0.0] * 16, 93: [1.0, None], 94: [float("nan")] * 16, 95: [1.0, 2.0]}
    unit = np.stack(rows) / np.linalg.norm(rows, axis=1)[:, None]
    links = [(a, b) for a, b in combinations(range(len(rows)), 2) if unit[a] @ unit[b] >= 0.95]
    table = spark.createDataFrame([(i, x, "x") for i, x in vectors.items()], "vec_id long, embedding array<double>, id string")
    roots = components(vectors, links)
    found = {x.vec_id: (x.n_links, x.component_id, x.kept) for x in embedding_dedup.similar_vectors(table).collect()}
    assert links and found == {i: (sum(i in x for x in links), roots[i], roots[i] == i) for i in vectors}
    assert embedding_dedup.similar_vectors(table.limit(0)).count() == 0


def test_pieces_equal_the_library_and_decode(docs, none):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = pieces.PieceEncoder(model).library
    encoded = pieces.encode_documents(docs, model)
    assert {x.doc_id: x.ids for x in encoded.collect()} == {i: library.encode(t or "") for i, t in texts().items()}
    assert {x.doc_id: x.text for x in pieces.decode_documents(encoded, model).collect()} == {i: t or "" for i, t in texts().items()}
    assert pieces.encode_documents(none, model).count() == 0


def test_pieces_of_every_document_give_its_text_back(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    found = {x.doc_id: x.decoded_md5 for x in pieces.document_pieces(spark, scratch_dir).collect()}
    assert found == {i: hashlib.md5((t or "").encode()).hexdigest() for i, t in texts().items()}


def test_token_files_round_trip(spark, docs, none, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, start = Tokenizer.from_file(path), 0
    token_files.write_token_files(docs, path, f"{scratch_dir}/tokens")
    for row in token_files.read_token_files(spark, f"{scratch_dir}/tokens").orderBy("doc_id").collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == start and ids == library.encode(texts()[row.doc_id] or "", add_special_tokens=False).ids + [0]
        start += len(ids)
    token_files.write_token_files(none, path, f"{scratch_dir}/none")
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_oddly_spaced_texts_are_tokenized_as_by_the_library():
    words = token_files.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = ["", " ", "\n", "a\n", "a\n b", " a", "a ", "a b\n", "\na b", "x\ty", "a  b", "it's 'tis 12 34b", "b\x00 c", "a\u3000b", "a\x1cb c\x85d", prose(1)]
    library = [np.array(x.ids, "<u4").tobytes() for x in words.library.encode_batch(odd, add_special_tokens=False)]
    assert words.encode(odd) == words.encode(odd) == library and words.encode([]) == []


def test_toxicity_learns_held_out_labels(spark, none):
    rows = [(i, prose(i, 40) + (" wretched gulb" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(800)]
    table = spark.createDataFrame([*rows, (9001, None, None), (9002, "", None)], "doc_id long, text string, label int")
    model = toxicity.train(table, table.where("doc_id < 600").select("doc_id", "label"))
    found = {x.doc_id: x.score for x in toxicity.score_documents(table, model).collect()}
    assert len(found) == len(rows) + 2 and np.mean([(found[i] >= 0.5) == y for i, _, y in rows[600:]]) > 0.97
    assert toxicity.score_documents(none, toxicity.train(none, table.limit(0).select("doc_id", "label"))).count() == 0


def test_leaked_items_are_found_after_edits(spark, docs, none):
    item = prose(50, 30)
    edited = item.split()
    edited[10], edited[20] = "other", "words here"
    rows = [(1, prose(51) + " " + item + " " + prose(52)), (2, prose(53) + " " + " ".join(edited).upper().lower()), (3, prose(54, 400)), (4, None), (5, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, prose(60, 30)), (3, ""), (4, None)], "item_id long, text string")
    found = decontamination.leaked_items(table, items).collect()
    assert {(x.doc_id, x.item_id) for x in found} == {(1, 1), (2, 1)}
    first = next(x for x in found if x.doc_id == 1)
    assert (first.score, first.start_word, first.end_word) == (1.0, 60, 90)
    assert decontamination.leaked_items(none, items).count() == decontamination.leaked_items(table, items.limit(0)).count() == 0


def test_edited_copies_are_found_however_many_there_are(spark):
    item = [f"w{k}" for k in range(40)]
    edited = " ".join("other" if k % 5 == 4 else x for k, x in enumerate(item))
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    for exact, copies in ((0, 1), (0, 60), (5, 60)):
        rows = [(k, f"{prose(k)} {' '.join(item) if k < exact else edited} {prose(k + 100)}") for k in range(exact + copies)]
        found = decontamination.leaked_items(spark.createDataFrame([*rows, (999, prose(999))], "doc_id long, text string"), items).collect()
        assert sorted((x.doc_id, x.start_word) for x in found) == [(k, 60) for k, _ in rows]


def test_copies_side_by_side_are_all_found(spark):
    item = [f"w{k}" for k in range(40)]
    edited = ["other" if k % 5 == 4 else x for k, x in enumerate(item)]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    runs = [[edited, item], [item, edited], [edited, item, edited, edited], [item] * 7, [edited, prose(3, 9).split(), item]]
    rows = [(k, " ".join([prose(k), *(" ".join(x) for x in run), prose(k + 50)])) for k, run in enumerate(runs)]
    found = decontamination.leaked_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    starts = [(k, 60 + sum(map(len, run[:n]))) for k, run in enumerate(runs) for n, x in enumerate(run) if len(x) == 40]
    assert sorted((x.doc_id, x.start_word) for x in found) == starts


def test_personal_data(spark, none):
    # Made-up addresses and numbers.
    rows = [(1, "é write to ann.b@mail.example.com, 10.0.0.256 or 10.0.0.25 now"), (2, "card 4111 1111 1111 1111, 4111 1111 1111 1112; +1 (555) 010-9999"),
            (3, None), (4, ""), (5, 'token = "9c8b45435718dcc700c184a7e303cdc64c6a8f7f"'), (6, "1 2 3 4 " * 5000)]
    found = {x.doc_id: [tuple(y) for y in x.spans] for x in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1] == [("email", 11, 33), ("ip", 49, 58)]
    assert found[2] == [("card", 5, 24), ("phone", 47, 64)]
    assert found[3] == found[4] == found[6] == []
    assert all(x[0] == "secret" for x in found[5])
    assert personal_data.find_personal_data(none).count() == 0


def test_article_text(spark):
    def page(k, body):
        return (f'<html><head><title>t</title></head><body><header>Site</header><nav><a>Home</a></nav><div class="cookie-notice">OK?</div>{body}'
                f'<form>Search</form><footer>&copy; {k}</footer></body></html>')

    bodies = {1: "<article><h1>One &amp; two</h1><p>First  <b>bold</b>\n line<p>Second</p><div class='comments'><p>Me too</p></div></article>", 2: "<article><p>Other</p></article>",
              3: "<div><p>No article element</p></div>", 4: ""}
    rows = [(k, "http://a.example.com/x", page(k, x)) for k, x in bodies.items()] + [(5, None, None), (6, "http://b.example.com", "")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {x.page_id: x.text for x in page_text.extract_articles(table).collect()}
    assert found == {1: "One & two\nFirst bold line\nSecond", 2: "Other", 3: "No article element", 4: "", 5: "", 6: ""}
    assert page_text.extract_articles(table.limit(0)).count() == 0


def test_line_breaks_are_white_space(spark):
    rows = [(1, "http://a.example.com", "<article><p>one<br>two<BR/> three</p><br><p>four</p></article>")]
    assert page_text.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).first().text == "one two three\nfour"


@pytest.mark.parametrize("element", ["article", "div"])
def test_slots_tell_the_article_from_parts_without_telling_names(spark, element):
    def page(k):
        def some(n, size=12):
            return prose(1000 * k + n, size)

        parts = [some(x, 40) for x in range(2 + k % 3)]
        voices = "".join(f'<div class="voice"><b>{some(50 + x, 1)}</b><p>{some(60 + x)}</p></div>' for x in range(k % 4))
        more = "".join(f'<li><a href="/{x}">{some(70 + x, 4)}</a></li>' for x in range(3))
        season = "<div class='season'>Closed in May</div>" if k % 2 else ""
        html = (f'<html><body><div class="top"><a href="/">Home</a></div><{element} class="core" id="n{k}"><h1>{some(80, 5)}</h1><div class="hint">Read with care</div>{season}'
                f'<p>{"<p>".join(parts)}</p><div class="market share">{some(90, 20)}</div><ul class="more">{more}</ul><div class="voices">{voices}</div></{element}>'
                f'<div class="side">{some(95, 9)}</div></body></html>')
        return html, "\n".join([some(80, 5), *parts, some(90, 20)])

    pages = [page(k) for k in range(24)]
    table = spark.createDataFrame([(k, "http://a.example.com/x", x) for k, (x, _) in enumerate(pages)], "page_id long, url string, html string")
    assert {x.page_id: x.text for x in page_text.extract_articles(table).collect()} == {k: x for k, (_, x) in enumerate(pages)}


def test_tags_in_different_slots_form_nested_classes():
    roles = {}
    pages = [page_text.Page(page_text.tokens("<div><ul>" + "<li><p>a</p></li>" * (k + 1) + "</ul></div><div>" + "<p>b</p>" * 2 + "</div>"), set(), roles) for k in range(4)]
    classes = page_text.template(pages, roles)
    names = {role: tag for page in pages for role, tag in zip(page.roles, page.tags)}
    assert sorted([names[x] for x in own] for own in classes) == [["div", "/div"], ["li", "p", "/p", "/li"], ["p", "/p"], ["ul", "/ul"]]
