"""Finds test items of a benchmark inside training documents, edited copies included.

1. Every run of ``SEED_WORDS`` words of an item is a seed and is looked up in all
   texts. None is left out for being frequent: copies of an item make its seeds
   frequent themselves, and an edited copy may have kept only common ones.
2. A common seed hits many unrelated texts. Such a place is passed over when too few
   words of the item lie around it for a copy's score.
3. Elsewhere, the passage is aligned with the item word by word (Smith-Waterman),
   which tolerates replaced, missing and added words. The words on both sides of a copy are aligned again.

Benchmarks are small beside a corpus. Their items travel to the executors in
blocks of at most ``BLOCK_CHARS`` characters; a larger benchmark takes more passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.storage import read_documents, text_column
from revlens.llm.words import combine, hashed_words, slices
from revlens.sources.tables import table_path

SEED_WORDS = 3
BLOCK_CHARS = 8_000_000
#: Seed hits, and item words around them, are looked at in parts of about this many, to bound memory.
PART = 1 << 20
#: Alignment scores: a common word, a replaced word, a missing or added word.
MATCH, REPLACE, GAP = 2, -1, -1
#: Least score of a copy, as a share of the score of an exact one.
THRESHOLD = 0.5


def _parts(sizes: np.ndarray) -> list[np.ndarray]:
    """Positions of ``sizes`` in runs that add up to about ``PART`` each."""
    return np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // PART)) + 1) if len(sizes) else []


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``first[0]``, ``first[0] + 1`` and so on for ``sizes[0]`` numbers, then the same from ``first[1]``."""
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


class Items:
    """Word hashes of one block of test items, and sorted tables of their seeds and words."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.words = ids, []
        for _, data, offsets in slices(pa.array(texts, pa.string())):
            hashes, first, _, _ = hashed_words(data, offsets, punctuation=False)
            self.words += [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
        runs = [combine(x, min(SEED_WORDS, len(x))) if len(x) else x for x in self.words]
        self.item = np.repeat(np.arange(len(runs)), [len(x) for x in runs])
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(x)) for x in runs)])
        self.seeds, self.seed = np.unique(np.concatenate([np.zeros(0, np.uint64), *runs]), return_inverse=True)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.seeds >> np.uint64(44)).astype(np.int64)] = True
        self.order = np.argsort(self.seed, kind="stable")
        self.first = np.searchsorted(self.seed[self.order], np.arange(len(self.seeds) + 1))
        self.sizes = np.array([len(x) for x in self.words], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.vocabulary, self.word = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.words]), return_inverse=True)

    def hits(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word positions, seeds) of the seeds in a run of texts."""
        found = []
        short = {min(SEED_WORDS, len(x)) for x in self.words if len(x)}
        for width in short:
            runs = combine(words, width)
            at = np.flatnonzero(self.maybe[(runs >> np.uint64(44)).astype(np.int64)])
            at = at[np.searchsorted(first, at, "right") == np.searchsorted(first, at + width - 1, "right")]
            seed = np.minimum(np.searchsorted(self.seeds, runs[at]), len(self.seeds) - 1)
            same = self.seeds[seed] == runs[at]
            found.append((at[same], seed[same]))
        return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2

    def candidates(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Sorted rows (text, item, start) of the places in a run of texts where a copy may lie."""
        at, seed = self.hits(words, first)
        found = [np.zeros((0, 3), np.int64)]
        if not len(at):
            return found[0]
        known = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        where = np.flatnonzero(self.vocabulary[known] == words)
        span = len(words) + 1
        places = np.append(np.sort(known[where] * span + where), len(self.vocabulary) * span)
        many = self.first[seed + 1] - self.first[seed]
        for part in _parts(many):
            k = self.order[_ranges(self.first[seed[part]], many[part])]
            hit = np.repeat(at[part], many[part])
            rows = np.unique(np.stack([np.searchsorted(first, hit, "right") - 1, self.item[k], hit - self.place[k]], 1), axis=0)
            for some in _parts(self.sizes[rows[:, 1]]):
                text, item, start = rows[some].T
                sizes = self.sizes[item]
                low, high = window(start, sizes, first[text], first[text + 1])
                word = self.word[_ranges(self.begins[item], sizes)] * span
                near = places[np.searchsorted(places, word + np.repeat(low, sizes))] < word + np.repeat(high, sizes)
                shared = np.add.reduceat(near, np.cumsum(sizes) - sizes, dtype=np.int64)
                found.append(rows[some][MATCH * shared >= THRESHOLD * MATCH * sizes])
        return np.unique(np.concatenate(found), axis=0)


def window(start, size, low, high):
    """First and end word of the passage that is compared with an item of ``size`` words which may start at ``start``."""
    reach = size // 2 + 2
    return np.maximum(low, start - reach), np.minimum(high, start + size + 2 * reach)


def align(item: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Best local alignment score that ends at each place of ``passage``, from before its first word on."""
    row = np.zeros(len(passage) + 1, np.int64)
    best = row.copy()
    slope = -GAP * np.arange(len(passage) + 1)
    for word in item:
        above = row + GAP
        above[1:] = np.maximum(above[1:], row[:-1] + np.where(passage == word, MATCH, REPLACE))
        row = np.maximum(np.maximum.accumulate(above + slope) - slope, 0)
        np.maximum(best, row, out=best)
    return best


def copies_between(item: np.ndarray, words: np.ndarray, low: int, high: int) -> Iterator[tuple[float, int, int]]:
    """(score, first word, end word) of the copies of an item in a stretch of words: the best one, then those on both sides of it."""
    full = MATCH * len(item)
    stretches = [(low, high)]
    while stretches:
        low, high = stretches.pop()
        if MATCH * (high - low) < THRESHOLD * full:
            continue
        scores = align(item, words[low:high])
        score = scores.max()
        if score >= THRESHOLD * full:
            # Of equally good copies the middle one, so that a long run of copies is halved each time.
            ends = np.flatnonzero(scores == score)
            end = low + int(ends[len(ends) // 2])
            # A copy has at most as many added words as the item has words.
            begin = end - int(align(item[::-1], words[max(low, end - 2 * len(item)) : end][::-1]).argmax())
            yield score / full, begin, end
            stretches += [(low, begin), (end, high)]


def _copies(items: Items, words: np.ndarray, first: np.ndarray) -> Iterator[tuple]:
    """(text, item id, score, first word, end word) of the copies in a run of texts."""
    found = items.candidates(words, first)
    text, item, start = found.T
    low, high = window(start, items.sizes[item], first[text], first[text + 1])
    # Windows of one item that overlap are searched as one stretch.
    apart = np.flatnonzero((np.diff(text) != 0) | (np.diff(item) != 0) | (low[1:] > high[:-1])) + 1
    for own in np.split(np.arange(len(found)), apart) if len(found) else []:
        k, begins = int(item[own[0]]), int(first[text[own[0]]])
        for score, a, b in copies_between(items.words[k], words, int(low[own[0]]), int(high[own[-1]])):
            yield int(text[own[0]]), items.ids[k], float(score), a - begins, b - begins


def _search(docs: DataFrame, items: Items) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, data, offsets in slices(text_column(batch)):
                words, first, _, _ = hashed_words(data, offsets, punctuation=False)
                rows += [(batch.column(0)[row + text].as_py(), *x) for text, *x in _copies(shared.value, words, first)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in rows], kind) for k, kind in enumerate([pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()])],
                ["doc_id", "item_id", "score", "start_word", "end_word"])

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id long, item_id long, score double, start_word long, end_word long")


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each copy of a test item in a document.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. ``score`` is the alignment score as a
    share of an exact copy's, ``start_word`` and ``end_word`` say where the copy
    lies. Null, empty or wordless texts on either side match nothing, repeated rows
    are matched each, and empty tables give an empty result.
    """
    items = benchmark.where("text is not null and item_id is not null").select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    parts = []
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        parts.append(_search(docs, Items([x.item_id for x in own], [x.text for x in own])))
    return reduce(DataFrame.unionByName, parts)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every copy of a benchmark item in the documents."""
    return leaked_items(read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
