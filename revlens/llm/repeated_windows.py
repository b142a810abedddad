"""Removes every word that lies in a run of 20 words which occurred earlier in the corpus.

Documents are matched against FM-indexes, compressed indexes that find any word sequence by backward search. Each shard
has one, and equal windows must meet in one shard. So each window of 20 words names the six-word sequence in
it with the smallest hash as its anchor. Neighbouring windows with one anchor form a piece, and shards deal by anchor.
Pieces whose anchor occurs once match nothing and stay out. Of equal pieces, the index holds the first,
and the answer for it serves all. A very frequent anchor would fill a shard by itself, so its pieces are cut
into single windows, which deal by their own words.

In a shard, a piece is searched from its end, one word at a time, over a wavelet matrix of the Burrows-Wheeler
transform. As soon as a match is 20 words long, its range of suffixes tells the first place of that window. The last
word is then dropped by widening the range to all suffixes that share the other 19, and the search goes on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.storage import materialize, read_documents, text_column
from revlens.llm.words import combine, hashed_spans, hashed_words, slices, spread_ranges

#: Words in a window, and in the anchor that it names.
WINDOW, ANCHOR = 20, 6
#: Different pieces of one anchor from which they are cut into single windows.
FREQUENT = 500
#: Words, about, in the index of one shard.
SHARD_WORDS = 400_000


def pieces(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first window, windows, hash of the anchor, hash of all words) of each piece; places count from the start of all texts.

    ``hashes`` are those of the words of all texts, and ``first`` the index of each text's first word.
    """
    n = len(hashes) - WINDOW + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 5
    anchors = combine(hashes, ANCHOR)
    at = np.arange(n) + np.lib.stride_tricks.sliding_window_view(anchors, WINDOW - ANCHOR + 1).argmin(axis=1)
    owner = np.searchsorted(first, np.arange(n), "right") - 1
    whole = np.arange(n) + WINDOW <= first[owner + 1]
    same = np.zeros(n, bool)
    same[1:] = (at[1:] == at[:-1]) & (owner[1:] == owner[:-1])
    starts = np.flatnonzero(whole & ~same)
    ends = np.flatnonzero(whole & ~np.append(same[1:] & whole[1:], False)) + 1
    words = hashed_spans(hashes, starts, ends + WINDOW - 1)
    return owner[starts], starts, ends - starts, anchors[at[starts]].view(np.int64), words.view(np.int64)


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, in one step for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for bit in range(int(symbols.max()).bit_length() - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.begin = np.zeros(int(symbols.max()) + 1, np.int64)
        self.begin = self.place(np.arange(len(self.begin)), self.begin)

    def place(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Where the next occurrence of each symbol from a position on would lie in the last level."""
        for bit, packed, before, zeros in self.levels:
            word = positions >> 6
            inside = packed[word] & ((np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[word] + np.bitwise_count(inside)
            positions = np.where(symbols >> bit & 1, zeros + ones, positions - ones)
        return positions

    def count(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return self.place(symbols, positions) - self.begin[symbols]


class WordIndex:
    """An FM-index of word sequences, for matches of up to one window."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, order: np.ndarray):
        """``order`` ranks all places by which comes first in the corpus."""
        _, self.text = np.unique(words, return_inverse=True)
        # Every sequence ends in a symbol smaller than all words.
        self.text = np.insert(self.text + 1, starts[1:], 0)
        self.text = np.append(self.text, 0)
        n = len(self.text)
        ranks, known = [self.text], 1
        while known < WINDOW:
            ahead = np.append(ranks[-1][known:], np.zeros(min(known, n), np.int64))[:n]
            ranks.append(np.unique(ranks[-1] * (n + 1) + ahead, return_inverse=True)[1])
            known *= 2
        suffixes = np.argsort(ranks[-1], kind="stable")
        self.begin = np.searchsorted(self.text[suffixes], np.arange(self.text.max() + 2))
        self.before = WaveletMatrix(self.text[suffixes - 1])
        new = [self._new(suffixes, ranks, depth) for depth in (WINDOW - 1, WINDOW)]
        self.shorter = np.cumsum(new[0]) - 1
        self.edges = np.append(np.flatnonzero(new[0]), n)
        self.window = np.cumsum(new[1]) - 1
        placed = np.full(n, len(order))
        placed[np.flatnonzero(self.text)] = order
        self.earliest = np.minimum.reduceat(placed[suffixes], np.flatnonzero(new[1]))

    @staticmethod
    def _new(suffixes: np.ndarray, ranks: list[np.ndarray], depth: int) -> np.ndarray:
        """Whether each suffix differs from the one before it in its first ``depth`` words."""
        half = depth.bit_length() - 1
        known = ranks[half]
        late = np.append(known, np.zeros(depth, np.int64))[suffixes + depth - (1 << half)]
        known = known[suffixes]
        return np.concatenate([[True], (known[1:] != known[:-1]) | (late[1:] != late[:-1])])

    def first_places(self, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(sequence, window, rank of its first place) for all windows of indexed sequences, found by backward search."""
        found = []
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.text))
        own = np.arange(len(starts))
        for step in range(int(sizes.max())):
            left = sizes[own] > step
            own, low, high = own[left], low[left], high[left]
            window = sizes[own] - 1 - step
            symbols = self.text[starts[own] + window]
            both = self.before.count(np.tile(symbols, 2), np.concatenate([low, high])) + np.tile(self.begin[symbols], 2)
            low, high = np.split(both, 2)
            if step >= WINDOW - 1:
                found.append((own, window, self.earliest[self.window[low]]))
                group = self.shorter[low]
                low, high = self.edges[group], self.edges[group + 1]
        return tuple(np.concatenate(x) for x in zip(*found))


def earlier_windows(words: np.ndarray, sizes: np.ndarray, docs: np.ndarray, rows: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """(piece, from window, to window, piece that held them first, words from one piece's start to the other's in a document).

    Covers every window of every piece. Pieces are word sequences one after the other, each from a place in a document.
    """
    starts = np.cumsum(sizes) - sizes
    piece, at = np.repeat(np.arange(len(sizes)), sizes), spread_ranges(places, sizes)
    by_place = np.lexsort((at, rows[piece], docs[piece]))
    order = np.empty(len(words), np.int64)
    order[by_place] = np.arange(len(words))
    own, window, first = WordIndex(words, starts, order).first_places(starts + np.arange(len(starts)), sizes)
    first = by_place[first]
    source, start = piece[first], at[first] - window
    sort = np.lexsort((window, own))
    own, window, source, start = own[sort], window[sort], source[sort], start[sort]
    new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (start[1:] != start[:-1]) | (docs[source][1:] != docs[source][:-1]) | (rows[source][1:] != rows[source][:-1])]))
    return own[new], window[new], window[np.append(new[1:], len(own)) - 1], source[new], start[new]


def _packed(words: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One binary per run of word hashes."""
    ends = np.concatenate([[0], np.cumsum(sizes)]) * 8
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(words))]).cast(pa.binary())


def _word_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for start, data, offsets in slices(column):
        yield start, data, offsets, *hashed_words(data, offsets, fold=False)


def without_repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the words that are left, joined by spaces), ``n_words`` and ``n_removed`` of every row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are runs of anything but ASCII white
    space. A window counts as repeated if a smaller ``doc_id``, or an earlier place of the same document, has it too. Null,
    empty and short texts lose nothing. Rows that repeat both id and text count as one document and get the same result;
    rows that share only an id are ordered arbitrarily but always alike. Rows without an id are kept whole and match nothing.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    named = docs.where("doc_id is not null")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, _, hashes, first, _, _ in _word_slices(text_column(batch)):
                owner, places, windows, anchor, piece = pieces(hashes, first)
                keys = pa.array(owner + start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(keys), batch.column(2).take(keys), pa.array((places - first[owner]).astype(np.int32)), pa.array(windows.astype(np.int32)), pa.array(anchor), pa.array(piece)],
                    ["doc_id", "row", "place", "windows", "anchor", "piece"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, offsets, hashes, first, _, _ in _word_slices(text_column(batch)):
                part = batch.slice(start, len(offsets) - 1)
                items, asked = part.column(3).flatten(), part.column(3).value_lengths().to_numpy()
                places, windows, single = (items.field(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in ("place", "windows", "single"))
                # A piece that is cut gives one row for each of its windows.
                rows = np.repeat(np.arange(len(items)), np.where(single, windows, 1))
                skipped = spread_ranges(np.zeros(len(items), np.int64), np.where(single, windows, 1))
                sizes = np.where(single[rows], 1, windows[rows]) + WINDOW - 1
                begin = first[np.repeat(np.arange(len(part)), asked)][rows] + places[rows] + skipped
                own = hashed_spans(hashes, begin, begin + sizes).view(np.int64)
                keys = pa.array(np.repeat(np.arange(len(part)), asked)[rows])
                dealt = np.where(single[rows], own, items.field("anchor").to_numpy()[rows])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(keys), part.column(2).take(keys), pa.array((places[rows] + skipped).astype(np.int32)), pa.array(skipped.astype(np.int32)), pa.array(dealt),
                     items.field("piece").take(pa.array(rows)), pa.array(own), _packed(hashes[spread_ranges(begin, sizes)], sizes)],
                    ["doc_id", "row", "place", "skipped", "dealt", "piece", "part", "words"])

    def match(table: pa.Table) -> pa.Table:
        words = table["words"].combine_chunks()
        sizes = pc.binary_length(words).to_numpy() // 8
        docs, rows, places = (table[x].to_numpy() for x in ("doc_id", "row", "place"))
        own, low, high, source, start = earlier_windows(np.frombuffer(b"".join(words.to_pylist()), np.uint64), sizes, docs, rows, places.astype(np.int64))
        return pa.table({"part": table["part"].take(pa.array(own)), "low": low.astype(np.int32), "high": high.astype(np.int32),
                         "first_doc": docs[source], "first_row": rows[source], "first_place": start.astype(np.int32)})

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets, hashes, first, starts, ends in _word_slices(text_column(batch)):
                part = batch.slice(start, len(offsets) - 1)
                gone = part.column(3).flatten()
                change = np.zeros(len(hashes) + 1, np.int64)
                base = np.repeat(first[:-1], part.column(3).value_lengths().fill_null(0).to_numpy())
                np.add.at(change, base + gone.field("low").to_numpy(), 1)
                np.add.at(change, base + gone.field("high").to_numpy(), -1)
                left = np.cumsum(change)[:-1] == 0
                owner = np.repeat(np.arange(len(part)), np.diff(first))
                # Each word that is left takes along one space, except the last of a text.
                kept, sizes = np.flatnonzero(left), (ends - starts)[left] + 1
                last = np.flatnonzero(np.append(owner[kept][1:] != owner[kept][:-1], True)[: len(kept)])
                out = np.append(data, np.uint8(32))[np.minimum(spread_ranges(starts[kept], sizes), len(data))]
                stops = np.cumsum(sizes)
                out[stops - 1] = 32
                out = np.delete(out, stops[last] - 1)
                sizes[last] -= 1
                lengths = np.bincount(owner[kept], sizes, len(part)).astype(np.int64)
                text = pa.Array.from_buffers(pa.large_string(), len(part), [None, pa.py_buffer(np.concatenate([[0], np.cumsum(lengths)])), pa.py_buffer(out)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), text.cast(pa.string()), pa.array(np.diff(first)), pa.array(np.bincount(owner[~left], minlength=len(part)))],
                    ["doc_id", "kept", "n_words", "n_removed"])

    found = materialize(named.mapInArrow(cut, "doc_id long, row long, place int, windows int, anchor long, piece long"), "pieces")
    # Written first, so that the join sees two plain tables and can split a frequent anchor.
    anchors = materialize(found.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    repeated = materialize(found.join(anchors, "anchor"), "repeated-pieces")
    different = materialize(
        repeated.groupBy("anchor", "piece", "windows").agg(F.min(F.struct("doc_id", "row", "place")).alias("first")), "different-pieces")
    frequent = materialize(
        different.groupBy("anchor").count().where(F.col("count") > FREQUENT).select("anchor", F.lit(True).alias("single")), "frequent-anchors")
    asked = different.join(frequent, "anchor", "left").groupBy("first.row").agg(
        F.collect_list(F.struct("first.place", "windows", "anchor", "piece", F.coalesce("single", F.lit(False)).alias("single"))).alias("asked"))
    parts = materialize(named.dropDuplicates(["row"]).join(asked, "row").select("doc_id", "text", "row", "asked").mapInArrow(
        read, "doc_id long, row long, place int, skipped int, dealt long, piece long, part long, words binary"), "piece-words")
    once = parts.groupBy("dealt", "part").agg(F.min_by(F.struct("doc_id", "row", "place", "words"), F.struct("doc_id", "row", "place")).alias("x"))
    shards = max(1, (parts.agg(F.sum(F.length("words"))).first()[0] or 0) // (8 * SHARD_WORDS))
    answers = once.select("dealt", "part", "x.*").groupBy(F.pmod(F.xxhash64("dealt"), F.lit(shards)).alias("shard")).applyInArrow(
        match, "part long, low int, high int, first_doc long, first_row long, first_place int")
    answers = materialize(parts.select("piece", "part", "skipped").join(answers, "part").select(
        "piece", (F.col("low") + F.col("skipped")).alias("low"), (F.col("high") + F.col("skipped")).alias("high"),
        "first_doc", "first_row", (F.col("first_place") - F.col("skipped")).alias("first_place")), "first-places")
    itself = (F.col("first_doc") == F.col("doc_id")) & (F.col("first_row") == F.col("row")) & (F.col("first_place") == F.col("place"))
    gone = repeated.join(answers, "piece").where(~itself).groupBy("row").agg(F.collect_set(F.struct(
        (F.col("place") + F.col("low")).alias("low"), (F.col("place") + F.col("high") + WINDOW).alias("high"))).alias("gone"))
    marked = named.join(gone, "row", "left").select("doc_id", "text", "row", "gone")
    nameless = docs.where("doc_id is null").withColumn("gone", F.lit(None))
    return marked.union(nameless).mapInArrow(remove, "doc_id long, kept string, n_words long, n_removed long")


def repeated_word_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document occurred earlier in a run of 20, and a digest of the rest."""
    return without_repeated_windows(read_documents(spark, tables_dir)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
