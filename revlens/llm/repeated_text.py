"""Removes every byte that lies in a 200-byte string occurring elsewhere in the corpus.

Sorting all suffixes of a corpus is out of reach, and not needed. In each 200-byte
window, the position with the smallest hash in its middle part is an anchor, so
equal windows have equal anchors, at the same distance from their start. Only anchors whose near
surroundings occur twice are looked at further. Where their wider surroundings differ, the suffixes that start at the
anchor and the reversed prefixes that end there are sorted; the common lengths of neighbours in the two
orders say exactly which of the windows around an anchor occur twice.

Suffixes are sorted deep-shallow: multikey quicksort, eight bytes at a time, down to a
shallow depth, where most are apart. Groups with longer common prefixes, and small
ones, go to a blind trie, which keeps only branching positions and compares each suffix once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.storage import materialize, read_documents, text_column
from revlens.llm.words import mix

WINDOW = 200
#: An anchor lies this many bytes after the start of its window, at least and at most.
NEAREST, FARTHEST = 20, 159
#: Bytes before and after an anchor that must occur twice.
AROUND = (20, 40)
#: Depth that quicksort goes to, and size of a group that it leaves to a blind trie.
SHALLOW, SMALL = 32, 24
#: Base of the polynomial hash; odd, so that it has an inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: Different surroundings, about, that one task sorts.
SORTED = 20_000
#: Texts whose anchors leave a Python worker together.
TEXTS = 256


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Smallest or largest value of each run of ``width`` values."""
    n = len(values) - width + 1
    fill = np.zeros(-len(values) % width, values.dtype) + values[-1]
    rows = np.concatenate([values, fill]).reshape(-1, width)
    ahead = best.accumulate(rows, axis=1).ravel()
    behind = best.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(behind[:n], ahead[width - 1 : width - 1 + n])


_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """At least the powers 0 to ``count`` of a number, kept for the next text."""
    if len(_known_powers.get(base, ())) <= count:
        size = max(1 << 16, 2 * count)
        _known_powers[base] = np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, base, np.uint64)]))
    return _known_powers[base]


def _by_row(column: pa.ListArray) -> tuple[pa.StructArray, np.ndarray]:
    """The structs of all lists in a column, and where each row's begin and end."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return column.flatten(), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(positions, hashes of the near surroundings, hashes of all surroundings that a window can reach) of a text's anchors."""
    n = len(text)
    if n < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    grams = mix(np.ndarray(n - 7, "<u8", text, strides=(1,)))
    middle = grams[NEAREST : n - WINDOW + FARTHEST + 1]
    width = FARTHEST - NEAREST + 1
    lowest = _sliding(np.minimum, middle, width)
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, lowest, edge]), width) == middle) + NEAREST
    around = np.zeros(len(at), np.uint64)
    for k in range(-AROUND[0], AROUND[1] - 7, 4):
        around = mix(around * np.uint64(31) + grams[at + k])
    # A polynomial over the eight-byte pieces: the difference of two running sums, moved to a common power.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * _powers(BASE, n)[: n - 7])])
    first, last = np.maximum(at - FARTHEST, 0), np.minimum(at + WINDOW - NEAREST, n)
    reach = ((at - first) * WINDOW + last - at).astype(np.uint64)
    whole = mix((sums[last - 7] - sums[first]) * _powers(INVERSE, n)[first] + mix(reach))
    return at, around.astype(np.int64), whole.astype(np.int64)


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two strings."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while low < high - 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def blind_trie_sort(texts: list[bytes], rows: list[int]) -> tuple[list[int], list[int]]:
    """(rows in order of their texts, common prefix length of each with the one before)."""
    root: list = [rows[0]]
    for row in rows[1:]:
        text, node = texts[row], root
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(text[depth] if depth < len(text) else -1) or next(iter(children.values()))
        leaf = texts[node[0]]
        same = _common(text, leaf)
        if same == len(text) == len(leaf):
            node.append(row)
            continue
        parent, branch, node = None, None, root
        while isinstance(node, tuple) and node[0] < same:
            parent, branch = node, text[node[0]]
            node = node[1][branch]
        own = text[same] if same < len(text) else -1
        if isinstance(node, tuple) and node[0] == same:
            node[1][own] = [row]
            continue
        split = (same, {own: [row], leaf[same] if same < len(leaf) else -1: node})
        if parent is None:
            root = split
        else:
            parent[1][branch] = split
    order: list[int] = []
    shared: list[int] = []
    stack = [(root, 0)]
    while stack:
        node, common = stack.pop()
        if isinstance(node, tuple):
            keys = sorted(node[1], reverse=True)
            stack += [(node[1][k], node[0]) for k in keys[:-1]] + [(node[1][keys[-1]], common)]
        else:
            order += node
            shared += [common] + [len(texts[node[0]])] * (len(node) - 1)
    return order, shared


def deep_shallow_sort(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(order of the texts, common prefix length of each with the one before)."""
    padded = b"".join(x[:SHALLOW].ljust(SHALLOW, b"\0") for x in texts)
    words = np.frombuffer(padded, ">u8").reshape(len(texts), -1).astype(np.uint64)
    order: list[int] = []
    shared: list[int] = []
    stack = [(np.arange(len(texts)), 0)]
    while stack:
        rows, depth = stack.pop()
        if len(rows) <= SMALL or depth == words.shape[1]:
            own, common = blind_trie_sort(texts, rows.tolist())
            shared += [_common(texts[order[-1]], texts[own[0]]) if order else 0, *common[1:]]
            order += own
            continue
        word = words[rows, depth]
        pivot = np.partition(word, len(word) // 2)[len(word) // 2]
        parts = [(rows[word > pivot], depth), (rows[word == pivot], depth + 1), (rows[word < pivot], depth)]
        stack += [x for x in parts if len(x[0])]
    return np.array(order), np.array(shared)


def repeated_windows(before: list[bytes], after: list[bytes], copies: np.ndarray) -> np.ndarray:
    """For each anchor (rows) and distance to a window's start (columns), whether that window occurs twice."""
    ranks = []
    for texts in (before, after):
        order, shared = deep_shallow_sort(texts)
        ranks.append((order, shared, np.array([len(x) for x in texts])))
    found = np.zeros((len(before), FARTHEST - NEAREST + 1), bool)
    for column, distance in enumerate(range(NEAREST, FARTHEST + 1)):
        group, whole = np.zeros(len(before), np.int64), np.ones(len(before), bool)
        for (order, shared, sizes), depth in zip(ranks, (distance, WINDOW - distance)):
            own = np.empty(len(order), np.int64)
            own[order] = np.cumsum(shared < depth)
            group = group * (len(order) + 1) + own
            whole &= sizes >= depth
        rows = np.flatnonzero(whole)
        if len(rows):
            _, local = np.unique(group[rows], return_inverse=True)
            found[rows, column] = np.bincount(local, copies[rows])[local] > 1
    return found


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes that are left), ``n_bytes``, ``n_removed`` and ``n_spans`` of every row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Matches never cross documents.
    Null and empty texts keep nothing and lose nothing. Rows that repeat an id are documents of their own,
    told apart by their texts; rows without an id are kept whole and match nothing. An empty table gives an empty result.

    Where all anchors with equal near surroundings also agree in the rest, every window around them occurs
    twice. Only the others are sorted, and of those one anchor for each different surrounding.
    """
    nameless = docs.where("doc_id is null").select("doc_id", "text")
    docs = docs.where("doc_id is not null").select("doc_id", F.hash("text").alias("version"), "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(x.as_buffer().to_pybytes()) for x in text_column(batch).cast(pa.binary())]
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(x[0]) for x in found]).astype(np.int64)
            places, keys, wholes = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
            versions = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), [len(x[0]) for x in found]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(versions), pa.array(places.astype(np.int32)), pa.array(keys), pa.array(wholes)],
                ["doc_id", "version", "place", "key", "digest"])

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                part = batch.slice(start, TEXTS)
                items, bounds = _by_row(part.column(2))
                places = items.field("place").to_pylist()
                before, after = [], []
                for text, low, high in zip(text_column(part).cast(pa.binary()).to_pylist(), bounds, bounds[1:]):
                    before += [text[max(0, x - FARTHEST) : x][::-1] for x in places[low:high]]
                    after += [text[x : x + WINDOW - NEAREST] for x in places[low:high]]
                yield pa.RecordBatch.from_arrays(
                    [items.field("key"), items.field("digest"), items.field("copies"), pa.array(before, pa.binary()), pa.array(after, pa.binary())],
                    ["key", "digest", "copies", "before", "after"])

    def resolve(table: pa.Table) -> pa.Table:
        bits = repeated_windows(table["before"].to_pylist(), table["after"].to_pylist(), table["copies"].to_numpy())
        packed = pa.array([x.tobytes() for x in np.packbits(bits, axis=1)], pa.binary())
        return pa.table({"key": table["key"], "digest": table["digest"], "windows": packed}).filter(pa.array(bits.any(axis=1)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            items, bounds = _by_row(batch.column(2))
            places = items.field("place").to_numpy(zero_copy_only=False)
            whole = items.field("windows").is_null().to_numpy(zero_copy_only=False)
            windows = items.field("windows")
            for doc_id, text, low, high in zip(batch.column(0).to_pylist(), text_column(batch).cast(pa.binary()).to_pylist(), bounds, bounds[1:]):
                data = np.frombuffer(text, np.uint8)
                if low == high:
                    rows.append((doc_id, text, len(data), 0, 0))
                    continue
                change = np.zeros(len(data) + 1, np.int64)
                at = places[low:high][whole[low:high]]
                np.add.at(change, np.maximum(at - FARTHEST, 0), 1)
                np.add.at(change, np.minimum(at - NEAREST + WINDOW, len(data)), -1)
                for k in np.flatnonzero(~whole[low:high]) + low:
                    starts = places[k] - NEAREST - np.flatnonzero(np.unpackbits(np.frombuffer(windows[k].as_buffer(), np.uint8)))
                    change[starts] += 1
                    change[starts + WINDOW] -= 1
                gone = np.cumsum(change)[:-1] > 0
                rows.append((doc_id, data[~gone].tobytes(), len(data), int(gone.sum()), int(gone[0]) + int((gone[1:] > gone[:-1]).sum())))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in rows], kind) for k, kind in enumerate(
                [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()])], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    found = materialize(docs.mapInArrow(find, "doc_id long, version int, place int, key long, digest long"), "anchors")
    keys = found.groupBy("key").agg(F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("varied"))
    # Written first, so that the join sees two plain tables and can split a frequent key.
    keys = materialize(keys.where("n > 1").select("key", "varied"), "repeated-keys")
    repeated = materialize(found.join(keys, "key"), "repeated-anchors")
    varied = repeated.where("varied")

    groups = max(1, varied.count() // SORTED)
    one_each = varied.groupBy("key", "digest").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "version", "place")).alias("first"))
    places = one_each.groupBy("first.doc_id", "first.version").agg(F.collect_list(F.struct("first.place", "key", "digest", "copies")).alias("places"))
    around = docs.join(places, ["doc_id", "version"]).select("doc_id", "text", "places").mapInArrow(
        surround, "key long, digest long, copies long, before binary, after binary")
    windows = around.withColumn("part", F.pmod(F.xxhash64("key"), F.lit(groups))).groupBy("part").applyInArrow(
        resolve, "key long, digest long, windows binary")
    hits = varied.join(windows, ["key", "digest"]).select("doc_id", "version", "place", "windows").union(
        repeated.where("not varied").select("doc_id", "version", "place", F.lit(None).cast("binary")))
    hits = hits.groupBy("doc_id", "version").agg(F.collect_list(F.struct("place", "windows")).alias("found"))
    # Both joins deal out the same rows of ``docs`` by id, so the texts are shuffled once.
    marked = docs.join(hits, ["doc_id", "version"], "left").select("doc_id", "text", "found")
    return marked.union(nameless.withColumn("found", F.lit(None))).mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    return without_repeats(read_documents(spark, tables_dir)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
