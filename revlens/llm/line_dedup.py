"""Removes lines that repeat across documents, reversibly.

A ``LineIndex`` has two parts, both cut into shards by line key:

* the exact part, ``references``: one row for each line key and document that
  holds it. It gives a key's reference count and its keeper, the smallest id.
* one cuckoo filter per shard over the keys with two references or more. It
  takes insertions and deletions, needs about two bytes a key, and tells the
  many unique lines apart without looking at the exact part.

Adding documents and removing them update both parts, so the lines of a removed
document count no longer, and a line that only it shared is kept again. To
clean documents, their lines are checked against the filters first; only
lines that pass are joined with the exact part, so a false alarm of a
filter changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.storage import materialize, read_documents, text_column

SHARDS = 256
#: Lines shorter than this many characters are never dropped.
MIN_CHARS = 10
#: Filters are sent to the executors in groups of at most this many bytes.
FILTER_BYTES = 64_000_000

_SPACE = " \t\n\x0b\x0c\r"
_KEY = "shard int, key long, tail long"
_KEYS = ["shard", "key", "tail"]


class LineIndex(NamedTuple):
    references: DataFrame
    filters: DataFrame


class CuckooFilter:
    """Approximate set of 64-bit keys with deletion; never misses a key it holds."""

    SLOTS = 4

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of many distinct keys, placed together in rounds."""
        size = 1 << max(2, int(len(keys) / (cls.SLOTS * 0.9)).bit_length())
        while True:
            new = cls(np.zeros((size, cls.SLOTS), np.uint16))
            if new._fill(keys):
                return new
            size *= 2

    def _fill(self, keys: np.ndarray) -> bool:
        """Put keys into an empty filter; False if some found no room."""
        mark, at, _ = self._places(keys)
        for turn in range(500):
            order = np.argsort(at, kind="stable")
            mark, at = mark[order], at[order]
            rank = np.arange(len(at)) - np.searchsorted(at, at)
            slot = rank + np.count_nonzero(self.table[at], axis=1)
            fits = slot < self.SLOTS
            self.table[at[fits], slot[fits]] = mark[fits]
            mark, at, rank = mark[~fits], at[~fits], rank[~fits]
            if not len(at):
                return True
            # In a full bucket, newcomers take over slots; who held them moves on to its other bucket.
            swap = rank < self.SLOTS
            place = at[swap], (rank[swap] + turn) % self.SLOTS
            held = self.table[place].astype(np.int64)
            self.table[place] = mark[swap]
            mark[swap] = held
            at = (at ^ (mark * 0x5BD1E995)) & (len(self.table) - 1)
        return False

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.astype(np.uint64)
        mark = (keys >> np.uint64(48)).astype(np.int64) | 1
        first = (keys & np.uint64(0x7FFFFFFF)).astype(np.int64) & (len(self.table) - 1)
        return mark, first, (first ^ (mark * 0x5BD1E995)) & (len(self.table) - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, first, second = self._places(keys)
        return ((self.table[first] == mark[:, None]) | (self.table[second] == mark[:, None])).any(axis=1)

    def add(self, key: int) -> bool:
        """False if no room was found; the filter must then be built anew, larger."""
        (mark,), (at,), (other,) = self._places(np.array([key]))
        for place in (at, other):
            free = np.flatnonzero(self.table[place] == 0)
            if len(free):
                self.table[place, free[0]] = mark
                return True
        at = other
        for turn in range(500):
            slot = turn % self.SLOTS
            mark, self.table[at, slot] = int(self.table[at, slot]), mark
            at = (at ^ (mark * 0x5BD1E995)) & (len(self.table) - 1)
            free = np.flatnonzero(self.table[at] == 0)
            if len(free):
                self.table[at, free[0]] = mark
                return True
        return False

    def remove(self, key: int) -> None:
        (mark,), (at,), (other,) = self._places(np.array([key]))
        for place in (at, other):
            held = np.flatnonzero(self.table[place] == mark)
            if len(held):
                self.table[place, held[0]] = 0
                return


def line_key(line: str) -> tuple[int, int] | None:
    """128-bit key of a line, trimmed and with A-Z lower-cased; None for a short line."""
    line = line.strip(_SPACE)
    if len(line) < MIN_CHARS:
        return None
    digest = hashlib.blake2b(line.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest()
    return int.from_bytes(digest[:8], "little", signed=True), int.from_bytes(digest[8:], "little", signed=True)


def line_references(docs: DataFrame) -> DataFrame:
    """The distinct long lines of each document, as keys."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), text_column(batch).to_pylist()):
                own = {line_key(x) for x in text.split("\n")} - {None}
                ids += [doc_id] * len(own)
                keys += own
            # The filters take their buckets from the first half of a key, so the second half picks the shard.
            both = np.array(keys, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(both[:, 1] % SHARDS, pa.int32()), pa.array(both[:, 0]), pa.array(both[:, 1])], ["doc_id", *_KEYS])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(lines, f"doc_id long, {_KEY}")


def _repeated(references: DataFrame) -> DataFrame:
    """Keys with two references or more, and the document that keeps the line."""
    return references.groupBy(*_KEYS).agg(F.count("*").alias("references"), F.min("doc_id").alias("keeper")).where("references > 1")


def _update(filters: DataFrame | None, before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Filters with the keys inserted that became repeated, and those deleted that no longer are."""

    def build(table: pa.Table) -> pa.Table:
        made = CuckooFilter.of(table["key"].to_numpy())
        return pa.table({"shard": table["shard"][:1], "table": pa.array([made.table.tobytes()], pa.binary())})

    def change(old: pa.Table, changes: pa.Table, every: pa.Table) -> pa.Table:
        made = CuckooFilter(np.frombuffer(old["table"][0].as_py(), np.uint16).reshape(-1, CuckooFilter.SLOTS).copy())
        for key, added in zip(changes["key"].to_pylist(), changes["added"].to_pylist()):
            if not added:
                made.remove(key)
            elif not made.add(key):
                made = CuckooFilter.of(every["key"].to_numpy())
                break
        return pa.table({"shard": old["shard"][:1], "table": pa.array([made.table.tobytes()], pa.binary())})

    if filters is None:
        return after.groupBy("shard").applyInArrow(build, "shard int, table binary")
    new = after.join(before, _KEYS, "left_anti").select(*_KEYS, F.lit(True).alias("added"))
    gone = before.join(after, _KEYS, "left_anti").select(*_KEYS, F.lit(False).alias("added"))
    kept = after.select(*_KEYS, F.lit(None).cast("boolean").alias("added"))

    def shard(key, old: pa.Table, rows: pa.Table) -> pa.Table:
        every = rows.filter(pa.compute.is_null(rows["added"]))
        if not len(old):
            return build(every) if len(every) else pa.table({"shard": pa.array([], pa.int32()), "table": pa.array([], pa.binary())})
        return change(old, rows.filter(pa.compute.is_valid(rows["added"])).sort_by("added"), every)

    return filters.groupBy("shard").cogroup(new.unionByName(gone).unionByName(kept).groupBy("shard")).applyInArrow(shard, "shard int, table binary")


def add_documents(index: LineIndex | None, docs: DataFrame) -> LineIndex:
    """An index that also counts ``docs``; None starts a new one. Ids must be new to the index."""
    added = line_references(docs).distinct()
    references = materialize(added if index is None else index.references.unionByName(added), "line-references")
    before = None if index is None else _repeated(index.references)
    return LineIndex(references, materialize(_update(index and index.filters, before, _repeated(references)), "line-filters"))


def remove_documents(index: LineIndex, ids: DataFrame) -> LineIndex:
    """An index that no longer counts the documents in ``ids`` (column ``doc_id``)."""
    references = materialize(index.references.join(ids.select("doc_id").distinct(), "doc_id", "left_anti"), "line-references")
    filters = _update(index.filters, _repeated(index.references), _repeated(references))
    return LineIndex(references, materialize(filters, "line-filters"))


def _maybe_repeated(references: DataFrame, filters: DataFrame) -> DataFrame:
    """References whose key passes the filter of its shard; filters travel in bounded groups."""
    sizes = filters.select("shard", F.length("table").alias("bytes")).orderBy("shard").collect()
    groups: list[list[int]] = []
    room = 0
    for row in sizes:
        if row.bytes > room:
            groups.append([])
            room = max(FILTER_BYTES, row.bytes)
        groups[-1].append(row.shard)
        room -= row.bytes
    parts = [references.limit(0)]
    for shards in groups:
        own = filters.where(F.col("shard").isin(shards)).collect()
        shared = references.sparkSession.sparkContext.broadcast({x.shard: bytes(x.table) for x in own})

        def probe(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            tables = {k: CuckooFilter(np.frombuffer(x, np.uint16).reshape(-1, CuckooFilter.SLOTS)) for k, x in shared.value.items()}
            for batch in batches:
                shard, key = (batch.column(batch.schema.get_field_index(x)).to_numpy() for x in ("shard", "key"))
                passed = np.zeros(len(batch), bool)
                order = np.argsort(shard, kind="stable")
                for own in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                    if len(own) and shard[own[0]] in tables:
                        passed[own] = tables[shard[own[0]]].contains(key[own])
                yield batch.filter(pa.array(passed))

        parts.append(references.where(F.col("shard").isin(shards)).mapInArrow(probe, references.schema))
    return reduce(DataFrame.unionByName, parts)


def clean_lines(docs: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """Documents without the lines that another document of the index keeps, with line counts.

    ``docs`` needs ``doc_id`` and ``text``; without an index, its own lines are
    counted. A line counts as repeated if another document holds it too, spaces
    at its ends and the case of A-Z aside, and it has ``MIN_CHARS`` characters;
    the document with the smallest id keeps it.

    Returns ``row``, a struct of all columns of ``docs`` with ``text`` cleaned, whatever their names,
    ``n_lines`` (lines before) and ``n_dropped``. A null text counts as one empty line
    and stays null; rows with a null id stay as they are and count for nothing. Rows that repeat an id
    count as one document and are cleaned each. An empty table gives an empty result.
    """
    index = index or add_documents(None, docs)
    # Written first, so that the join sees two plain tables and can split a frequent line.
    repeated = materialize(_repeated(index.references).select(*_KEYS, "keeper"), "repeated-lines")
    dropped = _maybe_repeated(index.references, index.filters).join(repeated, _KEYS).where("doc_id != keeper")
    dropped = dropped.groupBy("doc_id").agg(F.collect_list(F.struct("key", "tail")).alias("drop"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0)
            names = [x.name for x in rows.type]
            columns, at = rows.flatten(), names.index("text")
            texts, before, gone = [], [], []
            for text, drop in zip(columns[at].to_pylist(), batch.column(1).to_pylist()):
                lines = kept = (text or "").split("\n")
                if drop:
                    keys = {(x["key"], x["tail"]) for x in drop}
                    kept = [x for x in lines if line_key(x) not in keys]
                texts.append(text if text is None else "\n".join(kept))
                before.append(len(lines))
                gone.append(len(lines) - len(kept))
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.RecordBatch.from_arrays(
                [pa.StructArray.from_arrays(columns, names), pa.array(before, pa.int64()), pa.array(gone, pa.int64())], ["row", "n_lines", "n_dropped"])

    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(dropped, rows["row.doc_id"] == dropped["doc_id"], "left").select("row", "drop")
    return joined.mapInArrow(clean, rows.select("row", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_dropped")).schema)


def without_repeated_lines(docs: DataFrame, index: LineIndex | None = None) -> DataFrame:
    """The columns of ``docs`` with ``text`` cleaned as in ``clean_lines``."""
    return clean_lines(docs, index).select("row.*")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and a digest of the kept text of every document."""
    cleaned = clean_lines(read_documents(spark, tables_dir).select("doc_id", "text"))
    return cleaned.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("row.text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
