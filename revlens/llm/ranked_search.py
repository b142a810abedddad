"""Ranked word search with Block-Max MaxScore over a compressed inverted index.

The index is a table. Tasks that read documents make shards, and a shard holds, for each of its terms, the
documents with that term in blocks of up to 128, compressed, with the most occurrences and the shortest
length in each block. New documents only add shards.

A search joins the index with the terms asked for, so only their blocks move. In a shard, the
lists of a query are ordered by the most that a document can gain from each. Lists are read whole while those left could
still lift a new document into the results; they are the essential ones. The others only add to
documents found so far, and a block of theirs is decompressed only if its bound can still lift one of them.
Each shard returns its best documents, and the best of these are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.storage import materialize, read_documents, text_column
from revlens.llm.words import hashed_words, slices, spread_ranges
from revlens.sources.tables import table_path

#: Documents in a block of a term's list.
BLOCK = 128
#: Entries after which a task closes a shard.
SHARD_ENTRIES = 4_000_000
#: Bytes of query texts, about, that are searched for together.
QUERY_BYTES = 16 << 20
#: Share of document length in the damping of repeated terms, in percent.
LENGTH_SHARE = 90

#: A row without a term holds the shard's documents: how many have terms, their length together, all ids and all lengths.
INDEX = "shard long, term long, last int, size int, most int, length long, docs binary, counts binary"
_WIDTHS = (1, 2, 4, 8)


def counted_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, occurrences) of each different term of each text, and how many terms each text has, repeats included.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, A-Z lower-cased.
    """
    found, sizes = [], [np.zeros(0, np.int64)]
    for start, data, offsets in slices(texts):
        terms, first, _, _ = hashed_words(data, offsets, punctuation=False)
        sizes.append(np.diff(first))
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        order = np.lexsort((terms, owner))
        owner, terms = owner[order], terms[order]
        new = np.flatnonzero(np.concatenate([np.ones(min(1, len(terms)), bool), (owner[1:] != owner[:-1]) | (terms[1:] != terms[:-1])]))
        found.append((owner[new] + start, terms[new].view(np.int64), np.diff(np.append(new, len(terms)))))
    texts_, terms_, counts = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    return texts_, terms_, counts, np.concatenate(sizes)


def pack(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """One binary per block: a byte that tells the width, then its non-negative whole numbers at that width."""
    sizes = np.diff(np.append(starts, len(values)))
    widths = np.array(_WIDTHS)[np.searchsorted([1 << 8, 1 << 16, 1 << 32], np.maximum.reduceat(values, starts), "right")]
    places = np.concatenate([[0], np.cumsum(1 + sizes * widths)])
    out = np.zeros(places[-1], np.uint8)
    out[places[:-1]] = widths
    for width in _WIDTHS:
        own = np.flatnonzero(widths == width)
        entries = values[spread_ranges(starts[own], sizes[own])].astype(f"<u{width}")
        out[spread_ranges(places[own] + 1, sizes[own] * width)] = entries.view(np.uint8)
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(out)]).cast(pa.binary())


def unpack(block: bytes) -> np.ndarray:
    return np.frombuffer(block, f"<u{block[0]}", offset=1).astype(np.int64)


def _impact(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term of weight one adds to the score of a document."""
    return (1_000_000_000 * counts) // (1000 * counts + 8 * damping)


def _shard(own: int, ids: np.ndarray, lengths: np.ndarray, docs: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Index rows of one shard."""
    names = ["shard", "term", "last", "size", "most", "length", "docs", "counts"]
    none, ints = pa.array([None], pa.int64()), pa.int32()
    yield pa.RecordBatch.from_arrays(
        [pa.array([own]), none, none.cast(ints), pa.array([int((lengths > 0).sum())], ints), none.cast(ints), pa.array([int(lengths.sum())]),
         pa.array([ids.tobytes()], pa.binary()), pa.array([lengths.tobytes()], pa.binary())], names)
    if not len(terms):
        return
    order = np.lexsort((docs, terms))
    docs, terms, counts = docs[order], terms[order], counts[order]
    lists = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
    starts = np.flatnonzero((np.arange(len(terms)) - np.repeat(lists, np.diff(np.append(lists, len(terms))))) % BLOCK == 0)
    ends = np.append(starts[1:], len(terms))
    gaps = np.diff(docs, prepend=0)
    gaps[starts] = docs[starts]
    yield from pa.Table.from_arrays(
        [pa.array(np.full(len(starts), own)), pa.array(terms[starts]), pa.array(docs[ends - 1].astype(np.int32)), pa.array((ends - starts).astype(np.int32)),
         pa.array(np.maximum.reduceat(counts, starts).astype(np.int32)), pa.array(np.minimum.reduceat(lengths[docs], starts)),
         pack(gaps, starts), pack(counts, starts)], names).to_batches(1 << 14)


def index_documents(docs: DataFrame) -> DataFrame:
    """The index of all texts, written to the shared folder.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and empty texts have no terms. Rows
    that repeat an id are documents of their own; rows without an id are left out.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, closed = TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, ...]] = []

        def close() -> Iterator[pa.RecordBatch]:
            ids, lengths, docs, terms, counts = (np.concatenate(x) for x in zip(*held))
            yield from _shard((task << 24) + closed, ids, lengths, docs, terms, counts)

        for batch in batches:
            docs, terms, counts, lengths = counted_terms(text_column(batch))
            held.append((batch.column(0).to_numpy(), lengths, docs + sum(len(x[0]) for x in held), terms, counts))
            if sum(len(x[3]) for x in held) > SHARD_ENTRIES:
                yield from close()
                held, closed = [], closed + 1
        if held:
            yield from close()

    return materialize(docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(build, INDEX), "word-index")


class _Lists:
    """The lists of a shard, each decompressed block kept for the next query."""

    def __init__(self, table: pa.Table, weights: dict[int, int], damping: np.ndarray, least: np.ndarray):
        self.damping, self.read = damping, {}
        self.last, self.docs, self.counts = table["last"].to_numpy(), table["docs"], table["counts"]
        terms = table["term"].to_numpy()
        self.weight = np.array([weights[x] for x in terms.tolist()], np.int64)
        self.bound = self.weight * _impact(table["most"].to_numpy().astype(np.int64), least)
        starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(terms)), bool), terms[1:] != terms[:-1]]))
        self.spans = dict(zip(terms[starts].tolist(), zip(starts.tolist(), np.append(starts[1:], len(terms)).tolist())))

    def add(self, scores: np.ndarray, blocks: np.ndarray) -> None:
        """Adds to ``scores`` what the documents of some blocks gain."""
        for k in blocks.tolist():
            if k not in self.read:
                docs, counts = np.cumsum(unpack(self.docs[k].as_py())), unpack(self.counts[k].as_py())
                self.read[k] = docs, self.weight[k] * _impact(counts, self.damping[docs])
            docs, gained = self.read[k]
            scores[docs] += gained

    def best(self, terms: list[int], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of the ``k`` highest scores above 0, equal ones by id."""
        spans = sorted((self.spans[x] for x in terms if x in self.spans), key=lambda x: -self.bound[slice(*x)].max())
        rest = np.append(np.cumsum([self.bound[slice(*x)].max() for x in spans][::-1])[::-1], 0).astype(np.int64)
        scores, least, depth = np.zeros(len(ids), np.int64), 1, 0

        def raised(of: np.ndarray) -> int:
            return max(least, int(np.partition(of, -k)[-k])) if len(of) >= k else least

        while depth < len(spans) and rest[depth] >= least:
            self.add(scores, np.arange(*spans[depth]))
            least, depth = raised(scores), depth + 1
        found = np.flatnonzero(scores + rest[depth] >= least)
        for (start, end), after in zip(spans[depth:], rest[depth + 1 :]):
            block = start + np.searchsorted(self.last[start:end], found)
            bound = np.append(self.bound[start:end], 0)[block - start]
            possible = scores[found] + bound + after >= least
            found, block = found[possible], block[possible]
            self.add(scores, np.unique(block[block < end]))
            least = raised(scores[found])
            found = found[scores[found] + after >= least]
        top = found[np.lexsort((ids[found], -scores[found]))[:k]]
        return top, scores[top]


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents of each query.

    ``queries`` needs ``item_id`` and ``text``. Only documents with a score above 0 count, and equal scores go by
    id. Rows that share an item id form one query. Queries without terms, and terms that no document holds, find nothing.

    Queries are searched for in parts of bounded size, each in one pass over the blocks of its terms.
    """
    spark = index.sparkSession

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, terms, _, _ = counted_terms(text_column(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array(terms)], ["item_id", "term"])

    n_docs, all_length = index.where("term is null").agg(F.sum("size"), F.sum("length")).first()
    result = "item_id long, doc_id long, score long"
    if not n_docs:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    asked = queries.select("item_id", "text").mapInArrow(split, "item_id long, term long").distinct()
    held = index.where("term is not null").groupBy("term").agg(F.sum("size").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    asked = materialize(asked.join(held, "term").select("item_id", "term", weight.alias("weight")), "query-terms")
    parts = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES

    def damping(lengths: np.ndarray) -> np.ndarray:
        return 100 - LENGTH_SHARE + (LENGTH_SHARE * lengths * n_docs) // all_length

    def one_part(part: int) -> DataFrame:
        own = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        items = own.groupBy("item_id").agg(F.collect_list("term")).collect()
        weights = dict(own.select("term", "weight").distinct().collect())

        def best(table: pa.Table) -> pa.Table:
            rows = table.filter(pc.is_null(table["term"]))
            ids, lengths = (np.frombuffer(rows[x][0].as_py(), np.int64) for x in ("docs", "counts"))
            table = table.filter(pc.is_valid(table["term"])).sort_by([("term", "ascending"), ("last", "ascending")])
            lists = _Lists(table, weights, damping(lengths), damping(table["length"].to_numpy()))
            found = [(item, *lists.best(terms, ids, k)) for item, terms in items]
            owner = pa.array([x[0] for x in found], pa.int64()).take(pa.array(np.repeat(np.arange(len(found)), [len(x[1]) for x in found])))
            docs, scores = (np.concatenate([np.zeros(0, np.int64), *(x[i] for x in found)]) for i in (1, 2))
            return pa.table({"item_id": owner, "doc_id": ids[docs], "score": scores})

        asked_for = index.join(own.select("term").distinct(), "term", "left_semi").unionByName(index.where("term is null"))
        return materialize(asked_for.groupBy("shard").applyInArrow(best, result), "shard-results")

    merged = reduce(DataFrame.unionByName, map(one_part, range(parts)))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(index_documents(read_documents(spark, tables_dir)), spark.read.parquet(table_path(tables_dir, "benchmark")))
