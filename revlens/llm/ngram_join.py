"""Set-similarity join of documents on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join never compares documents that cannot link:

1. Every shingle gets a frequency class from a fixed-size table of counts over
   all documents. All sets are ordered rare shingles first.
2. If two sets link, they differ in at most ``U`` shingles, so their first
   common shingle lies in a short prefix of both. If it is rare, it is an index
   key on its own. If it is frequent, so are all later ones; the prefixes are
   then extended to ``2U + 2`` shingles, where at least one pair of common
   shingles has nothing between them in either set. Frequent shingles are
   therefore indexed as combinations of two neighbours, which are far more
   selective, and one per position rather than all pairs.
3. Documents that share a key fall into the same candidate cluster. Keys go through
   one shuffle; each task first joins the documents that it sees share keys, so a key
   that a large group of near copies holds reaches no task as one large group.
4. Passages that documents quote from each other chain unlike documents together, the more
   the larger the corpus. Clusters of many documents are therefore indexed again by longer
   runs of neighbours, which only documents with most of their text in common share.
5. Clusters are cut into blocks, and each pair of blocks is verified exactly, by counting
   common shingles. A task returns one row per document, never pairs.

Documents with equal sets are joined as one and get their links back at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlens.llm.components import connected_components, local_roots, merge_blocks
from revlens.llm.storage import materialize, read_documents, text_column
from revlens.llm.words import combine, mix, shingles

#: Counters in the frequency table: 2**20 32-bit counts, 4 MB whatever the corpus size.
COUNTER_BITS = 20
#: A shingle is rare if its counter holds at most this many occurrences.
RARE = 2
#: Documents that a task verifies together, about, where clusters are small; larger clusters are indexed again.
CROWD = 256
#: Most neighbouring shingles in a key of the second index.
LONGEST_RUN = 5
#: Documents and shingles in one block of a candidate cluster, about, at most. Each block is sent once for every block of
#: its cluster, so blocks are as large as a task can hold.
BLOCK, BLOCK_SHINGLES = 2048, 1 << 20
#: Keys that a task gathers before it sends them on, to join copies early.
HELD_KEYS = 1 << 21

_U = np.uint64


def _frequency_classes(docs: DataFrame, width: int) -> np.ndarray:
    """Class of each counter: 0 for rare shingles, larger for more frequent ones."""
    size, parts = 1 << COUNTER_BITS, 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            found = list(shingles(text_column(batch), width))
            if found:
                total += np.bincount((np.concatenate(found) >> _U(64 - COUNTER_BITS)).astype(np.int64), minlength=size)
        if total.any():
            small = total.astype(np.uint16 if total.max() < 65536 else np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(parts), pa.int32()), pa.array([x.tobytes() for x in np.split(small, parts)], pa.binary())],
                ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(size // parts, np.int64)
        for x in table["counts"]:
            raw = x.as_py()
            total += np.frombuffer(raw, np.uint16 if len(raw) == 2 * len(total) else np.int64)
        return pa.table({"part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    kind = "part int, counts binary"
    rows = docs.select("text").mapInArrow(count, kind).groupBy("part").applyInArrow(add, kind).collect()
    totals = np.zeros((parts, size // parts), np.int64)
    for row in rows:
        totals[row.part] = np.frombuffer(row.counts, np.int64)
    totals = totals.ravel()
    usual = totals.mean()
    excess = np.maximum((totals - usual - 6 * np.sqrt(usual)) / 8, 1)
    return np.where(totals > RARE, 1 + np.log2(excess), 0).astype(np.uint8)


def index_keys(tokens: np.ndarray, classes: np.ndarray, num: int, den: int) -> np.ndarray:
    """Keys of one sorted set of distinct shingles, for the threshold ``num / den``."""
    n = len(tokens)
    rank = classes[(tokens >> _U(64 - COUNTER_BITS)).astype(np.int64)]
    differ = n * (den - num) // num
    order = np.argsort(rank, kind="stable")[: 2 * differ + 2]
    first, rank = tokens[order], rank[order]
    single = first[: n - -(-num * n // den) + 1][rank[: n - -(-num * n // den) + 1] == 0]
    common = first[rank > 0]
    return np.concatenate([single, combine(mix(common), 2)]).astype(np.int64)


def long_run(num: int, den: int) -> int:
    """Neighbours in a key of the second index for the threshold ``num / den``."""
    return min(LONGEST_RUN, (num - 1) // max(den - num, 1))


def selective_keys(tokens: np.ndarray, classes: np.ndarray, num: int, den: int) -> np.ndarray:
    """As ``index_keys``, by runs of ``long_run`` neighbours.

    Sets that differ in ``U`` shingles share such a run among their first ``run * (U + 1)``
    ones if they have that many. Shorter sets, and all that may link with them, keep their usual keys too.
    """
    n, run = len(tokens), long_run(num, den)
    least = -(-run * num // (num - run * (den - num)))
    keys = [index_keys(tokens, classes, num, den)] if n * num < least * den else []
    if n >= least:
        rank = classes[(tokens >> _U(64 - COUNTER_BITS)).astype(np.int64)]
        first = tokens[np.argsort(rank, kind="stable")[: run * (n * (den - num) // num + 1)]]
        keys.append(combine(mix(first), run).astype(np.int64))
    return np.concatenate(keys)


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """One row per document: set size and two digests of its set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, left, right = [], [], []
            for found in shingles(text_column(batch), width):
                tokens = np.unique(found)
                sizes.append(len(tokens))
                left.append(int(np.sum(mix(tokens), dtype=_U).astype(np.int64)))
                right.append(int(np.sum(mix(tokens ^ _U(0xA5A5A5A5A5A5A5A5)), dtype=_U).astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(left, pa.int64()), pa.array(right, pa.int64())],
                ["doc_id", "n_shingles", "left", "right"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, left long, right long")


def thin_postings(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connections between documents with fewer (key, document) rows.

    The first document of a key stays under it. Every other one is tied to that
    first document once, under a key of their own, however many keys they share.
    """
    order = np.argsort(keys, kind="stable")
    fresh = np.ones(len(keys), bool)
    fresh[1:] = np.diff(keys[order]) != 0
    pivots = np.empty_like(owners)
    pivots[order] = owners[order][np.flatnonzero(fresh)[np.cumsum(fresh) - 1]]
    kept = np.zeros(len(keys), bool)
    kept[order[fresh]] = True
    tied = np.unique(np.stack([pivots, owners], axis=1)[pivots != owners], axis=0)
    heads = np.unique(tied[:, 0])
    ties = mix(np.concatenate([tied[:, 0], heads]).astype(_U) ^ _U(0x5BD1E9955BD1E995)).astype(np.int64)
    return np.concatenate([keys[kept], ties]), np.concatenate([owners[kept], tied[:, 1], heads])


def _postings(docs: DataFrame, width: int, keys_of) -> DataFrame:
    """(key, id) rows whose shared keys connect all documents that may link; ``keys_of`` gives the keys of a set."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def thinned(keys: list[np.ndarray], ids: list[int]) -> pa.RecordBatch:
            rows = thin_postings(np.concatenate(keys), np.repeat(np.array(ids, np.int64), [len(x) for x in keys]))
            return pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["key", "id"])

        keys, ids, held = [], [], 0
        for batch in batches:
            for doc_id, found in zip(batch.column(0).to_pylist(), shingles(text_column(batch), width)):
                keys.append(keys_of(np.unique(found)))
                ids.append(doc_id)
                held += len(keys[-1])
                if held >= HELD_KEYS:
                    yield thinned(keys, ids)
                    keys, ids, held = [], [], 0
        if keys:
            yield thinned(keys, ids)

    return docs.select("doc_id", "text").mapInArrow(post, "key long, id long")


def candidate_clusters(docs: DataFrame, width: int, classes, num: int, den: int) -> DataFrame:
    """(id, component_id) of documents that may link; those that do are in one cluster."""

    def cluster(rows: DataFrame, keys) -> DataFrame:
        pivot = F.min("id").over(Window.partitionBy("key"))
        postings = _postings(rows, width, lambda tokens: keys(tokens, classes.value, num, den))
        return connected_components(postings.select(F.col("id").alias("a"), pivot.alias("b")).where("a != b").distinct())

    found = materialize(cluster(docs, index_keys), "clusters")
    if long_run(num, den) <= 2:
        return found
    large = found.groupBy("component_id").count().where(F.col("count") > CROWD)
    crowded = materialize(found.join(large, "component_id", "left_semi").select("id"), "crowded")
    if crowded.isEmpty():
        return found
    again = cluster(docs.join(crowded.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi"), selective_keys)
    return materialize(found.join(crowded, "id", "left_anti").unionByName(again), "clusters")


def _verify(num: int, den: int):
    """Exact links between the documents of a group; one row for each document."""

    def links(members: list[np.ndarray]) -> np.ndarray:
        n = len(members)
        owner = np.repeat(np.arange(n), [len(x) for x in members])
        tokens, local = np.unique(np.concatenate(members), return_inverse=True)
        seen = np.bincount(local, minlength=len(tokens))
        shared = np.flatnonzero(seen > 1)
        places = np.full(len(tokens), -1)
        places[shared] = np.arange(len(shared))
        place = places[local]
        owner, place = owner[place >= 0], place[place >= 0]
        order = np.argsort(place, kind="stable")
        owner, place = owner[order], place[order]
        common = np.zeros((n, n), np.float32)
        for start in range(0, len(shared), 1024):
            a, b = np.searchsorted(place, [start, start + 1024])
            part = np.zeros((n, min(1024, len(shared) - start)), np.float32)
            part[owner[a:b], place[a:b] - start] = 1
            common += part @ part.T
        size = np.array([len(x) for x in members])
        linked = np.zeros((n, n), bool)
        for start in range(0, n, 256):
            rows = slice(start, start + 256)
            both = common[rows].astype(np.int64)
            linked[rows] = den * both >= num * (size[rows, None] + size[None, :] - both)
        np.fill_diagonal(linked, False)
        return linked

    def verify(table: pa.Table) -> pa.Table:
        ids, cluster = table["id"].to_numpy(), table["cluster"].to_numpy()
        block, copies = table["block"].to_numpy(), table["copies"].to_numpy()
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        tokens = table["tokens"]
        root, count = ids.copy(), np.zeros(len(ids), np.int64)
        order = np.argsort(cluster, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(cluster[order])) + 1):
            own = own[np.argsort(ids[own])]
            linked = links([np.frombuffer(tokens[int(i)].as_py(), _U) for i in own])
            if low != high:
                linked &= block[own][:, None] != block[own][None, :]
            root[own] = ids[own][local_roots(linked)]
            count[own] = linked @ copies[own]
        return pa.table({"id": ids, "root": root, "links": count})

    return verify


def similar_documents(docs: DataFrame, width: int = 5, num: int = 4, den: int = 5) -> DataFrame:
    """Documents with their near-duplicate component.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two
    documents link when the similarity of their sets of ``width``-word shingles
    is at least ``num / den``, which must be 3/4 or more. Returns one row per row of ``docs``:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest document id
    reachable by links, its own included) and ``n_links`` (documents linked
    directly). Texts that are null, empty or blank have no shingles and link
    with nothing. Rows with a null id are left out. An empty table gives an
    empty result. Repeated ids must hold equal texts.
    """
    if not 3 * den <= 4 * num <= 4 * den:
        raise ValueError("the threshold must lie between 3/4 and 1")
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    spark = docs.sparkSession
    classes = spark.sparkContext.broadcast(_frequency_classes(docs, width))
    sets = materialize(_sets(docs, width), "shingle-sets")
    alike = sets.where("n_shingles > 0").groupBy("left", "right", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    alike = materialize(alike, "distinct-sets")

    different = docs.join(alike.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    clusters = candidate_clusters(different, width, classes, num, den)

    members = clusters.join(alike.select("id", "copies", "n_shingles"), "id")
    most = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    sizes = members.groupBy("component_id").agg(F.ceil(most).cast("int").alias("blocks"))
    groups = max(1, clusters.count() // CROWD)
    members = members.join(sizes, "component_id").select(
        "id", "copies", F.col("component_id").alias("cluster"), "blocks",
        F.expr("cast(pmod(xxhash64(id), blocks) as int)").alias("block"))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.unique(x).tobytes() for x in shingles(text_column(batch), width)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(tokens, pa.binary())], [*batch.schema.names[:-1], "tokens"])

    texts = docs.withColumnRenamed("doc_id", "id").join(members, "id").dropDuplicates(["id"])
    texts = texts.select("id", "copies", "cluster", "blocks", "block", "text").mapInArrow(
        tokenize, "id long, copies long, cluster long, blocks int, block int, tokens binary")
    tiles = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "copies", "cluster", "block", "tokens",
        F.when(F.col("blocks") > 1, F.col("cluster")).otherwise(-1 - F.pmod(F.xxhash64("cluster"), F.lit(groups))).alias("tile"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = materialize(tiles.groupBy("tile", "low", "high").applyInArrow(
        _verify(num, den), "id long, root long, links long"), "links")

    named = alike.join(merge_blocks(found), "id", "left").select(
        "left", "right", "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sets.select("doc_id", "n_shingles", "left", "right").join(named, ["left", "right", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document: 3-word shingles, similarity 0.9 or more."""
    return similar_documents(read_documents(spark, tables_dir), width=3, num=90, den=100)
