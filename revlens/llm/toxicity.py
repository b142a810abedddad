"""Toxicity scores from a factorisation machine over hashed terms.

A text's terms are its distinct words and their first four, five and six bytes, so
that inflected insults share terms. The model adds a weight for every term and
the dot product of latent factors for every pair of terms. A pair such as an
insult next to a group's name can thus count for more than its two words.

The model is fitted on a bounded sample of labelled documents (``TRAIN_ROWS``);
every document is scored on its whole text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.storage import read_documents, text_column
from revlens.llm.words import hashed_prefixes, hashed_words, slices
from revlens.sources.tables import table_path

#: Labelled documents that the model is fitted on, about; fewer if there are fewer.
TRAIN_ROWS = 20_000
#: Hash buckets for terms, and training documents that a bucket must occur in to get a weight.
BUCKET_BITS, SUPPORT = 20, 8
#: A bucket also needs this many standard deviations between its share of positive documents and the overall share.
DEVIATION = 2.0
FACTORS, EPOCHS, BATCH, RATE, DECAY = 8, 12, 128, 0.08, 1e-5
PREFIXES = (4, 5, 6)

_U = np.uint64


@dataclass
class FactorizationMachine:
    """Weights by feature; ``features`` maps a hash bucket to its feature or to -1."""

    features: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def scores(self, terms: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probability for each row of features; row ``i`` ends at ``ends[i + 1]``."""
        linear = _row_sums(self.linear[terms][:, None], ends)[:, 0]
        latent = self.factors[terms]
        pairs = (_row_sums(latent, ends) ** 2 - _row_sums(latent**2, ends)).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs, -30, 30)))


def _row_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(values) + 1, values.shape[1]))
    np.cumsum(values, axis=0, out=sums[1:])
    return sums[ends[1:]] - sums[ends[:-1]]


def term_buckets(texts: pa.Array, features: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(distinct buckets, or features where a map is given, of a run of texts; row ends)."""
    for _, data, offsets in slices(texts):
        words, first, starts, ends = hashed_words(data, offsets)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        found = []
        for terms in (words, *(hashed_prefixes(data, starts, ends, n) for n in PREFIXES)):
            bucket = (terms >> _U(64 - BUCKET_BITS)).astype(np.int64)
            value = bucket if features is None else features[bucket]
            found.append(((row << BUCKET_BITS) + value)[value >= 0])
        both = np.unique(np.concatenate(found))
        yield both & ((1 << BUCKET_BITS) - 1), np.searchsorted(both, np.arange(len(offsets)) << BUCKET_BITS)


def fit(rows: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> FactorizationMachine:
    """Fit by stochastic gradient steps on the log loss, each weight with its own step size."""
    size = 1 << BUCKET_BITS
    seen = np.bincount(np.concatenate([np.zeros(0, np.int64), *rows]), minlength=size)
    share = labels.mean() if len(labels) else 0.0
    positive = np.bincount(np.concatenate([np.zeros(0, np.int64), *(x for x, y in zip(rows, labels) if y)]), minlength=size)
    telling = np.abs(positive - seen * share) >= DEVIATION * np.sqrt(seen * share * (1 - share))
    kept = np.flatnonzero(telling & (seen >= min(SUPPORT, max(2, len(rows) // 50))))
    features = np.full(size, -1)
    features[kept] = np.arange(len(kept))
    rows = [x[x >= 0] for x in (features[x] for x in rows)]
    random = np.random.default_rng(seed)
    weights = np.zeros((len(kept) + 1, 1 + FACTORS))
    weights[:, 1:] = random.normal(0, 0.01, (len(kept) + 1, FACTORS))
    past = np.full(weights.shape, 1e-2)
    bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    for _ in range(EPOCHS if 0 < share < 1 else 0):
        order = random.permutation(len(rows))
        for batch in np.split(order, range(BATCH, len(order), BATCH)):
            own = [rows[i] for i in batch]
            ends = np.cumsum([0, *map(len, own)])
            terms = np.concatenate(own)
            latent = weights[terms, 1:]
            total = _row_sums(latent, ends)
            raw = bias + _row_sums(weights[terms, :1], ends)[:, 0] + (total**2 - _row_sums(latent**2, ends)).sum(axis=1) / 2
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]) / len(batch)
            bias -= 0.5 * error.sum()
            each = np.repeat(error, np.diff(ends))
            parts = each[:, None] * np.hstack([np.ones((len(terms), 1)), np.repeat(total, np.diff(ends), axis=0) - latent])
            touched, local = np.unique(terms, return_inverse=True)
            step = np.stack([np.bincount(local, parts[:, k], len(touched)) for k in range(1 + FACTORS)], axis=1)
            step += DECAY * weights[touched]
            past[touched] += step**2
            weights[touched] -= RATE * step / np.sqrt(past[touched])
    return FactorizationMachine(features, bias, weights[:, 0], weights[:, 1:])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> FactorizationMachine:
    """Fit on about ``rows`` labelled documents, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows with a null in either
    are left out, and an id labelled more than once takes its highest label.
    Without labels, every text scores near zero.
    """
    labels = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.astype(np.int32).tobytes() for buckets, ends in term_buckets(text_column(batch)) for x in np.split(buckets, ends[1:-1])]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.binary())], ["label", "terms"])

    def learn(table: pa.Table) -> pa.Table:
        own = sorted(zip(table["terms"].to_pylist(), table["label"].to_pylist()))
        model = fit([np.frombuffer(x, np.int32).astype(np.int64) for x, _ in own], np.array([float(y) for _, y in own]))
        return pa.table({"model": pa.array([pickle.dumps(model)], pa.binary())})

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("int").alias("label"))
    fitted = sample.mapInArrow(terms, "label int, terms binary").groupBy().applyInArrow(learn, "model binary").first()
    return pickle.loads(fitted.model) if fitted else fit([], np.zeros(0))


def score_documents(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts get the model's base score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.scores(*x) for x in term_buckets(text_column(batch), shared.value.features)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *found]))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: str = "doc_id"):
    """Whether an id is kept out of training: one in five, by its checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train_on_table(spark: SparkSession, docs: DataFrame, tables_dir: str) -> FactorizationMachine:
    """A model fitted on the labels of a table folder, held-out documents left out."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return train(docs, labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with the mark of those held out of training."""
    docs = read_documents(spark, tables_dir)
    scores = score_documents(docs, train_on_table(spark, docs, tables_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
