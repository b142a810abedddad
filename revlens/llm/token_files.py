"""Token files: each document's ids compressed apart, for quick access to short documents.

A data set is a folder with two Parquet tables. ``dictionary`` holds one row: a
zstandard dictionary trained on serialised ids, and its SHA-256. ``blocks`` holds runs of documents in
ascending id order: their ids, token counts, the offset of each document's frame, all frames in one
binary value, and the hash of the dictionary they need. One document is read by
cutting its frame out of its block. Ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from revlens.llm.storage import read_documents, text_column, work_dir

#: Documents in a block; documents that the dictionary is trained on, about; its size.
BLOCK, SAMPLE, DICTIONARY_BYTES = 512, 1000, 65_536
END = np.zeros(1, "<u4").tobytes()
#: Distinct words that a Python worker remembers; it then starts afresh.
REMEMBERED = 700_000
#: New words that are encoded as one text.
TOGETHER = 256

_DOCS = "doc_ids array<long>, counts array<long>, offsets array<long>, frames binary, dictionary string"
#: White space other than a space or a line break.
_OTHER_SPACES = [x for x in map(chr, range(0x3001)) if x.isspace() and x not in " \n"]


def _apart(text: str) -> bool:
    """Whether a text has white space other than single spaces and line breaks."""
    return any(x in text for x in ("  ", " \n", "\n ", "\n\n", *_OTHER_SPACES))


class WordTokenizer:
    """Encodes texts with a byte-level vocabulary, each distinct word once.

    The vocabulary's own rule never joins a word with the space after it, so a text with
    single spaces can be cut before them. Any other text is encoded whole. New words go to
    the library many at a time; the ids whose tokens start with a space tell them apart again.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        space = self.library.encode(" a", add_special_tokens=False).tokens[0][0]
        self.spaced = np.array([(self.library.id_to_token(i) or "").startswith(space) for i in range(self.library.get_vocab_size())])
        self.first: dict[str, bytes] = {}
        self.later: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(x)}I", *x.ids) for x in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Words with their ids, each with a space before it."""
        runs = [words[k : k + TOGETHER] for k in range(0, len(words), TOGETHER)]
        for run, ids in zip(runs, self._encode([" " + " ".join(x) for x in runs])):
            starts = np.flatnonzero(self.spaced[np.frombuffer(ids, "<u4")])
            if len(starts) == len(run) and starts[0] == 0:
                cuts = [*(4 * starts).tolist(), len(ids)]
                yield from zip(run, [ids[a:b] for a, b in zip(cuts, cuts[1:])])
            else:
                yield from zip(run, self._encode([" " + x for x in run]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Serialised ids of each text; words are told apart and gathered as Arrow columns."""
        apart = [_apart(x) for x in texts]
        whole = iter(self._encode([x for x, y in zip(texts, apart) if y]))
        words = pc.split_pattern(pa.array([x for x, y in zip(texts, apart) if not y], pa.large_string()), " ")
        bounds = words.offsets.to_numpy()
        coded = words.flatten().dictionary_encode()
        distinct, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy().copy()
        if len(self.first) + len(self.later) > REMEMBERED:
            self.first.clear()
            self.later.clear()
        new = [x for x in distinct if x not in self.later]
        # White space at a word's end, as the last one of a text may have, would join the next word's space.
        edge = [x for x in new if not x or "\n" in (x[0], x[-1])]
        self.later.update(zip(edge, self._encode([" " + x for x in edge])))
        self.later.update(self._encode_words([x for x in new if x and "\n" not in (x[0], x[-1])]))
        # A text's first word has no space before it.
        begins = [distinct[k] for k in codes[bounds[:-1]]]
        unseen = list(set(begins).difference(self.first))
        self.first.update(zip(unseen, self._encode(unseen)))
        codes[bounds[:-1]] = len(distinct) + np.arange(len(begins))
        table = pa.array([*map(self.later.__getitem__, distinct), *map(self.first.__getitem__, begins)], pa.large_binary())
        found = table.take(pa.array(codes))
        at = np.frombuffer(found.buffers()[1], np.int64)[bounds].tolist() if len(codes) else []
        data = memoryview(found.buffers()[2] or b"")
        cut = (bytes(data[a:b]) for a, b in zip(at, at[1:]))
        return [next(whole if x else cut) for x in apart]


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def _dictionary(docs: DataFrame, name: str) -> bytes:
    """A dictionary trained on a bounded sample; empty if there are too few documents for one.

    Of each sampled document it sees at most ``DICTIONARY_BYTES`` of ids. That only affects how well texts compress.
    """
    share = min(1.0, SAMPLE / max(1, docs.count()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _tokenizer(SparkFiles.get(name)).encode(text_column(batch).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([x[:DICTIONARY_BYTES] for x in ids], pa.binary())], ["ids"])

    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).select("text")
    sample = sorted(bytes(x.ids) for x in chosen.mapInArrow(encode, "ids binary").collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [x for x in sample if x]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode ``docs`` (``doc_id``, ``text``; other columns are ignored) and write them to a new folder.

    ``tokenizer`` is the file of a byte-level vocabulary. Every document ends with id 0; a null or
    empty text has only that. Repeated ids are kept, next to one another, and null ids come first.
    """
    spark = docs.sparkSession
    name = os.path.basename(tokenizer)
    if name not in {os.path.basename(x) for x in spark.sparkContext.listFiles}:
        spark.sparkContext.addFile(tokenizer)
    trained = _dictionary(docs, name)
    digest = hashlib.sha256(trained).hexdigest()
    spark.createDataFrame([(digest, bytearray(trained))], "sha256 string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast(trained)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, trained = _tokenizer(SparkFiles.get(name)), shared.value
        frames = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        block = 0
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                ids = [x + END for x in words.encode(text_column(part).to_pylist())]
                packed = [frames.compress(x) for x in ids]
                row = {"part": TaskContext.get().partitionId(), "block": block, "doc_ids": part.column(0).to_pylist(), "counts": [len(x) // 4 for x in ids],
                       "offsets": np.cumsum([0, *map(len, packed)]).tolist(), "frames": b"".join(packed), "dictionary": digest}
                block += 1
                yield pa.RecordBatch.from_pylist([row], pa.schema([
                    ("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
                    ("offsets", pa.list_(pa.int64())), ("frames", pa.binary()), ("dictionary", pa.string())]))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, f"part int, block int, {_DOCS}").write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (serialised) of every document of a folder."""
    held = spark.read.parquet(f"{path}/dictionary").first()
    shared = spark.sparkContext.broadcast((held.sha256, bytes(held.dictionary)))
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    inside = F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")
    starts = sizes.select("part", "block", inside.alias("inside")).join(parts, "part").select("part", "block", (F.col("base") + F.col("inside")).alias("start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, trained = shared.value
        frames = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        for batch in batches:
            for k in range(len(batch)):
                row = {x: batch.column(i)[k].as_py() for i, x in enumerate(batch.schema.names)}
                if row["dictionary"] != digest:
                    raise ValueError("a block was written with another dictionary")
                ids = [frames.decompress(row["frames"][a:b]) for a, b in zip(row["offsets"], row["offsets"][1:])]
                at = row["start"] + np.cumsum([0, *row["counts"]])[:-1]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(at, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    return blocks.join(starts, ["part", "block"]).drop("part", "block").mapInArrow(unpack, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document's ids, as read back from its token files."""
    path = work_dir(spark, "token-files")
    write_token_files(read_documents(spark, tables_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
