"""SentencePiece encoding and decoding with shared-prefix dynamic programming.

A text is cut into marked words: a word with the marks of the spaces before it,
signs apart from letters. No piece crosses the cuts, so each distinct word is encoded once. The
distinct words are sorted, which walks their prefix tree depth-first: a word
keeps the forward states of the prefix that it shares with the word before.

The forward state of a position is the last piece of the best segmentation up to
it. For a merge-based vocabulary, "best" is what the merges give, and a piece can
follow another exactly if merging the two alone would leave them as they are.
One state per position is then enough, and the ids equal the library's own.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.storage import read_documents, text_column

MARK = "▁"
#: Distinct words, and pairs of pieces, that a Python worker remembers; it then starts afresh.
REMEMBERED = 600_000


#: A line break with the word that follows at once, or spaces with their word.
_RUNS = re.compile(r"\n[^ \n]*| +[^ \n]*")
#: Spaces with the letters and digits, or with the signs, that follow them.
_PARTS = re.compile(rf"\n|{MARK}*[^\W_]+|{MARK}*(?:[^\w\n{MARK}]|_)+|{MARK}+")


class PieceEncoder:
    """Encodes with a merge-based SentencePiece vocabulary with byte fallback and no normalisation."""

    def __init__(self, model: str):
        loaded = sentencepiece.SentencePieceProcessor(model_file=model)
        self.library = loaded
        usable = [i for i in range(loaded.get_piece_size()) if not (loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_byte(i))]
        self.ids = {loaded.id_to_piece(i): i for i in usable}
        self.score = {loaded.id_to_piece(i): loaded.get_score(i) for i in usable}
        self.longest = max(map(len, self.ids))
        self.bytes = [loaded.piece_to_id(f"<0x{i:02X}>") for i in range(256)]
        self.texts = pa.array(map(self._text, range(loaded.get_piece_size())), pa.large_binary())
        self.follows: dict[tuple[str, str], bool] = {}
        self.inside = {x[i : i + 2] for x in self.ids for i in range(len(x) - 1)}
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by plain merging: best score first, then leftmost."""
        parts = list(text)
        while True:
            best = max(((self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _can_follow(self, last: str, piece: str) -> bool:
        """Whether merging keeps the two apart; with an empty ``last``, whether it makes ``piece``."""
        known = self.follows.get((last, piece))
        if known is None:
            known = self.follows[last, piece] = self.merge(last + piece) == ([last, piece] if last else [piece])
        return known

    def segment(self, words: list[str]) -> Iterator[tuple[str, list[str]]]:
        """(word, pieces) of sorted distinct words; each reuses the states of its shared prefix."""
        before, states, ids, longest, follows = "", [""], self.ids, self.longest, self.follows
        for word in words:
            shared = len(os.path.commonprefix((before, word)))
            del states[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                found = ""
                for start in range(end - longest if end > longest else 0, end):
                    piece = word[start:end]
                    if piece in ids or end - start == 1:
                        last = states[start]
                        if (last or not start) and (follows.get((last, piece)) or self._can_follow(last, piece)):
                            found = piece
                            break
                states.append(found)
            before, end, pieces = word, len(word), []
            while end and states[end]:
                pieces.append(states[end])
                end -= len(states[end])
            yield word, self.merge(word) if end else pieces[::-1]

    def _serialise(self, pieces: list[str]) -> bytes:
        ids: list[int] = []
        for piece in pieces:
            own = self.ids.get(piece)
            ids += [own] if own is not None else [self.bytes[x] for x in piece.encode("utf-8")]
        return np.array(ids, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; an empty text has none."""
        cut = [self._chunks(x) for x in texts]
        new = set().union(*cut).difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = set().union(*cut)
        words = {x: self._words(x) for x in new}
        unseen = set().union(*words.values()).difference(self.words)
        if max(len(self.words) + len(unseen), len(self.follows)) > REMEMBERED:
            self.words.clear()
            self.follows.clear()
            unseen = set().union(*words.values())
        self.words.update((word, self._serialise(found)) for word, found in self.segment(sorted(unseen)))
        self.known.update((x, b"".join(map(self.words.__getitem__, own))) for x, own in words.items())
        return [np.frombuffer(b"".join(map(self.known.__getitem__, x)), np.int32) for x in cut]

    def forget(self) -> None:
        """Free the words seen; what is known about pairs of pieces stays."""
        self.known.clear()
        self.words.clear()

    @staticmethod
    def _chunks(text: str) -> list[str]:
        """Parts of a text that can be encoded apart: those after a single space or a line break.

        A chunk starts with its space, but for a line break, which starts a chunk itself.
        The space of the text's first word is implied.
        """
        if not text:
            return []
        if "  " in text or MARK in text or text[0] == " " or text[-1] == " " or " \n" in text:
            return _RUNS.findall(" " + text.replace(MARK, " "))
        return text.replace("\n", " \n").split(" ")

    def _words(self, chunk: str) -> list[str]:
        """Marked words of a chunk, cut between letters and signs where no piece spans the cut."""
        words: list[str] = []
        for part in _PARTS.findall((chunk if chunk[:1] in (" ", "\n") else " " + chunk).replace(" ", MARK)):
            if words and words[-1][-1] + part[0] in self.inside:
                words[-1] += part
            else:
                words.append(part)
        return words

    def _text(self, piece: int) -> bytes:
        """What a piece stands for in a text."""
        if self.library.is_byte(piece):
            return bytes([self.bytes.index(piece)])
        if self.library.is_control(piece):
            return b""
        return " \u2047 ".encode() if self.library.is_unknown(piece) else self.library.id_to_piece(piece).replace(MARK, " ").encode()

    def decode(self, ids: pa.Array, ends: np.ndarray) -> list[str]:
        """Texts of the ids of several documents, one after the other; ``ends`` starts with 0."""
        found = self.texts.take(ids)
        at = np.frombuffer(found.buffers()[1], np.int64)[ends].tolist() if len(ids) else [0] * len(ends)
        data = memoryview(found.buffers()[2] or b"")
        # The first word's space is implied.
        return [str(data[a + (data[a : a + 1] == b" ") : b], "utf-8", "replace") if a < b else "" for a, b in zip(at, at[1:])]


_encoders: dict[str, PieceEncoder] = {}


def encoder(model: str) -> PieceEncoder:
    """One encoder per Python worker, which outlives its tasks."""
    if model not in _encoders:
        _encoders[model] = PieceEncoder(model)
    return _encoders[model]


def _everywhere(spark: SparkSession, path: str) -> str:
    """Send a small model file to all executors; returns its name there."""
    if os.path.basename(path) not in {os.path.basename(x) for x in spark.sparkContext.listFiles}:
        spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row; null and empty texts have no ids."""
    name = _everywhere(docs.sparkSession, model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(SparkFiles.get(name))
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = own.encode(text_column(part).to_pylist())
                ends = np.cumsum([0, *map(len, ids)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))], ["doc_id", "ids"])
        # Most distinct words are rare, so the next task gains little from them and needs the memory.
        own.forget()

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``ids`` and their ``text`` for every row of ids; null and empty ids give an empty text."""
    name = _everywhere(encoded.sparkSession, model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(SparkFiles.get(name))
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = part.column(1)
                ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
                texts = own.decode(ids.flatten(), ends)
                yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, with the vocabulary in the folder that TOKENIZER_DIR names.

    ``decoded_md5`` is the digest of the text that the ids give back; it equals the
    digest of the document's text, or of an empty one where that is null.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_documents(encode_documents(read_documents(spark, tables_dir), model), model)
    return decoded.select("doc_id", "ids", F.md5("text").alias("decoded_md5"))
