"""Cleans a document table for training, stage by stage, and encodes what is left.

Each stage takes the documents that the one before kept. All but the last return
the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontamination, line_dedup, ngram_join, pieces, toxicity
from revlens.llm.storage import materialize, read_documents
from revlens.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half; rows without an id stay."""
    scores = toxicity.score_documents(docs, toxicity.train_on_table(spark, docs, tables_dir))
    toxic = scores.where("score >= 0.5").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; those left empty by that go."""
    emptied = (F.col("n_dropped") > 0) & (F.trim("row.text") == "")
    return _with_length(line_dedup.clean_lines(docs).where(~F.coalesce(emptied, F.lit(False))).select("row.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group: five-word shingles, similarity 0.8 or more.

    Rows that repeat both id and text are copies too: one of them stays. Rows without an id all stay.
    """
    groups = ngram_join.similar_documents(docs, width=5, num=4, den=5)
    kept = docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti")
    # Few ids repeat, if any; written first, so that Spark can see that and need not sort the texts for them.
    again = materialize(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    return kept.join(again, "doc_id", "left_anti").unionByName(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    leaks = decontamination.leaked_items(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of each document, with the vocabulary in the folder that TOKENIZER_DIR names."""
    return pieces.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a table folder, each written before the next begins."""
    return reduce(
        lambda docs, stage: materialize(stage[1](spark, docs, tables_dir), stage[0]), STAGES, read_documents(spark, tables_dir))
