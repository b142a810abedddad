"""Text features: tokens, stop-word filtering, hashed term counts, IDF and the assembled vector.

The featurizer is an MLlib pipeline, fitted once on training rows and saved
with each model, so training and scoring share one definition. Slots
0..num_features-1 hold TF-IDF weights of hashed terms; the next four hold
the numeric features of ``revlens.schema.NUMERIC_FEATURES``, unscaled.

Vectors are inspected as (slot, value) rows of their stored form, which
keeps sparse vectors sparse and never expands them to full width.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.schema import NUM_TEXT_FEATURES, NUMERIC_FEATURES


def english_stop_words() -> list[str]:
    """MLlib's default English stop-word list (181 words, including not, no and don't)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokenizer(text_col: str = "review_body", out: str = "words") -> Tokenizer:
    """Lower-cases and splits at each ASCII whitespace character; trailing empty tokens go."""
    return Tokenizer(inputCol=text_col, outputCol=out)


def stop_word_remover(in_col: str = "words", out: str = "filtered_words", stop_words: list[str] | None = None):
    """Drops stop words, matched without regard to case; empty tokens stay."""
    return StopWordsRemover(
        inputCol=in_col,
        outputCol=out,
        stopWords=stop_words if stop_words is not None else english_stop_words(),
        caseSensitive=False,
        locale="en_US",
    )


def hashing_tf(in_col: str = "filtered_words", out: str = "raw_features", num_features: int = NUM_TEXT_FEATURES):
    """Term counts per MurmurHash3 bucket; colliding terms add up."""
    return HashingTF(inputCol=in_col, outputCol=out, numFeatures=num_features)


def idf(in_col: str = "raw_features", out: str = "tfidf") -> IDF:
    """Weights counts by ln((docs + 1) / (doc_freq + 1)), no frequency floor."""
    return IDF(inputCol=in_col, outputCol=out)


def assembler(out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=["tfidf", *NUMERIC_FEATURES], outputCol=out)


def featurizer_pipeline(
    text_col: str = "review_body", num_features: int = NUM_TEXT_FEATURES, stop_words: list[str] | None = None
) -> Pipeline:
    """Tokenizer, stop words, hashed counts, IDF, assembler: one estimator for the whole vector."""
    return Pipeline(
        stages=[
            tokenizer(text_col),
            stop_word_remover(stop_words=stop_words),
            hashing_tf(num_features=num_features),
            idf(),
            assembler(),
        ]
    )


def fit_featurizer(train: DataFrame, **kwargs) -> PipelineModel:
    """Fits the featurizer (only IDF learns anything) on training rows with numeric features."""
    return featurizer_pipeline(**kwargs).fit(train)


def term_pipeline(text_col: str = "review_body", num_features: int = NUM_TEXT_FEATURES) -> PipelineModel:
    """The stateless front of the featurizer: tokens, filtered tokens and hashed counts."""
    return PipelineModel(
        stages=[tokenizer(text_col), stop_word_remover(), hashing_tf(num_features=num_features)]
    )


def vector_entries(vector: str | Column) -> Column:
    """Array of the (slot, value) pairs of an ML vector that are not 0, ascending, without expanding sparse ones."""
    v = F.unwrap_udt(vector)
    dense = F.transform(v["values"], lambda x, i: F.struct(i.alias("slot"), x.alias("value")))
    sparse = F.arrays_zip(v["indices"].alias("slot"), v["values"].alias("value"))
    return F.filter(F.when(v["type"] == 1, dense).otherwise(sparse), lambda x: x["value"] != 0)


def explode_vector(df: DataFrame, keys: list[str], vector: str) -> DataFrame:
    """One (keys, slot, value) row per non-zero vector entry."""
    return df.select(*keys, F.inline(vector_entries(vector)))


def idf_table(spark: SparkSession, model) -> DataFrame:
    """(bucket, doc_freq, idf) for every bucket seen in at least one document.

    The table comes from the fitted model's parameters, which are as wide as
    the hash space, not as long as the data.
    """
    freqs = model.docFreq
    weights = model.idf.toArray().tolist()
    rows = [(i, int(f), float(w)) for i, (f, w) in enumerate(zip(freqs, weights)) if f > 0]
    return spark.createDataFrame(rows, "bucket int, doc_freq bigint, idf double")
