"""Reproducible sampling, train/test splitting and class weights.

Membership is a function of the review key and the seed only, so copies of
one review travel together and a rerun on a repartitioned table selects the
same rows. Spark's ``sample`` and ``randomSplit`` depend on partitioning;
they remain available with ``method="random"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import unit_hash
from revlens.schema import REVIEW_COLUMNS, SAMPLE_FRACTION, SEED, TRAIN_RATIO


def _key(df: DataFrame, key: str) -> Column:
    """The row key; a missing key falls back to a digest of the row's review columns."""
    content = [c for c in REVIEW_COLUMNS if c in df.columns] or df.columns
    return F.coalesce(F.col(key), F.sha2(F.to_json(F.struct(*content)), 256))


def _check_fraction(fraction: float, name: str) -> None:
    if not (0.0 < fraction <= 1.0):
        raise ValueError(f"{name} must be above 0 and at most 1, got {fraction}")


def sample_reviews(
    df: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
    key: str = "review_id",
    method: str = "hash",
) -> DataFrame:
    """Unstratified sample without replacement: each key kept with probability ``fraction``."""
    _check_fraction(fraction, "fraction")
    if method == "random":
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    if method != "hash":
        raise ValueError(f"unknown method {method!r}")
    return df.where(unit_hash(_key(df, key), seed, "sample") < F.lit(fraction))


def split_side(df: DataFrame, train_ratio: float = TRAIN_RATIO, seed: int = SEED, key: str = "review_id") -> Column:
    """``train`` or ``test`` for each row, drawn independently of the sample."""
    return F.when(unit_hash(_key(df, key), seed, "split") < F.lit(train_ratio), F.lit("train")).otherwise(
        F.lit("test")
    )


def split_train_test(
    df: DataFrame,
    train_ratio: float = TRAIN_RATIO,
    seed: int = SEED,
    key: str = "review_id",
    method: str = "hash",
) -> tuple[DataFrame, DataFrame]:
    """The training and test sides of an unstratified split."""
    _check_fraction(train_ratio, "train_ratio")
    if method == "random":
        train, test = df.randomSplit([train_ratio, 1.0 - train_ratio], seed=seed)
        return train, test
    if method != "hash":
        raise ValueError(f"unknown method {method!r}")
    side = split_side(df, train_ratio, seed, key)
    return df.where(side == F.lit("train")), df.where(side == F.lit("test"))


def class_weight_table(train: DataFrame, label: str = "label") -> DataFrame:
    """(label, rows, weight) with weight = N / (K * rows), so every class carries N / K in total."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    total = F.sum("rows").over(everything)
    classes = F.count(F.lit(1)).over(everything)
    return counts.select(
        F.col(label).cast("double").alias(label),
        "rows",
        (total.cast("double") / (classes * F.col("rows"))).alias("weight"),
    )


def with_class_weights(
    train: DataFrame, label: str = "label", out: str = "weight", counts_from: DataFrame | None = None
) -> DataFrame:
    """Adds inverse-frequency weights; the per-class table has one row per class, so it is broadcast.

    ``counts_from`` gives the rows to count classes on when ``train`` is
    costly to recompute (for example featurized rows); by default ``train``.
    """
    source = counts_from if counts_from is not None else train
    weights = class_weight_table(source, label).select(label, F.col("weight").alias(out))
    return train.join(F.broadcast(weights), label, "left")
