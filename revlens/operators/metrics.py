"""Evaluation metrics of prediction tables, grouped by any key columns.

Every metric starts from a grouped count, so the rows of a big run or model
are combined map-side before anything is shuffled. Per-class and per-bin
tables are small (classes or bins times groups) and carry the rest.

Ratios with a zero divisor are 0 inside the class-weighted metrics and null
for a whole metric that has no rows to stand on (AUC with one class, R2 of
constant labels).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Score buckets used to spread the running counts of an ROC curve over tasks: so many runs of so many.
ROC_RUNS = 32


def _cols(keys: list[str]) -> list[Column]:
    return [F.col(k) for k in keys]


def _weight(weight: str | None) -> Column:
    return F.col(weight) if weight else F.lit(1)


def _score_points(scored: DataFrame, keys: list[str], label: str, score: str, weight: str | None = None) -> DataFrame:
    """Positives and negatives at each distinct score of each group (rows, or summed weights)."""
    valid = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    w = _weight(weight)
    return valid.groupBy(*_cols(keys), F.col(score).alias("score")).agg(
        F.coalesce(F.sum(F.when(F.col(label) == 1.0, w)), F.lit(0)).alias("p"),
        F.coalesce(F.sum(F.when(F.col(label) == 0.0, w)), F.lit(0)).alias("n"),
    )


def _bucketed(points: DataFrame, keys: list[str], runs: int) -> DataFrame:
    """Adds ``bucket``, in score order, with about equally many distinct scores of a group in each.

    The edges are quantiles from one mergeable sketch per group, so scores that crowd in one place still
    spread over all ``runs`` squared buckets. A score finds its run among every ``runs``-th edge first, then its place in it.
    """
    many = runs * runs
    marks = [i / many for i in range(1, many)]
    edges = points.groupBy(*_cols(keys)).agg(F.percentile_approx("score", marks).alias("_edges"))
    edges = edges.select(
        *keys,
        F.transform(F.sequence(F.lit(1), F.lit(runs - 1)), lambda i: F.element_at("_edges", i * runs)).alias("_firsts"),
        F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda i: F.slice("_edges", i * runs + 1, runs - 1)).alias("_places"))
    placed = points.join(edges, keys) if keys else points.join(edges)

    def below(column: Column) -> Column:
        return F.size(F.filter(column, lambda x: x <= F.col("score")))

    placed = placed.withColumn("_run", below(F.col("_firsts")))
    inside = below(F.get("_places", F.col("_run")))
    return placed.withColumn("bucket", F.col("_run") * runs + inside).drop("_run", "_firsts", "_places")


def roc_auc(
    scored: DataFrame,
    keys: list[str],
    label: str = "label",
    score: str = "score",
    runs: int = ROC_RUNS,
    weight: str | None = None,
) -> DataFrame:
    """Exact ROC area per group: keys, positives, negatives, auc.

    auc = sum over positives of (negatives scored lower + half the negatives
    scored equal) / (positives * negatives), null unless both classes occur.
    Running negative counts come from score buckets: a window inside each
    bucket, plus the negatives of all lower buckets from a small per-bucket
    table, so no task ever holds every score of a large group. ``weight``
    names a column of row multiplicities, for pre-counted input.
    """
    points = _bucketed(_score_points(scored, keys, label, score, weight), keys, runs)
    per_bucket = points.groupBy(*_cols(keys), "bucket").agg(F.sum("n").alias("bucket_n"))
    lower = Window.partitionBy(*_cols(keys)).orderBy("bucket")
    offsets = per_bucket.select(
        *keys, "bucket", (F.sum("bucket_n").over(lower) - F.col("bucket_n")).alias("neg_before")
    )
    inside = Window.partitionBy(*_cols(keys), F.col("bucket")).orderBy("score").rowsBetween(
        Window.unboundedPreceding, -1
    )
    points = points.withColumn("neg_inside", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    joined = points.join(offsets, keys + ["bucket"])
    below = F.col("neg_before") + F.col("neg_inside")
    totals = joined.groupBy(*_cols(keys)).agg(
        F.sum("p").alias("positives"),
        F.sum("n").alias("negatives"),
        F.sum(F.col("p") * (below + F.col("n") / 2.0)).alias("wins"),
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    auc = F.when(both, F.col("wins") / (F.col("positives").cast("double") * F.col("negatives")))
    return totals.select(*keys, "positives", "negatives", auc.alias("auc"))


def roc_auc_binned(
    scored: DataFrame,
    keys: list[str],
    label: str = "label",
    score: str = "score",
    num_bins: int = 1000,
    runs: int = ROC_RUNS,
) -> DataFrame:
    """Approximate ROC area through at most about ``num_bins`` thresholds per group.

    Distinct scores, sorted from high to low, are grouped into runs of
    ``distinct // num_bins`` consecutive scores (no grouping below two), and the
    curve through the run boundaries is integrated by trapezoids. Distinct
    score ranks come from the same bucketed running counts as the exact AUC.
    """
    points = _bucketed(_score_points(scored, keys, label, score), keys, runs)
    per_bucket = points.groupBy(*_cols(keys), "bucket").agg(F.count(F.lit(1)).alias("bucket_d"))
    higher = Window.partitionBy(*_cols(keys)).orderBy(F.desc("bucket"))
    whole = Window.partitionBy(*_cols(keys))
    offsets = per_bucket.select(
        *keys,
        "bucket",
        (F.sum("bucket_d").over(higher) - F.col("bucket_d")).alias("rank_before"),
        F.sum("bucket_d").over(whole).alias("distinct_scores"),
    )
    inside = Window.partitionBy(*_cols(keys), F.col("bucket")).orderBy(F.desc("score"))
    points = points.withColumn("rank_inside", F.row_number().over(inside) - 1)
    ranked = points.join(offsets, keys + ["bucket"])
    rank = F.col("rank_before") + F.col("rank_inside")
    grouping = F.floor(F.col("distinct_scores") / num_bins)
    bin_id = F.when(grouping < 2, rank).otherwise(F.floor(rank / grouping)).cast("bigint")
    bins = ranked.groupBy(*_cols(keys), bin_id.alias("bin")).agg(
        F.sum("p").alias("p"), F.sum("n").alias("n")
    )
    earlier = Window.partitionBy(*_cols(keys)).orderBy("bin")
    bins = bins.withColumn("tp_before", F.sum("p").over(earlier) - F.col("p"))
    totals = bins.groupBy(*_cols(keys)).agg(
        F.sum("p").alias("positives"),
        F.sum("n").alias("negatives"),
        F.sum(F.col("n") * (F.col("tp_before") + F.col("p") / 2.0)).alias("area"),
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    auc = F.when(both, F.col("area") / (F.col("positives").cast("double") * F.col("negatives")))
    return totals.select(*keys, "positives", "negatives", auc.alias("auc"))


def confusion_counts(
    preds: DataFrame, keys: list[str], label: str = "label", prediction: str = "prediction", weight: str | None = None
) -> DataFrame:
    """Rows per observed (label, prediction) pair of each group; pairs never seen are absent."""
    valid = preds.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return valid.groupBy(*_cols(keys), F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.sum(_weight(weight)).cast("bigint").alias("count")
    )


def class_metrics_from_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 from confusion counts.

    For class c, w_c is its share of actual labels; precision sums
    w_c * TP_c / predicted_c, recall sums w_c * TP_c / actual_c (which equals
    accuracy) and f1 sums w_c * F1_c. A zero divisor gives 0.
    """
    tp = F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(F.lit(0))
    sides = F.array(
        F.struct(F.col("label").alias("cls"), F.col("count").alias("actual"), F.lit(0).cast("bigint").alias("predicted"),
                 tp.cast("bigint").alias("tp")),
        F.struct(F.col("prediction").alias("cls"), F.lit(0).cast("bigint").alias("actual"),
                 F.col("count").alias("predicted"), F.lit(0).cast("bigint").alias("tp")),
    )
    per_class = (
        counts.select(*keys, F.inline(sides))
        .groupBy(*_cols(keys), "cls")
        .agg(F.sum("actual").alias("actual"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp"))
    )
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("actual")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2.0 * p * r, p + r), F.lit(0.0))
    per_class = per_class.select(*keys, "actual", "tp", p.alias("p"), r.alias("r"), f1.alias("f1"))
    g = per_class.groupBy(*_cols(keys)).agg(
        F.sum("actual").alias("rows"),
        F.sum("tp").alias("correct"),
        F.sum(F.col("actual") * F.col("p")).alias("wp"),
        F.sum(F.col("actual") * F.col("r")).alias("wr"),
        F.sum(F.col("actual") * F.col("f1")).alias("wf"),
    )
    n = F.col("rows").cast("double")
    return g.select(
        *keys,
        "rows",
        F.try_divide(F.col("correct").cast("double"), n).alias("accuracy"),
        F.try_divide(F.col("wp"), n).alias("precision"),
        F.try_divide(F.col("wr"), n).alias("recall"),
        F.try_divide(F.col("wf"), n).alias("f1"),
    )


def classification_metrics(
    preds: DataFrame, keys: list[str], label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """keys, rows, accuracy, precision, recall, f1 per group of a prediction table."""
    return class_metrics_from_counts(confusion_counts(preds, keys, label, prediction), keys)


def regression_metrics(
    preds: DataFrame, keys: list[str], label: str = "label", prediction: str = "prediction", weight: str | None = None
) -> DataFrame:
    """keys, rows, rmse, mae, r2 per group; r2 is null when every label is equal.

    r2 = 1 - SSE / SST with SST about the group's own label mean. Weighted
    input takes a second pass over the deviations from a per-group mean.
    """
    valid = preds.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(prediction) - F.col(label)
    if weight is None:
        g = valid.groupBy(*_cols(keys)).agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(err * err).alias("mse"),
            F.avg(F.abs(err)).alias("mae"),
            F.var_pop(F.col(label)).alias("var_label"),
            (F.min(label) != F.max(label)).alias("varied"),
        )
    else:
        w = F.col(weight)
        first = valid.groupBy(*_cols(keys)).agg(
            F.sum(w).alias("rows"),
            F.sum(w * err * err).alias("sse"),
            F.sum(w * F.abs(err)).alias("sae"),
            F.sum(w * F.col(label)).alias("sl"),
            (F.min(label) != F.max(label)).alias("varied"),
        ).withColumn("mean_label", F.col("sl") / F.col("rows"))
        dev = (
            valid.join(first.select(*keys, "mean_label"), keys)
            .groupBy(*_cols(keys))
            .agg(F.sum(w * (F.col(label) - F.col("mean_label")) ** 2).alias("sst"))
        )
        g = first.join(dev, keys).select(
            *keys,
            F.col("rows").cast("bigint").alias("rows"),
            (F.col("sse") / F.col("rows")).alias("mse"),
            (F.col("sae") / F.col("rows")).alias("mae"),
            (F.col("sst") / F.col("rows")).alias("var_label"),
            "varied",
        )
    r2 = F.when(F.col("varied") & (F.col("var_label") > 0), F.lit(1.0) - F.col("mse") / F.col("var_label"))
    return g.select(*keys, "rows", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"))


def confusion_matrix(
    counts: DataFrame, groups: DataFrame, keys: list[str], percent: bool = False, max_classes: int = 3
) -> DataFrame:
    """Square matrix per group: one row per actual class 0..K-1, columns predicted_0.. .

    ``groups`` holds ``keys`` and ``k`` (the class count) for every group to
    show; classes never observed still get a row, and missing cells are 0.
    Columns beyond K are null. With ``percent`` each cell is 100 times its
    share of the row, and an empty row stays 0.
    """
    grid = groups.select(*keys, "k", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("actual"))
    cells = counts.where(F.col("label") == F.floor("label")).select(
        *keys, F.col("label").cast("int").alias("actual"), "prediction", "count"
    )
    pivoted = (
        cells.groupBy(*_cols(keys), "actual")
        .agg(
            F.sum("count").alias("row_total"),
            *[F.sum(F.when(F.col("prediction") == float(j), F.col("count"))).alias(f"c{j}") for j in range(max_classes)],
        )
    )
    m = grid.join(pivoted, keys + ["actual"], "left")
    out = []
    for j in range(max_classes):
        cell = F.coalesce(F.col(f"c{j}"), F.lit(0)).cast("bigint")
        if percent:
            cell = F.coalesce(F.try_divide(cell * 100.0, F.col("row_total")), F.lit(0.0))
        out.append(F.when(F.lit(j) < F.col("k"), cell).alias(f"predicted_{j}"))
    return m.select(*keys, "actual", *out)
