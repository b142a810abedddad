"""The two whole-report jobs: the exploratory profile and the training dashboard.

Both return one long table, (section, run_id, model, item, metric, value,
text), so reports of different shapes travel together: ``value`` holds
numbers and ``text`` holds words (types, names, formatted metrics). Each
section is its own aggregation over the pruned columns it needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions import sentiment
from revlens.operators import profile, reports
from revlens.plans import evaluation
from revlens.schema import BINARY_MODELS
from revlens.sources.tables import read_table

REPORT_COLUMNS = ["section", "run_id", "model", "item", "metric", "value", "text"]


def _rows(df: DataFrame, section: str, item: Column, metrics: dict[str, Column], run_id: Column | None = None,
          model: Column | None = None, text: Column | None = None) -> DataFrame:
    """Long rows of one section: one row per input row and metric."""
    entries = F.array(
        *[F.struct(F.lit(name).alias("metric"), c.cast("double").alias("value")) for name, c in metrics.items()]
    )
    return df.select(
        F.lit(section).alias("section"),
        (run_id if run_id is not None else F.lit(None).cast("string")).alias("run_id"),
        (model if model is not None else F.lit(None).cast("string")).alias("model"),
        item.cast("string").alias("item"),
        (text if text is not None else F.lit(None).cast("string")).alias("text"),
        F.inline(entries),
    ).select(*REPORT_COLUMNS)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def eda_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape, types, missing values, ratings, sentiment shares, lengths, flags, votes and hot keys of the reviews.

    One scan reads the texts and leaves a small table of sums, which is checkpointed; all sections but the last add up
    from it. The hot keys take a second scan, of the key columns only.
    """
    reviews = read_table(spark, tables_dir, "reviews")
    cells = profile.review_cells(reviews).checkpoint().withColumn("sentiment", sentiment("star_rating"))
    columns = {c: i for i, c in enumerate(reviews.columns)}

    def sums(*keys: str) -> DataFrame:
        names = ["rows", "length", "words", "helpful_votes", "total_votes", "voted", "helpfulness", *(f"c{i}" for i in columns.values())]
        return cells.groupBy(*keys).agg(*[F.sum(x).alias(x) for x in names])

    def mean(total: str, count: str, digits: int) -> Column:
        return F.round(F.try_divide(F.col(total).cast("double"), F.col(count)), digits)

    def shares(key: str) -> DataFrame:
        counts = sums(key).where(F.col(key).isNotNull())
        return counts.withColumn("share", F.round(F.col("rows") / F.sum("rows").over(Window.partitionBy()), 3))

    everything = sums()
    entries = [F.struct(F.lit(x.name).alias("column"), F.lit(x.dataType.simpleString()).alias("type"), F.col(f"c{columns[x.name]}").alias("non_null")) for x in reviews.schema]
    overview = everything.select(F.inline(F.array(*entries)), "rows")
    missing = overview.withColumn("nulls", F.col("rows") - F.col("non_null")).orderBy(F.desc("nulls"), "column").limit(10)
    helpful, votes = f"c{columns['helpful_votes']}", f"c{columns['total_votes']}"
    width = 2000.0 / 60
    parts = [
        _rows(overview, "columns", F.col("column"), {"non_null": F.col("non_null"), "rows": F.col("rows")}, text=F.col("type")),
        _rows(missing, "missing_values", F.col("column"), {"nulls": F.col("nulls")}),
        _rows(sums("star_rating").where("star_rating is not null"), "ratings", F.col("star_rating"), {"reviews": F.col("rows")}),
        _rows(shares("sentiment"), "sentiment_share", F.col("sentiment"), {"share": F.col("share")}),
        _rows(sums("sentiment", "bin").where("bin is not null"), "length_histogram", F.concat_ws(":", "sentiment", "bin"),
              {"lo": F.col("bin") * width, "hi": (F.col("bin") + 1) * width, "reviews": F.col("rows")}),
        _rows(sums("sentiment"), "by_sentiment", F.col("sentiment"),
              {"reviews": F.col("rows"), "mean_length": mean("length", "rows", 1), "mean_words": mean("words", "rows", 1),
               "mean_helpful_votes": mean("helpful_votes", helpful, 2), "mean_total_votes": mean("total_votes", votes, 2)}),
        _rows(shares("verified_purchase"), "verified_share", F.col("verified_purchase"), {"share": F.col("share")}),
        _rows(sums("star_rating"), "helpfulness_by_rating", F.col("star_rating"),
              {"reviews": F.col("rows"), "voted": F.col("voted"), "mean_helpfulness": F.try_divide("helpfulness", "voted")}),
        _rows(profile.hot_key_share(reviews, everything.first()["rows"], 10), "largest_keys",
              F.concat_ws(":", "level", "key"), {"rank": F.col("rank"), "reviews": F.col("reviews"), "share": F.col("share")}),
    ]
    return _union(parts)


def dashboard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run summaries, leaderboard, shown metrics, audit accuracy and named confusion grids."""
    runs = read_table(spark, tables_dir, "training_runs")
    models = reports.run_models(runs)
    summary = reports.run_summary(runs)
    preds = read_table(spark, tables_dir, "test_predictions").where(F.col("model").isin(*BINARY_MODELS))
    audit = reports.audit_accuracy(reports.audit_predictions(preds), ["run_id", "model"])
    grid = evaluation.confusion_by_class_name(spark, tables_dir)
    parts = [
        _rows(summary, "summary", F.lit("run"),
              {"models_trained": F.col("models_trained"), "total_samples": F.col("total_samples"),
               "raw_samples": F.col("raw_samples"), "sample_percent": F.col("sample_percent"),
               "best_auc": F.col("best_auc")},
              run_id=F.col("run_id"),
              text=F.concat_ws(" | ", F.col("training_day").cast("string"), "mode", "master_url")),
        _rows(reports.binary_leaderboard(models), "leaderboard", F.col("model"),
              {"auc": F.col("auc"), "accuracy": F.col("accuracy"), "f1": F.col("f1")}, run_id=F.col("run_id")),
        _rows(reports.model_metrics(models), "model_metrics", F.col("metric"), {"value": F.col("value")},
              run_id=F.col("run_id"), model=F.col("model")),
        _rows(audit, "audit", F.lit("binary predictions"),
              {"correct": F.col("correct"), "total": F.col("total"), "percent": F.col("percent")},
              run_id=F.col("run_id"), model=F.col("model")),
        _rows(grid, "confusion", F.concat_ws(" -> ", "actual_name", "predicted_name"), {"count": F.col("count")},
              run_id=F.col("run_id"), model=F.col("model")),
    ]
    return _union(parts)
