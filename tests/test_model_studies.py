"""Laws that the model studies must keep on the review table."""

import pytest

from revlens.operators import features, metrics
from revlens.plans import model_studies


def test_run_report_agrees_with_itself(spark, sf001):
    rows = model_studies.trained_run_report(spark, sf001).collect()
    found = {(x.section, x.model, x.item): x.value for x in rows}
    assert len(found) == len(rows)
    assert found["summary", "all", "models"] == 4 and found["summary", "all", "sample_fraction"] == 0.3
    assert found["summary", "all", "raw_samples"] == spark.read.parquet(f"{sf001}/reviews.parquet").count()
    for model in ("logistic_regression", "random_forest", "naive_bayes"):
        counts = {item: n for (section, name, item), n in found.items() if (section, name) == ("confusion", model)}
        right = sum(n for item, n in counts.items() if len(set(item.split("/"))) == 1)
        assert right / sum(counts.values()) == pytest.approx(found["metrics", model, "accuracy"])
    shares = [value for (section, _, _), value in found.items() if section == "importance"]
    assert 0 < len(shares) <= 20 and min(shares) > 0 and sum(shares) <= 1 + 1e-9
    assert {item for section, name, item in found if (section, name) == ("metrics", "rating_prediction")} == {"rmse", "mae", "r2"}


def test_balancing_is_compared_on_the_same_rows(spark, sf001):
    plain, weighted = sorted(model_studies.compare_class_balancing(spark, sf001).collect(), key=lambda x: x.balanced)
    assert (plain.positives, plain.negatives) == (weighted.positives, weighted.negatives)
    for x in (plain, weighted):
        right = x.positive_recall * x.positives + x.negative_recall * x.negatives
        assert x.accuracy * (x.positives + x.negatives) == pytest.approx(right) and x.auc >= 0.85
    assert weighted.negative_recall >= plain.negative_recall


def test_cut_day_is_the_first_with_enough_rows(spark):
    days = spark.sql("select date'2020-01-01' + cast(id / 2 as int) as review_date from range(10)")
    assert str(model_studies.cut_day(days)) == "2020-01-04"
    assert model_studies.cut_day(days.limit(0)) is None


def test_later_months_are_scored(spark, sf001):
    rows = model_studies.evaluate_on_later_reviews(spark, sf001).collect()
    sizes = [x.positives + x.negatives for x in rows]
    known = [(x.auc, n) for x, n in zip(rows, sizes) if x.auc is not None]
    assert len({x.review_month for x in rows}) == len(rows) and all(x.review_month.day == 1 for x in rows)
    assert sum(a * n for a, n in known) / sum(n for _, n in known) >= 0.8


def test_tuning_chooses_the_best_strength(spark, sf001):
    rows = model_studies.tune_logistic_sentiment(spark, sf001).collect()
    chosen, = [x for x in rows if x.chosen]
    assert len(rows) == 4 and chosen.mean_auc == max(x.mean_auc for x in rows)
    assert chosen.test_auc >= 0.85 and abs(chosen.test_auc - chosen.mean_auc) <= 0.1
    assert all(x.test_auc is None for x in rows if not x.chosen)
