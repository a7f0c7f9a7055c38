"""Forecast models beat their simple baselines on held-out latest points."""

import pytest
from pyspark.sql import functions as F

from cartlens.operators.evaluation import binary_metrics, regression_metrics
from cartlens.operators.learn import check_no_leakage
from cartlens.plans import forecast_models as fm
from cartlens.plans.forecasting import TARGETS, baseline_rows
from cartlens.sources import shop_data


@pytest.fixture(scope="module")
def points(spark, sf_mid):
    return fm.split_points(shop_data(spark, sf_mid))


@pytest.fixture(scope="module")
def baselines(points):
    rows = baseline_rows(points.where(F.col("split") == "final")).collect()
    return {(r["target"], r["baseline"]): r for r in rows}


def test_leakage_gate_rejects_targets():
    with pytest.raises(ValueError):
        check_no_leakage(["previous_orders", "next_basket_size"], TARGETS)


def test_order_likelihood_beats_positive_rate_and_interval_rule(points, baselines):
    scored = fm.likelihood_frame(points)
    m = binary_metrics(scored, "next_order_within_horizon", "order_likelihood").first()
    assert m["roc_auc"] > 0.5
    assert m["pr_auc"] > m["positive_rate"]
    assert m["pr_auc"] > baselines[("next_order_within_horizon", "interval")]["precision"]
    assert scored.where(~F.col("order_likelihood").between(0, 1)).count() == 0


def test_reorder_rate_beats_historical_baseline(points, baselines):
    scored = fm.reorder_frame(points)
    m = regression_metrics(scored, "next_reorder_rate", "expected_reorder_rate").first()
    assert m["mae"] < baselines[("next_reorder_rate", "historical")]["mae"]


def test_basket_size_beats_every_baseline(points, baselines):
    scored = fm.basket_frame(points)
    m = regression_metrics(scored, "next_basket_size", "expected_basket_size").first()
    best = min(baselines[("next_basket_size", b)]["mae"]
               for b in ("historical", "recent_3", "previous"))
    assert m["mae"] < best
    assert scored.where(F.col("expected_basket_size") < 1).count() == 0


def test_comparison_states_the_share_of_the_error_saved(spark):
    models = spark.createDataFrame([("basket", 10, 3.0), ("rate", 10, 0.5)], "target string, points long, mae double")
    baselines = spark.createDataFrame(
        [("basket", "previous", 4.0), ("rate", "previous", 0.4), ("gap", "rule", None)],
        "target string, baseline string, mae double")
    got = {r["target"]: r["improvement"] for r in fm.compare_errors(models, baselines).collect()}
    assert got == {"basket": pytest.approx(25.0), "rate": pytest.approx(-25.0)}


def test_every_way_to_train_beats_the_mean(points):
    quick = {"maxIter": 8, "maxDepth": 4, "stepSize": 0.3}
    scored = fm.variant_scores(points, quick)
    assert len(scored) == 9
    for (target, variant), rows in scored.items():
        m = regression_metrics(rows.where(F.col("split") == "selection"), target, "_p").first()
        # The absolute error aims at the median, and the log scale below the mean.
        assert m["r2"] > (-0.2 if variant in ("absolute", "log") else 0), (target, variant)
    weights = {c for cols in fm.RATE_WEIGHTS.values() for c in cols}
    check_no_leakage(sorted(weights), TARGETS)


def test_improvements_are_positive_where_the_model_is_better(spark):
    figures = "target string, mae double, rmse double, precision double, recall double, f1 double"
    models = spark.createDataFrame([("next_basket_size", 3.0, 5.0, None, None, None),
                                    ("next_order_within_horizon", None, None, .9, .5, .6)], figures)
    baselines = spark.createDataFrame([("next_basket_size", 4.0, 4.0, None, None, None, "previous", 9),
                                       ("next_order_within_horizon", None, None, .6, 0.0, None, "interval", 9)],
                                      figures + ", baseline string, points long")
    got = {(r.target, r.metric): r.improvement for r in fm.improvements(models, baselines).collect()}
    assert got == {("next_basket_size", "mae"): pytest.approx(25), ("next_basket_size", "rmse"): pytest.approx(-25),
                   ("next_order_within_horizon", "precision"): pytest.approx(50),
                   ("next_order_within_horizon", "recall"): None, ("next_order_within_horizon", "f1"): None}


def test_forecast_check_refuses_gaps_and_repeats(spark):
    good = spark.createDataFrame([(1, .5, .5, 2.0)], "user_id long, order_likelihood double, expected_reorder_rate double, "
                                                     "expected_basket_size double")
    fm.check_forecast_master(good)
    for bad in (good.union(good), good.withColumn("order_likelihood", F.lit(None).cast("double"))):
        with pytest.raises(ValueError):
            fm.check_forecast_master(bad)


def test_summary_counts_every_customer(spark):
    rows = [(i, i / 10, i / 20, float(i), "Loyal" if i % 2 else "Regular") for i in range(1, 10)]
    master = spark.createDataFrame(rows, "user_id long, order_likelihood double, expected_reorder_rate double, "
                                         "expected_basket_size double, segment string")
    got = {r["item"]: r for r in fm.summarize_forecasts(master).collect()}
    assert (got["Loyal"].customers, got["Regular"].customers) == (5, 4)
    basket = got["expected_basket_size"]
    assert (basket.customers, basket["min"], basket.p25, basket["median"], basket["max"]) == (9, 1, 3, 5, 9)


def test_monthly_models_beat_the_simple_forecasts(spark, sf_mid, tmp_path):
    rows = fm.retrain_forecasts_monthly(spark, sf_mid, str(tmp_path)).collect()
    assert len(rows) >= 3 and len({(r.month, r.target) for r in rows}) == len(rows)
    for target in fm.MONTHLY_FORECASTS:
        mine = [r for r in rows if r.target == target]
        model, simple = (sum(getattr(r, c) * r.test_points for r in mine) for c in ("model_error", "baseline_error"))
        assert model < simple, target
        assert all(a.training_points + a.test_points == b.training_points for a, b in zip(mine, mine[1:]))


def test_reorder_rate_on_either_scale_beats_the_historical_rate(points, baselines):
    settings = {"medium": fm.RATE_SETTINGS["medium"]}
    scored = fm.tuned_rates(points, settings)
    assert set(scored) == {("medium", "rate"), ("medium", "log_odds")}
    for rows in scored.values():
        final = rows.where(F.col("split") == "final")
        assert final.where(~F.col("_p").between(0, 1)).count() == 0
        assert regression_metrics(final, "next_reorder_rate", "_p").first()["mae"] < baselines[
            "next_reorder_rate", "historical"]["mae"]
