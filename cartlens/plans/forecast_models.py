"""Next-order forecasts per customer: likelihood, reorder rate and basket size.

Each forecast is a boosted-tree model on the prediction points.  Settings
are chosen on the ``selection`` split (each customer's second-latest point)
after fitting on ``train`` points, the winner is refitted on every non-final
point, and each customer's latest point is scored.  The forecast master
combines the three forecasts into expected items and a customer segment.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import clip, percent
from cartlens.operators.evaluation import binary_metrics, regression_metrics
from cartlens.functions.columns import utc_month
from cartlens.operators.learn import at_once, check_no_leakage, fit_gbt, load_model, save_model, score, select_config
from cartlens.operators.stats import exact_quantiles
from cartlens.session import materialize
from cartlens.plans.forecasting import (BASKET_FEATURES, HISTORY_FEATURES, ROLLING_FEATURES,
                                        TARGETS, holdout_frame, prediction_points_frame,
                                        baseline_rows, with_basket_dynamics,
                                        with_rolling_behaviour)
from cartlens.sources import ShopData, shop_data
from cartlens.sources.sinks import write_parquet
from cartlens.operators.joins import bounded_broadcast

LIKELIHOOD_FEATURES = HISTORY_FEATURES + ROLLING_FEATURES
REORDER_FEATURES = HISTORY_FEATURES + ROLLING_FEATURES
BASKET_SIZE_FEATURES = HISTORY_FEATURES + BASKET_FEATURES

# Candidate settings of the boosted trees (Spark ML GBT parameters).
LIKELIHOOD_CONFIGS = [
    {"maxIter": 40, "maxDepth": 4, "stepSize": 0.1, "subsamplingRate": 0.8},
    {"maxIter": 60, "maxDepth": 5, "stepSize": 0.08, "subsamplingRate": 0.8,
     "featureSubsetStrategy": "0.8"},
]
REORDER_CONFIG = {"maxIter": 60, "maxDepth": 5, "stepSize": 0.08, "subsamplingRate": 0.8,
                  "featureSubsetStrategy": "0.8"}
BASKET_CONFIGS = [
    {"maxIter": 40, "maxDepth": 4, "stepSize": 0.1, "subsamplingRate": 0.8},
    {"maxIter": 60, "maxDepth": 6, "stepSize": 0.08, "subsamplingRate": 0.8,
     "featureSubsetStrategy": "0.8"},
]
BLEND_MODEL_WEIGHT = 0.92


def split_points(data: ShopData, prior_only: bool = False, min_points: int = 3) -> DataFrame:
    """Points with all feature sets and their holdout split."""
    points = prediction_points_frame(data, prior_only=prior_only)
    points = with_basket_dynamics(with_rolling_behaviour(points))
    # Every model fit scans the points many times: compute them once.
    return materialize(holdout_frame(points, min_points))


def _forecast(points: DataFrame, features: list[str], label: str, kind: str,
              configs: list[dict], out: str) -> DataFrame:
    """Choose settings on selection, refit on all non-final points, score finals."""
    check_no_leakage(features, TARGETS)
    train = points.where(F.col("split") == "train")
    selection = points.where(F.col("split") == "selection")
    best = configs[0] if len(configs) == 1 else select_config(
        train, selection, features, label, kind, configs)
    model = fit_gbt(points.where(F.col("split") != "final"), features, label, kind, best)
    return score(model, points.where(F.col("split") == "final"), features, out, kind)


def likelihood_frame(points: DataFrame) -> DataFrame:
    scored = _forecast(points, LIKELIHOOD_FEATURES, "next_order_within_horizon",
                       "classifier", LIKELIHOOD_CONFIGS, "_p")
    return scored.withColumn("order_likelihood", clip("_p", 0.0, 1.0))


def reorder_frame(points: DataFrame) -> DataFrame:
    scored = _forecast(points, REORDER_FEATURES, "next_reorder_rate", "regressor",
                       [REORDER_CONFIG], "_p")
    blend = (BLEND_MODEL_WEIGHT * F.col("_p")
             + (1 - BLEND_MODEL_WEIGHT) * F.col("recent_3_order_reorder_rate"))
    return scored.withColumn("expected_reorder_rate", clip(blend, 0.0, 1.0))


def basket_frame(points: DataFrame) -> DataFrame:
    scored = _forecast(points, BASKET_SIZE_FEATURES, "next_basket_size", "regressor",
                       BASKET_CONFIGS, "_p")
    return scored.withColumn("expected_basket_size", F.greatest(F.col("_p"), F.lit(1.0)))


def order_likelihood_forecast(spark, source) -> DataFrame:
    """Probability that each customer orders again within 14 days."""
    out = likelihood_frame(split_points(shop_data(spark, source)))
    return out.select("user_id", "prediction_order_id", "order_likelihood")


def reorder_rate_forecast(spark, source) -> DataFrame:
    """Expected reorder rate of each customer's next order (model blended with recent-3)."""
    out = reorder_frame(split_points(shop_data(spark, source)))
    return out.select("user_id", "prediction_order_id", "expected_reorder_rate")


def basket_size_forecast(spark, source) -> DataFrame:
    """Expected number of items in each customer's next order (at least 1)."""
    out = basket_frame(split_points(shop_data(spark, source)))
    return out.select("user_id", "prediction_order_id", "expected_basket_size")


def blend_weight_search(spark, source, step: float = 0.05) -> DataFrame:
    """MAE of w x model + (1 - w) x recent-3 reorder rate for w in 0..1 on selection points."""
    points = split_points(shop_data(spark, source))
    check_no_leakage(REORDER_FEATURES, TARGETS)
    model = fit_gbt(points.where(F.col("split") == "train"), REORDER_FEATURES,
                    "next_reorder_rate", "regressor", REORDER_CONFIG)
    scored = score(model, points.where(F.col("split") == "selection"), REORDER_FEATURES,
                   "_p", "regressor")
    steps = int(round(1 / step))
    grid = spark.range(steps + 1).select((F.col("id") * step).alias("weight"))
    blend = clip(F.col("weight") * F.col("_p")
                 + (1 - F.col("weight")) * F.col("recent_3_order_reorder_rate"), 0.0, 1.0)
    maes = (scored.crossJoin(bounded_broadcast(grid, steps + 1))
            .groupBy("weight").agg(F.avg(F.abs(blend - F.col("next_reorder_rate"))).alias("mae")))
    best = Window.orderBy(F.col("mae").asc(), F.col("weight").desc())
    # The grid has steps + 1 rows, so this window sees only those rows.
    return (maes.withColumn("_r", F.row_number().over(best))
            .select(F.round("weight", 2).alias("weight"), "mae",
                    (F.col("_r") == 1).alias("is_best")))


def forecast_segment(likelihood="order_likelihood", rate="expected_reorder_rate"):
    """Segment by first match of likelihood L and reorder rate R."""
    lk, r = F.col(likelihood), F.col(rate)
    return (F.when((lk >= 0.70) & (r >= 0.60), "Loyal")
            .when((lk >= 0.60) & (r >= 0.50), "Potential Loyal")
            .when((lk < 0.40) | ((lk < 0.50) & (r < 0.40)), "At-Risk")
            .when((lk >= 0.40) & (r >= 0.40), "Regular")
            .otherwise("Occasional"))


def with_expected_items(forecasts: DataFrame) -> DataFrame:
    """Expected reorder items (basket x rate), new items (the rest) and segment."""
    items = F.col("expected_basket_size") * F.col("expected_reorder_rate")
    return forecasts.select(
        "*", items.alias("expected_reorder_items"),
        (F.col("expected_basket_size") - items).alias("expected_new_items"),
        forecast_segment().alias("segment"))


def forecast_master_frame(data: ShopData) -> DataFrame:
    """Forecasts of every customer with at least two prior orders."""
    # Points from prior orders only; a customer's latest point is scored, the
    # second latest chooses settings.  Customers with one point are scored too.
    points = split_points(data, prior_only=True, min_points=1)
    lk, rr, bs = at_once([partial(f, points) for f in (likelihood_frame, reorder_frame, basket_frame)])
    joined = (lk.select("user_id", "order_likelihood").join(rr.select("user_id", "expected_reorder_rate"), "user_id")
              .join(bs.select("user_id", "expected_basket_size"), "user_id"))
    return with_expected_items(joined).select(
        "user_id", "order_likelihood", "expected_reorder_rate", "expected_basket_size",
        "expected_reorder_items", "expected_new_items", "segment")


def check_forecast_master(master: DataFrame) -> None:
    cols = ["order_likelihood", "expected_reorder_rate", "expected_basket_size"]
    one = master.agg(F.count("*").alias("rows"),
                     F.countDistinct("user_id").alias("customers"),
                     *[F.count(F.when(F.col(c).isNull(), True)).alias(c) for c in cols]).first()
    if one["rows"] != one["customers"] or any(one[c] for c in cols):
        raise ValueError(f"forecast master failed checks: {one.asDict()}")


def build_customer_forecast_master(spark, source, output: str | None = None) -> DataFrame:
    """Per customer forecasts, expected items and segment; checked and written."""
    written = write_parquet(forecast_master_frame(shop_data(spark, source)),
                            "customer_forecast_master", output)
    check_forecast_master(written)
    return written


def summarize_forecasts(master: DataFrame) -> DataFrame:
    """Exact distribution of each forecast, then customers per segment."""
    rows = []
    for c in ["order_likelihood", "expected_reorder_rate", "expected_basket_size"]:
        one = master.agg(F.count(c).cast("long").alias("customers"), F.avg(c).alias("mean"),
                         F.stddev_samp(c).alias("std"), F.min(c).cast("double").alias("min"),
                         F.max(c).cast("double").alias("max"))
        qs = exact_quantiles(master, c, {"p25": 0.25, "median": 0.5, "p75": 0.75})
        rows.append(one.crossJoin(qs).select(
            F.lit(c).alias("item"), "customers", "mean", "std", "min", "p25", "median", "p75",
            "max"))
    segments = master.groupBy(F.col("segment").alias("item")).agg(
        F.count("*").cast("long").alias("customers"))
    rows.append(segments.select("item", "customers", *[
        F.lit(None).cast("double").alias(c)
        for c in ("mean", "std", "min", "p25", "median", "p75", "max")]))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def forecast_summary(spark, source) -> DataFrame:
    """Distribution summary of each forecast and segment counts."""
    return summarize_forecasts(build_customer_forecast_master(spark, source))


def forecast_quality(points: DataFrame) -> DataFrame:
    """MAE of the blended reorder forecast and of the basket forecast on final points."""
    reorders, baskets = at_once([partial(reorder_frame, points), partial(basket_frame, points)])
    rr = regression_metrics(reorders, "next_reorder_rate", "expected_reorder_rate")
    bs = regression_metrics(baskets, "next_basket_size", "expected_basket_size")
    return (rr.select(F.lit("next_reorder_rate").alias("target"), "points", "mae", "rmse", "r2")
            .unionByName(bs.select(F.lit("next_basket_size").alias("target"), "points", "mae",
                                   "rmse", "r2")))


def compare_errors(models: DataFrame, baselines: DataFrame) -> DataFrame:
    """One row per (target, baseline): both mean absolute errors and the percent the model saves.

    Baselines without an absolute error, such as yes/no rules, have no row.
    """
    model = models.select("target", "points", F.col("mae").alias("model_mae"))
    simple = (baselines.where(F.col("mae").isNotNull())
              .select("target", "baseline", F.col("mae").alias("baseline_mae")))
    saved = F.col("baseline_mae") - F.col("model_mae")
    return simple.join(model, "target").select(
        "target", "baseline", "points", "model_mae", "baseline_mae",
        percent(saved, "baseline_mae").alias("improvement"))


def forecast_comparison(spark, source) -> DataFrame:
    """Reorder-rate and basket-size forecasts against their baselines on the latest points."""
    points = split_points(shop_data(spark, source))
    return compare_errors(forecast_quality(points),
                          baseline_rows(points.where(F.col("split") == "final")))


# Figures of a forecast that improve as they fall, and those that improve as they grow.
ERRORS = ("mae", "rmse")
RATES = ("precision", "recall", "f1")


def improvements(models: DataFrame, baselines: DataFrame) -> DataFrame:
    """Each figure of each forecast next to that of its baselines, and the improvement in percent.

    Both frames hold a ``target`` and the figures, NULL where one does not apply; the improvement is
    positive where the model is better, and NULL where the baseline's figure is 0 or undefined.
    """
    def long(df: DataFrame, value: str, *keys: str) -> DataFrame:
        figures = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias(value)) for m in ERRORS + RATES]))
        return df.select("target", *keys, figures.alias("_f")).select("target", *keys, "_f.*")

    better = F.when(F.col("metric").isin(*ERRORS), F.col("baseline_value") - F.col("model_value")).otherwise(
        F.col("model_value") - F.col("baseline_value"))
    is_rule = F.col("target") == "next_order_within_horizon"
    return (long(baselines, "baseline_value", "baseline", "points").join(long(models, "model_value"), ["target", "metric"])
            .where(is_rule == F.col("metric").isin(*RATES))
            .select("target", "baseline", "metric", "points", "baseline_value", "model_value",
                    percent(better, "baseline_value").alias("improvement")))


def forecast_improvement(spark, source) -> DataFrame:
    """The three forecasts against their simple baselines on each customer's latest point."""
    points = split_points(shop_data(spark, source))
    none = {m: F.lit(None).cast("double") for m in ERRORS + RATES}
    likelihoods, quality = at_once([partial(likelihood_frame, points), partial(forecast_quality, points)])
    likelihood = binary_metrics(likelihoods, "next_order_within_horizon", "order_likelihood")
    models = (quality.withColumns({m: none[m] for m in RATES}).select("target", *ERRORS, *RATES)
              .unionByName(likelihood.withColumn("target", F.lit("next_order_within_horizon"))
                           .withColumns({m: none[m] for m in ERRORS}).select("target", *ERRORS, *RATES)))
    return improvements(models, baseline_rows(points.where(F.col("split") == "final")))


# ---- ways to train ---------------------------------------------------------------

def _root(*cols: str) -> Column:
    """Square root of a product of columns, each 1 at least."""
    product = F.lit(1.0)
    for c in cols:
        product = product * F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(1.0)), F.lit(1.0))
    return F.sqrt(product)


# Weights of training rows by what is known when the forecast is made: name -> columns under the root.
RATE_WEIGHTS = {"none": [], "historical_basket": ["historical_avg_basket_size"],
                "recent_basket": ["recent_3_order_basket"], "previous_basket": ["previous_basket_size"],
                "history": ["previous_orders"], "basket_and_history": ["historical_avg_basket_size", "previous_orders"]}
# Losses of the basket forecast: name -> Spark ML loss; "log" fits the logarithm of the target.
BASKET_LOSSES = {"squared": "squared", "absolute": "absolute", "log": "squared"}
VARIANT_CONFIG = {"maxIter": 30, "maxDepth": 5, "stepSize": 0.1, "subsamplingRate": 0.8}


def variant_scores(points: DataFrame, config: dict | None = None) -> dict[tuple[str, str], DataFrame]:
    """Points scored by each (target, variant), fitted on the ``train`` split only."""
    config = config or VARIANT_CONFIG
    train = points.where(F.col("split") == "train")

    def rates(cols: list[str]) -> DataFrame:
        check_no_leakage(REORDER_FEATURES + cols, TARGETS)
        model = fit_gbt(train.withColumn("_w", _root(*cols)), REORDER_FEATURES, "next_reorder_rate", "regressor", config,
                        weight="_w")
        return score(model, points, REORDER_FEATURES, "_p", "regressor").withColumn("_p", clip("_p", 0.0, 1.0))

    def baskets(name: str, loss: str) -> DataFrame:
        check_no_leakage(BASKET_SIZE_FEATURES, TARGETS)
        rows = train.withColumn("_y", F.log1p("next_basket_size") if name == "log" else F.col("next_basket_size"))
        model = fit_gbt(rows, BASKET_SIZE_FEATURES, "_y", "regressor", config | {"lossType": loss})
        return score(model, points, BASKET_SIZE_FEATURES, "_p", "regressor").withColumn(
            "_p", F.greatest(F.expm1("_p") if name == "log" else F.col("_p"), F.lit(0.0)))

    fits = ({("next_reorder_rate", name): partial(rates, cols) for name, cols in RATE_WEIGHTS.items()}
            | {("next_basket_size", name): partial(baskets, name, loss) for name, loss in BASKET_LOSSES.items()})
    return dict(zip(fits, at_once(list(fits.values()))))


def forecast_variant_search(spark, source) -> DataFrame:
    """Errors of each way to train the reorder-rate and basket-size forecasts; the best also on the latest points."""
    found = []
    for (target, variant), scored in variant_scores(split_points(shop_data(spark, source))).items():
        figures, final = (regression_metrics(scored.where(F.col("split") == split), target, "_p").first()
                          for split in ("selection", "final"))
        found.append((target, variant, figures["mae"], figures["rmse"], figures["r2"], final["mae"]))
    best = {}
    for row in sorted(found, key=lambda r: (r[2] is None, r[2], r[1])):
        best.setdefault(row[0], row[1])
    return spark.createDataFrame(
        [(*row[:5], best[row[0]] == row[1], row[5] if best[row[0]] == row[1] else None) for row in found],
        "target string, variant string, mae double, rmse double, r2 double, is_best boolean, final_mae double")


# Tree settings for the reorder rate, from quick and coarse to slow and fine.
RATE_SETTINGS = {
    "coarse": {"maxIter": 25, "maxDepth": 3, "stepSize": 0.15, "subsamplingRate": 0.8},
    "medium": {"maxIter": 40, "maxDepth": 5, "stepSize": 0.1, "subsamplingRate": 0.8},
    "careful": {"maxIter": 60, "maxDepth": 5, "stepSize": 0.05, "subsamplingRate": 0.8, "minInstancesPerNode": 20},
}
# Rates of 0 and 1 have no finite log odds; they are taken this far inside.
RATE_MARGIN = 0.02


def tuned_rates(points: DataFrame, settings: dict[str, dict] | None = None) -> dict[tuple[str, str], DataFrame]:
    """Points with the reorder rate forecast (``_p``) of each (setting, scale), fitted on the ``train`` split only.

    On the scale "log_odds" the trees fit ln(r / (1 - r)), so a step near 0 or 1 counts for more,
    and forecasts are turned back into rates.
    """
    check_no_leakage(REORDER_FEATURES, TARGETS)
    inside = clip("next_reorder_rate", RATE_MARGIN, 1 - RATE_MARGIN)
    train = points.where(F.col("split") == "train").withColumns(
        {"_rate": F.col("next_reorder_rate"), "_log_odds": F.log(inside / (1 - inside))})

    def rates(setting: dict, scale: str) -> DataFrame:
        model = fit_gbt(train, REORDER_FEATURES, f"_{scale}", "regressor", setting)
        back = F.col("_p") if scale == "rate" else 1 / (1 + F.exp(-F.col("_p")))
        return score(model, points, REORDER_FEATURES, "_p", "regressor").withColumn("_p", clip(back, 0.0, 1.0))

    fits = {(name, scale): partial(rates, setting, scale) for name, setting in (settings or RATE_SETTINGS).items()
            for scale in ("rate", "log_odds")}
    return dict(zip(fits, at_once(list(fits.values()))))


def reorder_rate_tuning(spark, source) -> DataFrame:
    """Errors of each tree setting and target scale for the reorder rate on the selection points; one is the best."""
    points = split_points(shop_data(spark, source))
    found = [(*key, *regression_metrics(rows.where(F.col("split") == "selection"), "next_reorder_rate", "_p")
              .select("points", "mae", "rmse", "r2").first()) for key, rows in tuned_rates(points).items()]
    best = min(found, key=lambda r: (r[3] is None, r[3], r[:2]))
    return spark.createDataFrame([(*r, r is best) for r in found], "setting string, scale string, points long, "
                                                                   "mae double, rmse double, r2 double, is_best boolean")


# ---- monthly retraining ------------------------------------------------------------

# What each monthly model learns: target -> features, kind, simple forecast (None: the share of outcomes), bounds.
MONTHLY_FORECASTS = {
    "next_order_within_horizon": (LIKELIHOOD_FEATURES, "classifier", None, (0.0, 1.0)),
    "next_reorder_rate": (REORDER_FEATURES, "regressor", "historical_reorder_rate", (0.0, 1.0)),
    "next_basket_size": (BASKET_SIZE_FEATURES, "regressor", "historical_avg_basket_size", (1.0, None)),
}
MONTHLY_CONFIG = {"maxIter": 25, "maxDepth": 4, "stepSize": 0.1, "subsamplingRate": 0.8, "minInstancesPerNode": 20}


def retrain_forecasts_monthly(spark, source, output: str | None = None, config: dict | None = None) -> DataFrame:
    """Fit, save and measure the forecasts month by month, each on what was known when the month began.

    A point is known once its next order has landed.  Each month's saved models, read
    back, forecast the points whose next order landed in that month.  One row per month
    and target with the root mean squared errors of the model and of a simple forecast.
    """
    data = shop_data(spark, source)
    landed = data.orders.select("user_id", F.col("order_number").alias("next_order_number"),
                                utc_month("loaded_at").alias("month"))
    points = materialize(with_basket_dynamics(with_rolling_behaviour(prediction_points_frame(data)))
                         .join(landed, ["user_id", "next_order_number"]))
    per_month = sorted((m, n) for m, n in points.groupBy("month").count().collect())  # a row a month
    rows, fits, known = [], [], 0
    for month, n in per_month:
        before, now = points.where(F.col("month") < month), points.where(F.col("month") == month)
        for target in MONTHLY_FORECASTS if known else ():
            rows.append((month, target, known, n))
            fits.append(partial(_monthly_errors, before, now, target, f"{target}/{month:%Y-%m}", output,
                                config or MONTHLY_CONFIG))
        known += n
    found = [(*row, *errors) for row, errors in zip(rows, at_once(fits))]
    return spark.createDataFrame(found, "month date, target string, training_points long, test_points long, "
                                        "model_error double, baseline_error double")


def _monthly_errors(before: DataFrame, now: DataFrame, target: str, name: str, output: str | None, config: dict
                    ) -> tuple[float, float]:
    features, kind, simple, (low, high) = MONTHLY_FORECASTS[target]
    check_no_leakage(features, TARGETS)
    share = F.lit(before.agg(F.avg(target)).first()[0])
    if kind == "regressor" or before.select(target).distinct().count() > 1:
        save_model(fit_gbt(before, features, target, kind, config), features, f"forecast_models/{name}", output)
        now = score(load_model(f"forecast_models/{name}", features, output), now, features, "_p", kind)
    else:
        now = now.withColumn("_p", share)  # only one outcome is known yet
    now = now.withColumn("_p", clip("_p", low, high))
    errors = [F.sqrt(F.avg((p - F.col(target)) ** 2)) for p in (F.col("_p"), F.col(simple) if simple else share)]
    return tuple(now.agg(*[e.alias(f"e{k}") for k, e in enumerate(errors)]).first())
