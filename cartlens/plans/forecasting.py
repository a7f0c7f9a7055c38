"""Customer-level forecasting data: prediction points, splits and features.

A prediction point is an order that has a successor: features describe the
customer up to and including that order, targets describe the next one
(its gap, basket size and reorder rate).  Every feature is a window over the
customer's own orders (at most about a hundred), partitioned by user_id,
so Spark sorts each customer's orders once and evaluates all windows of a
frame in that one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.columns import utc_month
from cartlens.operators.evaluation import binary_metrics, regression_metrics
from cartlens.operators.ranking import running_totals
from cartlens.plans.metrics import order_baskets
from cartlens.session import materialize
from cartlens.sources import ShopData, shop_data
from cartlens.sources.sinks import write_parquet

HORIZON_DAYS = 14

TARGETS = ["next_order_within_horizon", "next_days_since_prior_order", "next_basket_size",
           "next_reorder_rate"]

HISTORY_FEATURES = [
    "previous_orders", "current_basket_size", "historical_avg_basket_size",
    "previous_basket_size", "recent_3_order_basket", "historical_reorder_rate",
    "previous_order_reorder_rate", "recent_3_order_reorder_rate", "cumulative_reorder_rate",
    "historical_avg_days_between_orders", "current_order_days_since_prior",
    "recent_3_order_interval", "previous_total_items", "previous_total_reorder_items",
    "order_dow", "order_hour_of_day",
]

POINT_COLUMNS = ["user_id", "prediction_order_id", "prediction_order_number",
                 *HISTORY_FEATURES[:1], *HISTORY_FEATURES[1:], *TARGETS]


def order_history_frame(data: ShopData, prior_only: bool = False) -> DataFrame:
    """One row per order with items: basket_size, reorder_items, order_reorder_rate."""
    b = order_baskets(data)
    if prior_only:
        b = b.where(F.col("eval_set") == "prior")
    return b.withColumn("order_reorder_rate",
                        F.col("reorder_items").cast("double") / F.col("basket_size"))


def _by_user(n_from=None, n_to=None, key="order_number"):
    w = Window.partitionBy("user_id").orderBy(key)
    if n_from is None and n_to is None:
        return w
    return w.rowsBetween(Window.unboundedPreceding if n_from is None else n_from,
                         Window.currentRow if n_to is None else n_to)


def prediction_points_frame(data: ShopData, horizon: int = HORIZON_DAYS,
                            prior_only: bool = False) -> DataFrame:
    """Every order with a successor, history features and next-order targets."""
    h = order_history_frame(data, prior_only)
    w = _by_user()
    earlier = _by_user(None, -1)
    recent = _by_user(-2, 0)
    zero = F.lit(0.0)
    base = h.select(
        "user_id", F.col("order_id").alias("prediction_order_id"),
        F.col("order_number").cast("int").alias("prediction_order_number"),
        (F.col("order_number") - 1).cast("int").alias("previous_orders"),
        F.col("basket_size").cast("long").alias("current_basket_size"),
        F.coalesce(F.avg("basket_size").over(earlier), zero).alias("historical_avg_basket_size"),
        F.coalesce(F.lag("basket_size").over(w), F.lit(0)).cast("long")
        .alias("previous_basket_size"),
        F.coalesce(F.avg("order_reorder_rate").over(earlier), zero)
        .alias("historical_reorder_rate"),
        F.coalesce(F.lag("order_reorder_rate").over(w), zero).alias("previous_order_reorder_rate"),
        F.coalesce(F.avg("days_since_prior_order").over(earlier), zero)
        .alias("historical_avg_days_between_orders"),
        F.coalesce(F.col("days_since_prior_order"), zero).alias("current_order_days_since_prior"),
        F.sum("basket_size").over(earlier).cast("long").alias("previous_total_items"),
        F.sum("reorder_items").over(earlier).cast("long").alias("previous_total_reorder_items"),
        F.col("order_dow").cast("int").alias("order_dow"),
        F.col("order_hour_of_day").cast("int").alias("order_hour_of_day"),
        F.lead("order_id").over(w).alias("_next_order_id"),
        F.lead("order_number").over(w).alias("next_order_number"),
        F.lead("days_since_prior_order").over(w).alias("next_days_since_prior_order"),
        F.lead("basket_size").over(w).cast("long").alias("next_basket_size"),
        F.lead("order_reorder_rate").over(w).alias("next_reorder_rate"))
    points = base.where(F.col("_next_order_id").isNotNull())
    # Recent-3 means run on the points themselves (the current and up to two
    # earlier points), as the features of a point must not need its successor.
    rw = _by_user(-2, 0, "prediction_order_number")
    return points.select(
        "*",
        F.avg("current_basket_size").over(rw).alias("recent_3_order_basket"),
        F.avg("previous_order_reorder_rate").over(rw).alias("recent_3_order_reorder_rate"),
        F.avg("current_order_days_since_prior").over(rw).alias("recent_3_order_interval"),
        F.coalesce(F.col("previous_total_reorder_items").cast("double")
                   / F.nullif(F.col("previous_total_items").cast("double"), zero), zero)
        .alias("cumulative_reorder_rate"),
        F.when(F.col("next_days_since_prior_order") <= horizon, 1).otherwise(0).cast("int")
        .alias("next_order_within_horizon"))


def check_prediction_points(points: DataFrame) -> dict:
    """Quality gate of a points frame: unique key, NULL counts, next after current,
    and no target among the feature columns.  Raises ValueError on a failure."""
    leaked = set(TARGETS) & set(HISTORY_FEATURES)
    if leaked:
        raise ValueError(f"targets among features: {sorted(leaked)}")
    dup = (points.groupBy("prediction_order_id").count().where(F.col("count") > 1)
           .agg(F.count("*").alias("duplicate_keys")))
    nulls = points.agg(
        *[F.count(F.when(F.col(c).isNull(), True)).alias(f"null_{c}") for c in POINT_COLUMNS],
        F.count(F.when(F.col("next_order_number") <= F.col("prediction_order_number"), True))
        .alias("next_not_after"))
    report = dup.crossJoin(nulls).first().asDict()
    if report["duplicate_keys"] or report["next_not_after"]:
        raise ValueError(f"prediction points failed checks: {report}")
    return report


def prediction_points(spark, source, horizon: int = HORIZON_DAYS,
                      output: str | None = None) -> DataFrame:
    """Forecasting dataset: every order with a successor, checked and written."""
    points = prediction_points_frame(shop_data(spark, source), horizon)
    written = write_parquet(points.select(*POINT_COLUMNS, "next_order_number"),
                            "prediction_points", output)
    check_prediction_points(written)
    return written.select(*POINT_COLUMNS)


def holdout_frame(points: DataFrame, min_points: int = 3) -> DataFrame:
    """reverse_rank 0 = latest point of a customer; customers with fewer points drop."""
    w = Window.partitionBy("user_id").orderBy(F.col("prediction_order_number").desc())
    counted = points.withColumn("_n", F.count("*").over(Window.partitionBy("user_id")))
    ranked = (counted.where(F.col("_n") >= min_points)
              .withColumn("reverse_rank", (F.row_number().over(w) - 1).cast("int")))
    return ranked.withColumn(
        "split", F.when(F.col("reverse_rank") == 0, "final")
        .when(F.col("reverse_rank") == 1, "selection").otherwise("train")).drop("_n")


def temporal_holdout_split(spark, source, min_points: int = 3) -> DataFrame:
    """Latest point per customer = final test, second latest = selection, rest = train."""
    points = prediction_points_frame(shop_data(spark, source))
    return holdout_frame(points, min_points).select(
        "user_id", "prediction_order_id", "reverse_rank", "split")


def latest_point_holdout(spark, source) -> DataFrame:
    """Latest point per customer = validation, earlier ones = train; customers with one point are left out.

    For a model whose settings are fixed: it can learn from every earlier point.
    """
    ranked = holdout_frame(prediction_points_frame(shop_data(spark, source)), min_points=2)
    return ranked.select("user_id", "prediction_order_id", (F.col("reverse_rank") == 0).alias("is_validation"))


ROLLING_FEATURES = ["rolling_5_gap", "rolling_5_basket", "rolling_5_reorder", "gap_deviation",
                    "basket_deviation", "gap_std_5", "gap_consistency", "order_frequency",
                    "log_maturity"]

BASKET_FEATURES = ["basket_mean_2", "basket_mean_10", "basket_std_3", "basket_std_10",
                   "basket_ratio_2_10", "basket_trend", "basket_cv_10", "basket_range_10"]


def with_rolling_behaviour(points: DataFrame) -> DataFrame:
    """Add shifted rolling cadence features (windows of the 5 points before)."""
    prior5 = _by_user(-5, -1, "prediction_order_number")
    zero = F.lit(0.0)
    gap, basket = F.col("current_order_days_since_prior"), F.col("current_basket_size")
    out = points.select(
        "*",
        F.coalesce(F.avg(gap).over(prior5), zero).alias("rolling_5_gap"),
        F.coalesce(F.avg(basket).over(prior5), zero).alias("rolling_5_basket"),
        F.coalesce(F.avg("previous_order_reorder_rate").over(prior5), zero)
        .alias("rolling_5_reorder"),
        F.coalesce(F.stddev_samp(gap).over(prior5), zero).alias("gap_std_5"))
    return out.select(
        "*",
        (gap - F.col("rolling_5_gap")).alias("gap_deviation"),
        (basket - F.col("rolling_5_basket")).alias("basket_deviation"),
        (1.0 / (1.0 + F.col("gap_std_5"))).alias("gap_consistency"),
        (F.col("previous_orders") / (F.col("historical_avg_days_between_orders") + 1.0))
        .alias("order_frequency"),
        F.log1p(F.col("previous_orders").cast("double")).alias("log_maturity"))


def rolling_behaviour_features(spark, source) -> DataFrame:
    """Shifted rolling cadence and basket features per prediction point."""
    points = prediction_points_frame(shop_data(spark, source))
    return with_rolling_behaviour(points).select("prediction_order_id", *ROLLING_FEATURES)


def with_basket_dynamics(points: DataFrame) -> DataFrame:
    """Add basket-size dynamics over windows ending at the current point."""
    def last(n):
        return _by_user(-(n - 1), 0, "prediction_order_number")
    b = F.col("current_basket_size").cast("double")
    zero = F.lit(0.0)
    out = points.select(
        "*",
        F.avg(b).over(last(2)).alias("basket_mean_2"),
        F.avg(b).over(last(10)).alias("basket_mean_10"),
        F.coalesce(F.stddev_samp(b).over(last(3)), zero).alias("basket_std_3"),
        F.coalesce(F.stddev_samp(b).over(last(10)), zero).alias("basket_std_10"),
        (F.max(b).over(last(10)) - F.min(b).over(last(10))).alias("basket_range_10"))
    m10 = F.col("basket_mean_10")
    return out.select(
        "*",
        F.when(m10 == 0, zero).otherwise(F.col("basket_mean_2") / m10).alias("basket_ratio_2_10"),
        (F.col("basket_mean_2") - m10).alias("basket_trend"),
        F.when(m10 == 0, zero).otherwise(F.col("basket_std_10") / m10).alias("basket_cv_10"))


def basket_dynamics_features(spark, source) -> DataFrame:
    """Short and long rolling basket means, deviations, ratio, trend, variation, range."""
    points = prediction_points_frame(shop_data(spark, source))
    return with_basket_dynamics(points).select("prediction_order_id", *BASKET_FEATURES)


# Simple forecasts each model must beat: target -> {baseline name: column}.
REGRESSION_BASELINES = {
    "next_reorder_rate": {"historical": "historical_reorder_rate",
                          "recent_3": "recent_3_order_reorder_rate",
                          "previous": "previous_order_reorder_rate"},
    "next_basket_size": {"historical": "historical_avg_basket_size",
                         "recent_3": "recent_3_order_basket",
                         "previous": "previous_basket_size"},
}


def interval_rule(horizon: int = HORIZON_DAYS) -> Column:
    """Baseline for next-order likelihood: 1 when the usual gap is within the horizon."""
    return F.when(F.col("historical_avg_days_between_orders") <= horizon, 1.0).otherwise(0.0)


def baseline_rows(final: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """One row per (target, baseline) with classification or regression quality."""
    cls = (binary_metrics(final.withColumn("_b", interval_rule(horizon)),
                          "next_order_within_horizon", "_b")
           .select(F.lit("next_order_within_horizon").alias("target"),
                   F.lit("interval").alias("baseline"), "points", "precision", "recall", "f1",
                   *[F.lit(None).cast("double").alias(c) for c in ("mae", "rmse", "r2")]))
    rows = [cls]
    for target, baselines in REGRESSION_BASELINES.items():
        for name, column in baselines.items():
            m = regression_metrics(final.withColumn("_p", F.col(column).cast("double")),
                                   target, "_p")
            rows.append(m.select(F.lit(target).alias("target"), F.lit(name).alias("baseline"),
                                 "points",
                                 *[F.lit(None).cast("double").alias(c)
                                   for c in ("precision", "recall", "f1")],
                                 "mae", "rmse", "r2"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def forecast_baseline_metrics(spark, source, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Quality of simple baselines on each customer's latest (final) point."""
    points = holdout_frame(prediction_points_frame(shop_data(spark, source), horizon))
    # Every baseline reads the final points: compute them once.
    return baseline_rows(materialize(points.where(F.col("split") == "final")), horizon)


def with_reorder_dynamics(points: DataFrame) -> DataFrame:
    """Add level, trend and spread of past reorder rates, and changes in ordering pace."""
    def last(n):
        return _by_user(-(n - 1), 0, "prediction_order_number")

    def per(a, b) -> Column:
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    def spread(n) -> Column:
        std = F.coalesce(F.stddev_samp(rate).over(last(n)), F.lit(0.0))
        return F.when(std < 1e-6, 0.0).otherwise(std)

    rate, gap = F.col("previous_order_reorder_rate"), F.col("current_order_days_since_prior")
    usual, orders = F.col("historical_avg_days_between_orders"), F.col("previous_orders").cast("double")
    out = points.select("*", F.avg(rate).over(last(5)).alias("recent_5_reorder_rate"), F.avg(gap).over(last(5)).alias("_gap_5"),
                        spread(3).alias("reorder_std_3"), spread(5).alias("reorder_std_5"))
    return out.select(
        "*", (F.col("recent_3_order_reorder_rate") - F.col("historical_reorder_rate")).alias("reorder_trend_3"),
        (rate - F.col("historical_reorder_rate")).alias("reorder_trend_previous"),
        per(F.lit(1.0), F.col("recent_3_order_interval")).alias("recent_3_frequency"),
        per(F.lit(1.0), F.col("_gap_5")).alias("recent_5_frequency"),
        per(gap, usual).alias("interval_ratio"), (F.col("recent_3_order_interval") - F.col("_gap_5")).alias("interval_trend"),
        (per(F.lit(1.0), F.col("recent_3_order_interval")) - per(orders, usual)).alias("frequency_change"),
        (1.0 / (F.col("reorder_std_3") + 1e-6)).alias("reorder_consistency"),
        (orders / (gap + 1.0)).alias("activity_maturity")).drop("_gap_5")


REORDER_DYNAMICS = ["recent_5_reorder_rate", "reorder_std_3", "reorder_std_5", "reorder_trend_3", "reorder_trend_previous",
                    "recent_3_frequency", "recent_5_frequency", "interval_ratio", "interval_trend", "frequency_change",
                    "reorder_consistency", "activity_maturity"]


def reorder_dynamics_features(spark, source) -> DataFrame:
    """Rolling reorder-rate and pace features per prediction point."""
    points = prediction_points_frame(shop_data(spark, source))
    return with_reorder_dynamics(points).select("prediction_order_id", *REORDER_DYNAMICS)


# What a customer repeats: name -> its last value, its mean over the last three orders, its mean over all.
HABITS = {"gap": ("current_order_days_since_prior", "recent_3_order_interval", "historical_avg_days_between_orders"),
          "basket": ("previous_basket_size", "recent_3_order_basket", "historical_avg_basket_size"),
          "reorder": ("previous_order_reorder_rate", "recent_3_order_reorder_rate", "historical_reorder_rate")}


def with_habit_changes(points: DataFrame) -> DataFrame:
    """Add how far each habit lately moved from what is usual for the customer, and how steady it is.

    Per habit: ``_mean_5``, ``_std_3`` and ``_std_5`` over the last orders up to the point, the
    last value and the recent mean less the usual one (``_last_change``, ``_recent_change``),
    and ``_ratio``, the last value by the usual one.  What is undefined is 0.
    """
    added = {}
    for habit, (last, recent, usual) in HABITS.items():
        value = F.col(last).cast("double")
        three, five = (_by_user(-(n - 1), 0, "prediction_order_number") for n in (3, 5))
        added |= {f"{habit}_mean_5": F.avg(value).over(five), f"{habit}_std_3": F.stddev_samp(value).over(three),
                  f"{habit}_std_5": F.stddev_samp(value).over(five), f"{habit}_last_change": value - F.col(usual),
                  f"{habit}_recent_change": F.col(recent) - F.col(usual), f"{habit}_ratio": F.try_divide(value, F.col(usual))}
    return points.select("*", *[F.coalesce(c, F.lit(0.0)).alias(name) for name, c in added.items()])


def habit_change_features(spark, source) -> DataFrame:
    """Changes in each customer's pace, basket and reordering per prediction point."""
    points = prediction_points_frame(shop_data(spark, source))
    known = set(points.columns) - {"prediction_order_id"}
    return with_habit_changes(points).drop(*known)


def feature_drift(rows: DataFrame, features: list[str]) -> DataFrame:
    """How far each feature's distribution moved from one ``month`` to the next.

    ``distance`` is the largest difference between the two months' shares of rows up to
    a value.  Values are counted first.  Each count enters its own month and, negatively, the
    next one, as whole numbers that add up to 0 within a month and feature, so one
    running total over all of them serves every pair of months.
    """
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.round(F.coalesce(F.col(f).cast("double"), F.lit(0.0)), 6)
                                          .alias("value")) for f in features])).alias("v")
    counts = materialize(rows.select("month", values).select("month", "v.*").groupBy("month", "feature", "value")
                         .agg(F.count("*").alias("n")))
    means = (rows.groupBy("month").agg(F.count("*").alias("points"), F.array(*[
        F.struct(F.lit(f).alias("feature"), F.avg(F.coalesce(F.col(f).cast("double"), F.lit(0.0))).alias("mean_value"))
        for f in features]).alias("m")).select("month", "points", F.explode("m").alias("m")).select("month", "points", "m.*"))
    before = means.select(F.add_months("month", 1).alias("month"), "feature", F.col("points").alias("previous_points"),
                          F.col("mean_value").alias("previous_mean"))
    pairs = materialize(means.join(before, ["month", "feature"]))  # a row per month and feature
    sizes = pairs.select("month", "feature", "points", "previous_points")
    now = counts.join(sizes, ["month", "feature"]).select(
        "month", "feature", "value", (F.col("n").cast("decimal(20,0)") * F.col("previous_points")).alias("change"))
    then = counts.withColumn("month", F.add_months("month", 1)).join(sizes, ["month", "feature"]).select(
        "month", "feature", "value", (-F.col("n").cast("decimal(20,0)") * F.col("points")).alias("change"))
    changes = (now.unionByName(then).groupBy("month", "feature", "value")
               .agg(F.sum("change").cast("decimal(38,0)").alias("change")))
    largest = (running_totals(changes, [F.col("month").asc(), F.col("feature").asc(), F.col("value").asc()], ["change"])
               .groupBy("month", "feature").agg(F.max(F.abs("running_change")).cast("double").alias("most")))
    return pairs.join(largest, ["month", "feature"]).select(
        "month", "feature", "points", "mean_value", "previous_mean",
        (F.col("most") / F.col("points") / F.col("previous_points")).alias("distance"))


def forecast_feature_drift(spark, source) -> DataFrame:
    """Drift of every forecasting feature between calendar months in which the points' orders landed."""
    data = shop_data(spark, source)
    landed = data.orders.select(F.col("order_id").alias("prediction_order_id"), utc_month("loaded_at").alias("month"))
    rows = prediction_points_frame(data).select("prediction_order_id", *HISTORY_FEATURES).join(landed, "prediction_order_id")
    return feature_drift(materialize(rows), HISTORY_FEATURES)
