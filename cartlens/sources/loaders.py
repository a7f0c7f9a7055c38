"""Batch loaders: validate landed rows, quarantine bad ones, collapse repeats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.sources.landed import ORDER_COLUMNS, latest_per_key, shop_data
from cartlens.sources.sinks import write_parquet

EVAL_SETS = ["prior", "train", "test"]


def order_problem() -> Column:
    """Why a landed order row is invalid, or NULL when it is valid."""
    dow, hour, num = F.col("order_dow"), F.col("order_hour_of_day"), F.col("order_number")
    return (F.when(dow.isNull() | ~dow.between(0, 6), "order_dow out of 0..6")
            .when(hour.isNull() | ~hour.between(0, 23), "order_hour_of_day out of 0..23")
            .when(num.isNull() | (num < 1), "order_number below 1")
            .when(F.col("eval_set").isNull() | ~F.col("eval_set").isin(*EVAL_SETS),
                  "unknown eval_set"))


def item_problem() -> Column:
    """Why a landed item row is invalid, or NULL when it is valid."""
    cart, re = F.col("add_to_cart_order"), F.col("reordered")
    return (F.when(cart.isNull() | (cart < 1), "add_to_cart_order below 1")
            .when(re.isNull() | ~re.isin(0, 1), "reordered not 0 or 1"))


def clean_orders(data) -> tuple[DataFrame, DataFrame]:
    """(valid orders one per order_id, quarantined rows with a reason)."""
    flagged = data.shop_orders.withColumn("problem", order_problem())
    bad = flagged.where(F.col("problem").isNotNull())
    good = latest_per_key(flagged.where(F.col("problem").isNull()), ["order_id"],
                          ["loaded_at"], ORDER_COLUMNS)
    return good.select("order_id", *ORDER_COLUMNS), bad


def clean_order_items(data) -> tuple[DataFrame, DataFrame]:
    """(valid items one per (order_id, product_id), quarantined rows)."""
    both = (data.prior_lines.withColumn("eval_set", F.lit("prior"))
            .unionByName(data.train_lines.withColumn("eval_set", F.lit("train")))
            .withColumn("problem", item_problem()))
    bad = both.where(F.col("problem").isNotNull())
    good = latest_per_key(both.where(F.col("problem").isNull()), ["order_id", "product_id"],
                          ["loaded_at"], ["add_to_cart_order", "reordered", "eval_set"])
    return good.select("order_id", "product_id", "add_to_cart_order", "reordered",
                       "eval_set", "loaded_at"), bad


def load_orders(spark, source, output: str | None = None) -> DataFrame:
    """Read landed orders with a fixed schema, quarantine invalid rows,
    drop re-sent copies and write the clean orders table."""
    good, bad = clean_orders(shop_data(spark, source))
    write_parquet(bad, "orders_quarantine", output)
    return write_parquet(good, "orders", output)


def load_order_items(spark, source, output: str | None = None) -> DataFrame:
    """Union both item files, quarantine invalid rows, collapse copies and
    re-deliveries (latest landing wins) and write the order items table."""
    good, bad = clean_order_items(shop_data(spark, source))
    write_parquet(bad, "order_items_quarantine", output)
    return write_parquet(good, "order_items", output)
