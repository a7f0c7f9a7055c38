"""Daily sales per product from orders and items that arrive as separate streams.

An item counts on the day of its order, and either may come first, days apart.  Both
streams are therefore appended as they land and joined when sales are asked for; no
state waits for the other side, and no row is ever too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.functions.columns import utc_day
from cartlens.sources import latest_per_key
from cartlens.sources.schemas import ORDER_LINES, SHOP_ORDERS
from cartlens.sources.sinks import write_parquet
from cartlens.streaming.landing import append_stream, landed_stream, read_appended


def sales_per_day(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders and distinct customers per UTC day and product; repeated rows count once.

    Customers are counted from one row per day, product and customer, so a product in
    most orders is summed in parts.
    """
    placed = latest_per_key(orders, ["order_id"], ["loaded_at"], ["user_id"]).select(
        "order_id", "user_id", utc_day("loaded_at").alias("sales_day"))
    bought = items.select("order_id", "product_id").distinct().join(placed, "order_id")
    return (bought.groupBy("sales_day", "product_id", "user_id").agg(F.count("*").alias("n"))
            .groupBy("sales_day", "product_id").agg(F.sum("n").alias("orders"), F.count("user_id").alias("customers")))


def update_daily_sales(spark: SparkSession, order_folders: list[str], item_folders: list[str], target: str,
                       checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Take in all order and item files that landed since the last run, and write the daily sales anew.

    Both streams run at the same time.  ``target`` holds what was taken in and the runs
    of the sales table; ``checkpoint`` the progress of the streams.
    """
    streams = {"orders": (order_folders, SHOP_ORDERS), "items": (item_folders, ORDER_LINES)}
    queries = [append_stream(landed_stream(spark, folders, schema, files_per_batch), f"{target}/{name}", f"{checkpoint}/{name}")
               for name, (folders, schema) in streams.items()]
    for query in queries:
        query.awaitTermination()
    orders, items = (read_appended(spark, f"{target}/{name}", schema) for name, (_, schema) in streams.items())
    return write_parquet(sales_per_day(orders, items), "daily_product_sales", target)
