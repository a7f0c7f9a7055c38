"""Batch ETL: the wide item-level master table and the star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.sources import shop_data
from cartlens.sources.sinks import write_parquet

MASTER_COLUMNS = ["order_id", "user_id", "order_number", "order_dow", "order_hour_of_day",
                  "days_since_prior_order", "product_id", "product_name", "aisle_id", "aisle",
                  "department_id", "department", "add_to_cart_order", "reordered"]


def master_frame(data) -> DataFrame:
    """Every item with its order, product, aisle and department attributes.

    Lookups are left joins: an item is kept with NULL attributes when its
    order, product, aisle or department is unknown.
    """
    orders = data.orders.select("order_id", "user_id", "order_number", "order_dow",
                                "order_hour_of_day", "days_since_prior_order")
    return (data.items.join(orders, "order_id", "left")
            .join(data.product_dim, "product_id", "left")
            .select(*MASTER_COLUMNS))


def build_master_table(spark, source, output: str | None = None) -> DataFrame:
    """Build and write the wide master table as zstd Parquet."""
    return write_parquet(master_frame(shop_data(spark, source)), "master", output)


def build_star_tables(spark, source, output: str | None = None) -> DataFrame:
    """Split the master into orders, products and order items tables.

    Writes all three; returns the product dimension (products bought at
    least once, with lookups NULL where they failed).
    """
    data = shop_data(spark, source)
    bought = data.items.select("order_id", "product_id", "add_to_cart_order", "reordered")
    # Same rows as projecting the master, without carrying names through the
    # big join: orders with items (a semi join) and bought products looked up.
    orders = (data.orders.join(bought.select("order_id"), "order_id", "left_semi")
              .select("order_id", "user_id", "order_number", "order_dow",
                      "order_hour_of_day", "days_since_prior_order"))
    products = (bought.select("product_id").distinct()
                .join(data.product_dim, "product_id", "left")
                .select("product_id", "product_name", "aisle_id", "aisle",
                        "department_id", "department"))
    items = bought
    write_parquet(orders, "star_orders", output)
    write_parquet(items, "star_order_items", output)
    return write_parquet(products, "star_products", output)
