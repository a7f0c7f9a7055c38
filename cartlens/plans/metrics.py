"""Shared order-, customer- and product-level metric frames.

Item-level facts are aggregated as early as possible (per order, or per
customer-product) so the later joins and groupings move a fraction of the
rows.  Each frame is lazy and is planned again inside every job that uses
it; Spark reuses identical exchanges within one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import count_reordered, percent, safe_div
from cartlens.sources import ShopData


def order_baskets(data: ShopData) -> DataFrame:
    """One row per order with items: order attributes, basket and reorders."""
    per_order = (data.items.groupBy("order_id")
                 .agg(F.count("*").alias("basket_size"),
                      count_reordered().alias("reorder_items")))
    orders = data.orders.select("order_id", "user_id", "eval_set", "order_number",
                                "order_dow", "order_hour_of_day",
                                "days_since_prior_order")
    return per_order.join(orders, "order_id")


def customer_metrics(data: ShopData) -> DataFrame:
    """The customers table: one row per customer with items.

    ``avg_days_between_orders`` is item-weighted: each order's gap counts
    once per item of the order (NULL gaps skipped).
    """
    b = order_baskets(data)
    gap = F.col("days_since_prior_order")
    out = (b.groupBy("user_id")
           .agg(F.count("*").alias("total_orders"),
                F.sum("basket_size").alias("total_items"),
                F.sum("reorder_items").alias("_reordered"),
                F.sum(gap * F.col("basket_size")).alias("_gap_sum"),
                F.sum(F.when(gap.isNotNull(), F.col("basket_size"))).alias("_gap_n"),
                F.max("order_number").alias("max_order_number")))
    return out.select(
        "user_id",
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("total_items").cast("long").alias("total_items"),
        safe_div("total_items", "total_orders").alias("avg_items_per_order"),
        percent("_reordered", "total_items").alias("reorder_rate"),
        safe_div("_gap_sum", "_gap_n").alias("avg_days_between_orders"),
        F.col("max_order_number").cast("int").alias("max_order_number"))


def customer_product_counts(data: ShopData) -> DataFrame:
    """Items per (user_id, product_id) over prior and train orders."""
    return (data.order_items.groupBy("user_id", "product_id")
            .agg(F.count("*").alias("n"),
                 count_reordered().alias("n_reordered"),
                 F.sum("add_to_cart_order").alias("cart_sum")))


def product_metrics(data: ShopData) -> DataFrame:
    """Product features: one row per purchased product.

    Items are one per (order_id, product_id), so a product's distinct
    orders equal its items.  Aggregating per customer-product first keeps
    the per-product step small even for the most popular product.
    """
    cp = customer_product_counts(data)
    per_product = (cp.groupBy("product_id")
                   .agg(F.sum("n").alias("total_purchases"),
                        F.count("*").alias("unique_customers"),
                        F.sum("n_reordered").alias("_reordered"),
                        F.sum("cart_sum").alias("_cart_sum")))
    names = data.product_dim.select("product_id", "product_name", "aisle", "department")
    return (per_product.join(names, "product_id", "left")
            .select("product_id", "product_name", "aisle", "department",
                    F.col("total_purchases").cast("long").alias("total_purchases"),
                    F.col("total_purchases").cast("long").alias("unique_orders"),
                    F.col("unique_customers").cast("long").alias("unique_customers"),
                    percent("_reordered", "total_purchases").alias("reorder_rate"),
                    safe_div("_cart_sum", "total_purchases").alias("avg_cart_position")))


def department_items(data: ShopData) -> DataFrame:
    """Items with user and department; unknown product or department dropped."""
    dims = (data.products.select("product_id", "department_id")
            .join(data.departments, "department_id"))
    return data.order_items.join(dims, "product_id")
