"""Leakage-safe recommendation features, built from prior orders only.

Everything here reads ``prior_history`` (items of prior orders) so a
customer's labelled last order never leaks into a feature.  Features are
aggregated per (customer, product), per customer, per product and per
department, and joined to candidate rows on those keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import count_reordered, safe_div
from cartlens.operators.joins import bounded_broadcast
from cartlens.sources import ShopData, shop_data


def train_customers(data: ShopData) -> DataFrame:
    """Customers with a train order (their items are the ranking labels)."""
    return data.orders.where(F.col("eval_set") == "train").select("user_id").distinct()


def test_customers(data: ShopData) -> DataFrame:
    """Customers whose last order is a test order (to be scored)."""
    return data.orders.where(F.col("eval_set") == "test").select("user_id").distinct()


def history_of(data: ShopData, customers: DataFrame | None = None) -> DataFrame:
    """Prior items, optionally of the given customers only (a semi join)."""
    h = data.prior_history
    return h if customers is None else h.join(customers, "user_id", "left_semi")


def customer_product_frame(history: DataFrame) -> DataFrame:
    """Per (user_id, product_id) purchase history features.

    A ``history`` that is partitioned by customer stays where it is.
    """
    cp = (history.where(F.col("user_id").isNotNull()).groupBy("user_id", "product_id")
          .agg(F.count("*").alias("previous_purchases"),
               count_reordered().alias("previous_reorders"),
               F.min("order_number").alias("first_purchase_order"),
               F.max("order_number").alias("last_purchase_order"),
               F.avg("add_to_cart_order").alias("avg_cart_position")))
    # A customer has at most as many rows here as there are products.
    last = F.max("last_purchase_order").over(Window.partitionBy("user_id"))
    return (cp.withColumn("_last_order", last)
            .select("user_id", "product_id",
                    F.col("previous_purchases").cast("long"),
                    F.col("previous_reorders").cast("long"),
                    safe_div("previous_reorders", "previous_purchases")
                    .alias("customer_product_reorder_rate"),
                    F.col("first_purchase_order").cast("int"),
                    F.col("last_purchase_order").cast("int"),
                    "avg_cart_position",
                    (F.col("_last_order") - F.col("last_purchase_order")).cast("int")
                    .alias("purchase_recency")))


def customer_product_features(spark, source) -> DataFrame:
    """Per customer and product, purchase history features from prior orders."""
    return customer_product_frame(history_of(shop_data(spark, source)))


def customer_history_frame(history: DataFrame, weighting: str = "item") -> DataFrame:
    """Per customer: prior orders, items, basket, gap and reorder rate.

    ``weighting='item'`` averages basket size and gap over items (each order
    counts once per item), ``'order'`` over orders.  A NULL gap average is 0.
    """
    if weighting not in ("item", "order"):
        raise ValueError("weighting must be 'item' or 'order'")
    per_order = (history.groupBy("user_id", "order_id")
                 .agg(F.count("*").alias("n"), count_reordered().alias("r"),
                      F.max("days_since_prior_order").alias("gap")))
    n, gap = F.col("n"), F.col("gap")
    if weighting == "item":
        basket = F.sum(n * n) / F.sum(n)
        days = F.sum(gap * n) / F.sum(F.when(gap.isNotNull(), n))
    else:
        basket = F.avg(n)
        days = F.avg(gap)
    out = per_order.groupBy("user_id").agg(
        F.count("*").cast("long").alias("previous_orders"),
        F.sum("n").cast("long").alias("total_items"),
        basket.cast("double").alias("avg_basket_size"),
        days.cast("double").alias("avg_days_between_orders"),
        (F.sum("r") / F.sum("n")).cast("double").alias("customer_reorder_rate"))
    return out.withColumn("avg_days_between_orders",
                          F.coalesce("avg_days_between_orders", F.lit(0.0)))


def customer_history_features(spark, source, weighting: str = "item") -> DataFrame:
    """Per customer order count, basket, gap and reorder rate from prior orders."""
    return customer_history_frame(history_of(shop_data(spark, source)), weighting).select(
        "user_id", "previous_orders", "total_items", "avg_basket_size",
        "avg_days_between_orders", "customer_reorder_rate")


def product_history_frame(history: DataFrame) -> DataFrame:
    """Per product: purchases, distinct customers and reorder share."""
    per_cp = (history.groupBy("product_id", "user_id")
              .agg(F.count("*").alias("n"), count_reordered().alias("r")))
    return per_cp.groupBy("product_id").agg(
        F.sum("n").cast("long").alias("product_purchase_count"),
        F.count("*").cast("long").alias("product_unique_customers"),
        (F.sum("r") / F.sum("n")).cast("double").alias("product_reorder_rate"))


def product_departments(data: ShopData) -> DataFrame:
    """product_id -> department_id for products with a known department."""
    return (data.products.select("product_id", "department_id")
            .join(data.departments.select("department_id"), "department_id"))


def department_affinity_frames(data: ShopData, history: DataFrame):
    """(per user-department purchases and share, per product department popularity)."""
    dep_items = history.join(product_departments(data), "product_id")
    per_ud = dep_items.groupBy("user_id", "department_id").agg(
        F.count("*").alias("customer_department_purchases"))
    per_user = per_ud.groupBy("user_id").agg(F.sum("customer_department_purchases").alias("_u"))
    ud = (per_ud.join(per_user, "user_id")
          .select("user_id", "department_id",
                  F.col("customer_department_purchases").cast("long"),
                  safe_div("customer_department_purchases", "_u")
                  .alias("customer_department_share")))
    per_product = dep_items.groupBy("product_id", "department_id").agg(F.count("*").alias("_p"))
    per_dept = per_product.groupBy("department_id").agg(F.sum("_p").alias("_d"))
    pd = (per_product.join(per_dept, "department_id")
          .select("product_id", "department_id",
                  safe_div("_p", "_d").alias("product_department_popularity")))
    return ud, pd


def customer_department_affinity(spark, source) -> DataFrame:
    """Customer share of prior items per department, and product share of its department."""
    data = shop_data(spark, source)
    history = history_of(data)
    ud, pd = department_affinity_frames(data, history)
    bought = (history.select("user_id", "product_id").distinct()
              .join(product_departments(data), "product_id"))
    return (bought.join(ud, ["user_id", "department_id"])
            .join(pd.drop("department_id"), "product_id")
            .select("user_id", "product_id", "department_id", "customer_department_purchases",
                    "customer_department_share", "product_department_popularity"))


def target_frame(data: ShopData) -> DataFrame:
    """Distinct (user_id, product_id) of train orders with the order id."""
    t = (data.train_items.groupBy("user_id", "product_id")
         .agg(F.min("order_id").alias("order_id")))
    owned = data.purchases.select("user_id", "product_id", F.lit(1).alias("_owned"))
    return (t.join(owned, ["user_id", "product_id"], "left")
            .select("user_id", "product_id", "order_id",
                    F.coalesce("_owned", F.lit(0)).cast("int").alias("previously_bought")))


def with_targets(data: ShopData, pairs: DataFrame) -> DataFrame:
    """(user_id, product_id) rows with ``is_target``: whether the customer's train order holds the product.

    The order comes to the customer as one list, so rows that lie by customer stay where they are.
    """
    bought = data.by_customer(data.train_items.select("user_id", "product_id")).groupBy("user_id").agg(
        F.collect_set("product_id").alias("_bought"))
    found = F.coalesce(F.array_contains("_bought", F.col("product_id")), F.lit(False))
    return pairs.join(bought, "user_id", "left").withColumn("is_target", found).drop("_bought")


def target_labels(spark, source) -> DataFrame:
    """The products each customer bought in their train order (ranking labels)."""
    return target_frame(shop_data(spark, source))


RANKING_FEATURES = [
    "previous_purchases", "previous_reorders", "customer_product_reorder_rate",
    "first_purchase_order", "last_purchase_order", "purchase_recency", "avg_cart_position",
    "previous_orders", "avg_basket_size", "avg_days_between_orders", "customer_reorder_rate",
    "product_purchase_count", "product_unique_customers", "product_reorder_rate",
    "customer_department_purchases", "customer_department_share",
    "product_department_popularity",
]

FEATURE_TYPES = {
    "previous_purchases": "long", "previous_reorders": "long",
    "customer_product_reorder_rate": "double", "first_purchase_order": "int",
    "last_purchase_order": "int", "purchase_recency": "int", "avg_cart_position": "double",
    "previous_orders": "long", "avg_basket_size": "double", "avg_days_between_orders": "double",
    "customer_reorder_rate": "double", "product_purchase_count": "long",
    "product_unique_customers": "long", "product_reorder_rate": "double",
    "customer_department_purchases": "long", "customer_department_share": "double",
    "product_department_popularity": "double",
}


def product_facts(data: ShopData, popularity_history: DataFrame) -> DataFrame:
    """One row per product: its department, product statistics, and share of its department's items."""
    shares = (history_of(data).groupBy("product_id").agg(F.count("*").alias("_items"))
              .join(product_departments(data), "product_id"))
    totals = shares.groupBy("department_id").agg(F.sum("_items").alias("_all"))
    shares = shares.join(totals, "department_id").select(
        "product_id", safe_div("_items", "_all").alias("product_department_popularity"))
    return (product_departments(data).join(shares, "product_id", "left")
            .join(product_history_frame(popularity_history), "product_id", "full"))


def customer_facts(data: ShopData, history: DataFrame) -> DataFrame:
    """One row per customer: their history features and their items per department, most first.

    ``departments`` is bounded by the catalogue; ``_all`` is the number of items in all of them.
    """
    tastes = (history.join(product_departments(data), "product_id")
              .groupBy("user_id", "department_id").agg(F.count("*").alias("n"))
              .groupBy("user_id").agg(F.sum("n").alias("_all"), F.sort_array(F.collect_list(
                  F.struct((-F.col("n")).alias("less"), "department_id"))).alias("departments")))
    return customer_history_frame(history, "item").join(tastes, "user_id", "left")


def with_product_facts(purchases: DataFrame, products: DataFrame, listed: DataFrame, n_listed: int) -> DataFrame:
    """Customers' purchases with what is known ``about`` each product.

    Very many customers have bought the products of the top lists: their facts (``listed``, at
    most ``n_listed`` rows) come to the rows, and these rows are dealt out by customer in the
    join with all other products.
    """
    hot = bounded_broadcast(listed.select("product_id", F.col("about").alias("_hot")), n_listed)
    rest = products.select(F.col("product_id").alias("_key"), F.col("about").alias("_cold"))
    key = F.when(F.col("_hot").isNull(), F.col("product_id")).otherwise(-F.abs(F.xxhash64("user_id")) - 1)
    return (purchases.join(hot, "product_id", "left").withColumn("_key", key).join(rest, "_key", "left")
            .withColumn("about", F.coalesce("_hot", "_cold")).drop("_key", "_hot", "_cold"))


def ranking_features(candidates: DataFrame, customers: DataFrame) -> DataFrame:
    """The ranking features of candidate rows (user_id, product_id, own, about).

    ``own`` holds the features of the customer's purchases of the product, NULL if there are
    none; ``about`` those of the product.  Missing values become 0.
    """
    rows = candidates.join(customers, "user_id", "left")
    taste = F.filter("departments", lambda d: d["department_id"] == F.col("about.department_id"))
    bought = -F.get(taste, 0)["less"]
    about = candidates.schema["about"].dataType.names
    found = {"customer_department_purchases": bought, "customer_department_share": safe_div(bought, "_all")}
    found |= {c: F.col(f"own.{c}") for c in RANKING_FEATURES[:7]}
    found |= {c: F.col(f"about.{c}") for c in about if c in RANKING_FEATURES}
    return rows.select("user_id", "product_id", *[
        F.coalesce(found.get(c, F.col(c) if c in customers.columns else None), F.lit(0)).cast(FEATURE_TYPES[c]).alias(c)
        for c in RANKING_FEATURES])
