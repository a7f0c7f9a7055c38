"""Customer reports: order bands, repeat behaviour, gaps and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import band, order_band, percent
from cartlens.functions.columns import utc_month
from cartlens.operators.nearest import most_similar
from cartlens.operators.stats import attach, exact_median, with_share
from cartlens.operators.topk import top_k
from cartlens.plans.metrics import customer_metrics, order_baskets
from cartlens.sources import shop_data
from cartlens.sources.sinks import write_parquet


def build_customers_table(spark, source, output: str | None = None) -> DataFrame:
    """One row per customer with items: orders, items, basket, reorder %, gap.

    Written as zstd Parquet (a new run folder under ``output``).
    """
    return write_parquet(customer_metrics(shop_data(spark, source)), "customers", output)


def customers_by_order_band(spark, source) -> DataFrame:
    """Customers by band of their highest order number among orders with items."""
    b = order_baskets(shop_data(spark, source))
    per_user = b.groupBy("user_id").agg(F.max("order_number").alias("total_orders"))
    counts = (per_user.groupBy(order_band("total_orders").alias("order_band"))
              .agg(F.count("*").cast("long").alias("customers")))
    return with_share(counts, "customers").select("order_band", "customers", "percent")


def basket_reorder_by_order_band(spark, source) -> DataFrame:
    """Average basket size and reorder percent per customer order band."""
    b = order_baskets(shop_data(spark, source))
    bands = (b.groupBy("user_id").agg(F.max("order_number").alias("_top"))
             .select("user_id", order_band("_top").alias("order_band")))
    return (b.join(bands, "user_id")
            .groupBy("order_band")
            .agg(F.countDistinct("user_id").cast("long").alias("customers"),
                 F.count("*").cast("long").alias("orders"),
                 F.avg("basket_size").alias("avg_basket_size"),
                 percent(F.sum("reorder_items"), F.sum("basket_size")).alias("reorder_rate")))


def top_repeat_customers(spark, source, min_orders: int = 10, k: int = 50) -> DataFrame:
    """The k customers with at least ``min_orders`` orders, most reorders first."""
    c = customer_metrics(shop_data(spark, source)).where(F.col("total_orders") >= min_orders)
    ranked = top_k(c, [F.col("reorder_rate").desc(), F.col("user_id").asc()], k)
    return ranked.select("rank_no", "user_id", "total_orders", "total_items", "reorder_rate")


def top_customers_by_orders(spark, source, k: int = 20) -> DataFrame:
    """The k customers with the most orders."""
    c = customer_metrics(shop_data(spark, source))
    ranked = top_k(c, [F.col("total_orders").desc(), F.col("user_id").asc()], k)
    return ranked.select("rank_no", "user_id", "total_orders", "total_items",
                         "avg_items_per_order", "reorder_rate")


def top_customers_by_reorder(spark, source, min_orders: int = 5, k: int = 20) -> DataFrame:
    """The k customers with the highest reorder percent among those with enough orders."""
    c = customer_metrics(shop_data(spark, source)).where(F.col("total_orders") >= min_orders)
    ranked = top_k(c, [F.col("reorder_rate").desc(), F.col("user_id").asc()], k)
    return ranked.select("rank_no", "user_id", "total_orders", "total_items",
                         "avg_items_per_order", "reorder_rate")


def order_gap_distribution(spark, source) -> DataFrame:
    """Orders with items by days since the previous order, in weekly bands."""
    b = order_baskets(shop_data(spark, source)).where(F.col("days_since_prior_order").isNotNull())
    d = F.col("days_since_prior_order")
    group = (F.when(d.between(0, 7), "0-7 days").when(d.between(8, 14), "8-14 days")
             .when(d.between(15, 21), "15-21 days").otherwise("22-30 days"))
    counts = b.groupBy(group.alias("interval_group")).agg(F.count("*").cast("long").alias("orders"))
    return with_share(counts, "orders").select("interval_group", "orders", "percent")


GAP_BANDS = [(7, "0-7 days"), (14, "8-14 days"), (21, "15-21 days"), (30, "22-30 days")]


def customer_gap_bands(spark, source) -> DataFrame:
    """Customers by band of their average gap; NULL averages in '30+ days'."""
    c = customer_metrics(shop_data(spark, source))
    return (c.groupBy(band("avg_days_between_orders", GAP_BANDS, "30+ days").alias("gap_band"))
            .agg(F.count("*").cast("long").alias("customers"),
                 F.avg("total_orders").alias("avg_orders"),
                 F.avg("reorder_rate").alias("avg_reorder_rate")))


def customer_segment(orders="total_orders", rate="reorder_rate"):
    """Rule segments from order count and reorder percent (first match wins)."""
    o, r = F.col(orders), F.col(rate)
    return (F.when((o >= 20) & (r >= 60), "Highly Loyal")
            .when(o >= 20, "Frequent")
            .when((o < 10) & (r >= 50), "Repeat-Oriented")
            .when(o < 10, "Occasional")
            .otherwise("Regular"))


def customer_segments(spark, source) -> DataFrame:
    """Customer segments with size, share and average metrics."""
    c = customer_metrics(shop_data(spark, source))
    seg = (c.groupBy(customer_segment().alias("segment"))
           .agg(F.count("*").cast("long").alias("customers"),
                F.avg("total_orders").alias("avg_orders"),
                F.avg("avg_items_per_order").alias("avg_basket"),
                F.avg("reorder_rate").alias("avg_reorder_rate")))
    return with_share(seg, "customers").select(
        "segment", "customers", "percent", "avg_orders", "avg_basket", "avg_reorder_rate")


def dashboard_segment(orders="total_orders", rate="reorder_rate"):
    """Dashboard segments; thresholds are percent like the reorder column."""
    o, r = F.col(orders), F.col(rate)
    return (F.when((o <= 5) & (r < 30), "Occasional")
            .when((o <= 15) & (r >= 50), "Repeat-Oriented")
            .when((o >= 30) & (r >= 65), "Highly Loyal")
            .when(o >= 20, "Frequent")
            .otherwise("Regular"))


def customer_segments_bi(spark, source) -> DataFrame:
    """Dashboard customer segments with sizes and averages."""
    c = customer_metrics(shop_data(spark, source))
    seg = (c.groupBy(dashboard_segment().alias("segment"))
           .agg(F.count("*").cast("long").alias("customers"),
                F.avg("total_orders").alias("avg_orders"),
                F.avg("total_items").alias("avg_items"),
                F.avg("reorder_rate").alias("avg_reorder_rate")))
    return with_share(seg, "customers").select(
        "segment", "customers", "percent", "avg_orders", "avg_items", "avg_reorder_rate")


def customer_extract(spark, source) -> DataFrame:
    """Dashboard customer extract: the customers table with its order band."""
    c = customer_metrics(shop_data(spark, source))
    return c.withColumn("order_band", order_band("total_orders"))


def products_per_customer_stats(spark, source) -> DataFrame:
    """Average, median, maximum and minimum distinct products per customer."""
    data = shop_data(spark, source)
    per_user = (data.order_items.select("user_id", "product_id").distinct()
                .groupBy("user_id").agg(F.count("*").alias("distinct_products")))
    return per_user.agg(
        F.count("*").cast("long").alias("customers"),
        F.avg("distinct_products").alias("avg_products"),
        exact_median("distinct_products").alias("median_products"),
        F.max("distinct_products").cast("long").alias("max_products"),
        F.min("distinct_products").cast("long").alias("min_products"))


def customers_summary(spark, source) -> DataFrame:
    """The average customer in one row; every customer counts once, however much they buy."""
    means = {"avg_orders": "total_orders", "avg_items": "total_items", "avg_basket": "avg_items_per_order",
             "avg_reorder_rate": "reorder_rate", "avg_days_between_orders": "avg_days_between_orders"}
    return customer_metrics(shop_data(spark, source)).agg(
        F.count("*").alias("customers"), *[F.avg(c).alias(name) for name, c in means.items()])


def segment_migration(spark, source) -> DataFrame:
    """Customers per month by their segment at its end and at the end of the month before.

    A customer's segment follows from all orders landed so far and lasts until their
    next order; before the first one they are "New".
    """
    data = shop_data(spark, source)
    landed = data.orders.select("order_id", utc_month("loaded_at").alias("month"))
    monthly = (order_baskets(data).join(landed, "order_id").groupBy("user_id", "month")
               .agg(F.count("*").alias("orders"), F.sum("basket_size").alias("items"), F.sum("reorder_items").alias("again")))
    by_month = Window.partitionBy("user_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    active = (monthly.withColumn("total_orders", F.sum("orders").over(so_far))
              .withColumn("reorder_rate", percent(F.sum("again").over(so_far), F.sum("items").over(so_far)))
              .withColumn("segment", customer_segment()))
    last = monthly.agg(F.max("month").alias("_last"))
    moves = attach(active, last).select(
        F.coalesce(F.lag("segment").over(by_month), F.lit("New")).alias("before"), "segment", "month",
        F.coalesce(F.lead("month").over(by_month), F.add_months("_last", 1)).alias("until"))
    # One row for the month of the order, and one for each month without an order after it.
    every = moves.select("before", "segment", F.posexplode(F.expr(
        "sequence(month, add_months(until, -1), interval 1 month)")).alias("at", "month"))
    counted = (every.groupBy("month", F.when(F.col("at") == 0, F.col("before")).otherwise(F.col("segment"))
                             .alias("segment_before"), F.col("segment").alias("segment_after"))
               .agg(F.count("*").alias("customers")))
    started = F.sum("customers").over(Window.partitionBy("month", "segment_before"))
    return counted.withColumn("share", percent("customers", started))


def similar_customers(spark, source, k: int = 10) -> DataFrame:
    """For each customer the ``k`` others whose items fall into the same aisles in the most similar shares.

    Widens a campaign's audience from known good customers.  Similarity is the cosine of
    the items per aisle; aisles without a name count too.
    """
    data = shop_data(spark, source)
    aisles = (data.order_items.select("user_id", "product_id")
              .join(data.products.select("product_id", "aisle_id"), "product_id").where("aisle_id is not null")
              .groupBy("user_id", "aisle_id").agg(F.count("*").alias("items")))
    tastes = aisles.groupBy("user_id").agg(F.collect_list(F.struct("aisle_id", "items")).alias("taste"))
    near = most_similar(tastes.select(F.col("user_id").alias("id"), F.col("taste.aisle_id").alias("keys"),
                                      F.col("taste.items").alias("counts")), k)
    return near.select(F.col("id").alias("user_id"), F.col("rank").alias("neighbour_rank"),
                       F.col("other").alias("neighbour_id"), "similarity")
