"""Product reports: features table, rankings, quadrants, scores and pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import cart_band, count_reordered, percent, safe_div
from cartlens.operators.counted_pairs import count_pairs
from cartlens.operators.ranking import global_row_number
from cartlens.operators.stats import attach, exact_median, exact_quantiles, with_share
from cartlens.operators.topk import top_k
from cartlens.plans.metrics import customer_product_counts, product_metrics
from cartlens.session import materialize
from cartlens.sources import shop_data
from cartlens.sources.sinks import write_parquet
from cartlens.operators.joins import bounded_broadcast


def build_product_features(spark, source, output: str | None = None) -> DataFrame:
    """One row per purchased product: names, purchases, reach, reorder %, cart.

    Written as zstd Parquet (a new run folder under ``output``).
    """
    return write_parquet(product_metrics(shop_data(spark, source)), "product_features", output)


def top_products_by_volume(spark, source, k: int = 50) -> DataFrame:
    """The k most purchased products."""
    p = product_metrics(shop_data(spark, source))
    return top_k(p, [F.col("total_purchases").desc(), F.col("product_id").asc()], k).select(
        "rank_no", "product_id", "product_name", "total_purchases", "unique_customers",
        "reorder_rate")


def top_products_by_reach(spark, source, k: int = 50) -> DataFrame:
    """The k products bought by the most distinct customers."""
    p = product_metrics(shop_data(spark, source))
    order = [F.col("unique_customers").desc(), F.col("total_purchases").desc(),
             F.col("product_id").asc()]
    return top_k(p, order, k).select(
        "rank_no", "product_id", "product_name", "unique_customers", "total_purchases",
        "reorder_rate")


def reorder_ranking(spark, source, min_purchases: int = 1000, k: int = 50,
                    direction: str = "highest") -> DataFrame:
    """Products by reorder percent among those with enough purchases."""
    p = product_metrics(shop_data(spark, source)).where(F.col("total_purchases") >= min_purchases)
    rate = F.col("reorder_rate").desc() if direction == "highest" else F.col("reorder_rate").asc()
    order = [rate, F.col("total_purchases").desc(), F.col("product_id").asc()]
    return top_k(p, order, k).select("rank_no", "product_id", "product_name",
                                     "total_purchases", "reorder_rate")


def top_reorder_products(spark, source, min_purchases: int = 1000, k: int = 50) -> DataFrame:
    """Highest reorder percent among products with at least min_purchases."""
    return reorder_ranking(spark, source, min_purchases, k, "highest")


def lowest_reorder_products(spark, source, min_purchases: int = 500, k: int = 20) -> DataFrame:
    """Lowest reorder percent among products with at least min_purchases."""
    return reorder_ranking(spark, source, min_purchases, k, "lowest")


def quadrant(volume, rate, volume_cut, rate_cut):
    """Volume x reorder quadrant; at or above the cut counts as high."""
    hv, hr = F.col(volume) >= F.col(volume_cut), F.col(rate) >= F.col(rate_cut)
    return (F.when(hv & hr, "High Volume / High Reorder")
            .when(hv, "High Volume / Lower Reorder")
            .when(hr, "Lower Volume / High Reorder")
            .otherwise("Lower Volume / Lower Reorder"))


def _with_medians(p: DataFrame) -> DataFrame:
    """Products with the median purchases and reorder percent of all; no task holds all values."""
    p = materialize(p)
    return attach(attach(p, exact_quantiles(p, "total_purchases", {"volume_median": 0.5})),
                  exact_quantiles(p, "reorder_rate", {"reorder_median": 0.5}))


def product_quadrants(spark, source) -> DataFrame:
    """Every product's volume x reorder quadrant against the median product."""
    p = _with_medians(product_metrics(shop_data(spark, source)))
    q = p.withColumn("quadrant", quadrant("total_purchases", "reorder_rate",
                                          "volume_median", "reorder_median"))
    sizes = with_share(q.groupBy("quadrant").agg(F.count("*").alias("quadrant_products")),
                       "quadrant_products", "quadrant_share")
    return (q.join(bounded_broadcast(sizes, 4), "quadrant")
            .select("product_id", "quadrant", "total_purchases", "reorder_rate",
                    F.col("quadrant_products").cast("long").alias("quadrant_products"),
                    "quadrant_share"))


def high_volume_high_reorder_products(spark, source) -> DataFrame:
    """Products at or above the median in both purchases and reorder percent."""
    p = _with_medians(product_metrics(shop_data(spark, source)))
    kept = p.where((F.col("total_purchases") >= F.col("volume_median"))
                   & (F.col("reorder_rate") >= F.col("reorder_median")))
    ranked = global_row_number(kept, [F.col("total_purchases").desc(), F.col("product_id").asc()])
    return ranked.select("product_id", "product_name", "total_purchases", "unique_customers",
                         "reorder_rate", F.col("rank_no").cast("int").alias("rank_no"))


def lower_volume_high_reorder_products(spark, source) -> DataFrame:
    """Products below the median in purchases but at or above it in reorder percent.

    Numbered by reorder percent, then distinct customers, both descending.
    """
    p = _with_medians(product_metrics(shop_data(spark, source)))
    kept = p.where((F.col("total_purchases") < F.col("volume_median"))
                   & (F.col("reorder_rate") >= F.col("reorder_median")))
    order = [F.col("reorder_rate").desc(), F.col("unique_customers").desc(),
             F.col("product_id").asc()]
    return global_row_number(kept, order).select(
        "product_id", "product_name", "department", "total_purchases", "unique_customers",
        "reorder_rate", F.col("rank_no").cast("int").alias("rank_no"))


def department_product_performance(spark, source) -> DataFrame:
    """Per department name: products, purchases, mean per product, reach and reorder.

    ``customer_product_reach`` sums each product's distinct customers, so a
    customer counts once for every product of the department they bought;
    ``avg_reorder_rate`` is the mean of the products' reorder percents.
    """
    p = product_metrics(shop_data(spark, source))
    per_dept = p.groupBy("department").agg(
        F.count("*").cast("long").alias("products"),
        F.sum("total_purchases").cast("long").alias("total_purchases"),
        F.avg("total_purchases").alias("avg_purchases_per_product"),
        F.sum("unique_customers").cast("long").alias("customer_product_reach"),
        F.avg("reorder_rate").alias("avg_reorder_rate"))
    return with_share(per_dept, "total_purchases", "purchase_share").select(
        "department", "products", "total_purchases", "avg_purchases_per_product",
        "customer_product_reach", "avg_reorder_rate", "purchase_share")


def product_opportunity_score(spark, source, k: int = 100, w_reach: float = 0.40,
                              w_reorder: float = 0.30, w_volume: float = 0.30) -> DataFrame:
    """Top products by a weighted score of reach, reorder and volume (max-scaled)."""
    p = product_metrics(shop_data(spark, source))
    maxima = p.agg(F.max("unique_customers").alias("_mc"), F.max("reorder_rate").alias("_mr"),
                   F.max("total_purchases").alias("_mv"))
    s = (attach(p, maxima)
         .withColumn("reach_score", safe_div("unique_customers", "_mc"))
         .withColumn("reorder_score", F.coalesce(safe_div("reorder_rate", "_mr"), F.lit(0.0)))
         .withColumn("volume_score", safe_div("total_purchases", "_mv"))
         .withColumn("opportunity_score",
                     F.lit(w_reach) * F.col("reach_score") + F.lit(w_reorder) * F.col("reorder_score")
                     + F.lit(w_volume) * F.col("volume_score")))
    return top_k(s, [F.col("opportunity_score").desc(), F.col("product_id").asc()], k).select(
        "rank_no", "product_id", "product_name", "reach_score", "reorder_score", "volume_score",
        "opportunity_score")


def products_by_cart_band(spark, source) -> DataFrame:
    """Products by band of their average cart position."""
    p = product_metrics(shop_data(spark, source))
    return (p.groupBy(cart_band("avg_cart_position").alias("cart_band"))
            .agg(F.count("*").cast("long").alias("products"),
                 F.avg("total_purchases").alias("avg_purchases"),
                 F.avg("reorder_rate").alias("avg_reorder_rate")))


def reorder_by_cart_position(spark, source) -> DataFrame:
    """Reorder percent of items by band of their cart position."""
    pos = F.col("add_to_cart_order")
    b = (F.when(pos.between(1, 3), "1-3").when(pos.between(4, 5), "4-5")
         .when(pos.between(6, 10), "6-10").when(pos.between(11, 20), "11-20").otherwise("21+"))
    out = (shop_data(spark, source).items.groupBy(b.alias("cart_band"))
           .agg(F.count("*").cast("long").alias("items"),
                count_reordered().alias("reordered_items")))
    return out.withColumn("reorder_rate", percent("reordered_items", "items"))


def product_features_summary(spark, source) -> DataFrame:
    """Catalogue-wide averages of the product features, as metric/value rows."""
    p = product_metrics(shop_data(spark, source))
    one = p.agg(F.count("*").cast("double").alias("products"),
                F.avg("total_purchases").alias("avg_total_purchases"),
                F.avg("unique_orders").alias("avg_unique_orders"),
                F.avg("unique_customers").alias("avg_unique_customers"),
                F.avg("reorder_rate").alias("avg_reorder_rate"),
                F.avg("avg_cart_position").alias("avg_cart_position"),
                exact_median("total_purchases").cast("double").alias("median_total_purchases"))
    names = one.columns
    stack = "stack({}, {}) as (metric, value)".format(
        len(names), ", ".join(f"'{n}', `{n}`" for n in names))
    return one.selectExpr(stack)


def repeat_products_per_customer(spark, source, min_purchases: int = 2) -> DataFrame:
    """Customer-product pairs bought at least twice, with product demand."""
    cp = customer_product_counts(shop_data(spark, source))
    demand = (cp.groupBy("product_id")
              .agg(F.sum("n").cast("long").alias("product_purchase_count"),
                   F.count("*").cast("long").alias("product_unique_customers")))
    pairs = (cp.where(F.col("n") >= min_purchases)
             .select("user_id", "product_id", F.col("n").cast("long").alias("previous_purchases"),
                     safe_div("n_reordered", "n").alias("customer_product_reorder_rate")))
    return pairs.join(demand, "product_id").select(
        "user_id", "product_id", "previous_purchases", "customer_product_reorder_rate",
        "product_purchase_count", "product_unique_customers")


def frequently_bought_together(spark, source, min_orders: int = 100, k: int = 100) -> DataFrame:
    """Pairs of product names bought in the same order in at least min_orders orders.

    A pair is two items of one order with product_id_a < product_id_b, named
    by their products' names.  Several products may share a name, so each
    order is first collapsed to one row per name with the smallest and
    largest product id under it.  Names x, y of one order then form the pair
    (x, y) exactly when min_id(x) < max_id(y), and (x, x) when x covers two
    ids.  Every order counts once for a name pair.  A name pair can
    only reach ``min_orders`` if each name does, so rarer names are dropped
    before pairing (exact pruning).
    """
    data = shop_data(spark, source)
    named = (data.items.select("order_id", "product_id")
             .join(data.products.where(F.col("product_name").isNotNull())
                   .select("product_id", "product_name"), "product_id"))
    per_name = (named.groupBy("order_id", "product_name")
                .agg(F.min("product_id").alias("lo"), F.max("product_id").alias("hi")))
    frequent = (per_name.groupBy("product_name").agg(F.count("*").alias("_orders"))
                .where(F.col("_orders") >= min_orders).select("product_name"))
    kept = per_name.join(frequent, "product_name", "left_semi")

    counted = (count_pairs(kept.withColumnsRenamed({"lo": "low", "hi": "high"}), "order_id", "product_name", min_orders)
               .toDF("product_a", "product_b", "co_purchase_orders"))
    order = [F.col("co_purchase_orders").desc(), F.col("product_a").asc(), F.col("product_b").asc()]
    return top_k(counted, order, k).select("rank_no", "product_a", "product_b",
                                           "co_purchase_orders")


def strong_repeat_products(spark, source, min_purchases: int = 1000, min_reorder_rate: float = 75.0) -> DataFrame:
    """All products bought often and mostly by customers who bought them before."""
    return product_metrics(shop_data(spark, source)).where(
        (F.col("total_purchases") >= min_purchases) & (F.col("reorder_rate") >= min_reorder_rate)).select(
        "product_id", "product_name", "department", "total_purchases", "unique_customers", "reorder_rate")
