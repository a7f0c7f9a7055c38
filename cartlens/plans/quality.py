"""Data-quality audits of the landed tables.

Each audit scans a table once: all columns are profiled in one aggregate,
repeated rows are found with staged groupings, and dangling references
with anti joins against the distinct keys of the referenced table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions import percent
from cartlens.operators.stats import with_share
from cartlens.sources import shop_data

LANDED_ORDER = ["shop_orders", "prior_lines", "train_lines", "products", "aisles", "departments"]


def _profile_nulls(name: str, df: DataFrame) -> DataFrame:
    aggs = [F.count("*").alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in df.columns]
    one = df.agg(*aggs)
    rows = ", ".join(f"'{c}', `_n_{c}`" for c in df.columns)
    return one.selectExpr(f"'{name}' as table_name", "_rows",
                          f"stack({len(df.columns)}, {rows}) as (column_name, null_count)")


def null_profile(spark, source) -> DataFrame:
    """NULL count and share of every column of every landed table."""
    data = shop_data(spark, source)
    parts = [_profile_nulls(t, data.table(t)) for t in LANDED_ORDER]
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "column_name",
                      F.col("_rows").cast("long").alias("row_count"),
                      F.col("null_count").cast("long").alias("null_count"),
                      percent("null_count", "_rows").alias("null_percent"))


def _duplicates(name: str, df: DataFrame) -> DataFrame:
    tuples = (df.groupBy("order_id", "product_id", "add_to_cart_order", "reordered")
              .agg(F.count("*").alias("c")))
    pairs = tuples.groupBy("order_id", "product_id").agg(F.sum("c").alias("rows"),
                                                          F.count("*").alias("tuples"))
    one = pairs.agg(F.sum("rows").alias("total_rows"), F.sum("tuples").alias("distinct_rows"),
                    F.count("*").alias("distinct_pairs"))
    return one.select(F.lit(name).alias("table_name"),
                      F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"),
                      F.coalesce(F.col("distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
                      F.coalesce(F.col("total_rows") - F.col("distinct_rows"), F.lit(0))
                      .cast("long").alias("duplicate_rows"),
                      F.coalesce(F.col("total_rows") - F.col("distinct_pairs"), F.lit(0))
                      .cast("long").alias("duplicate_pairs"))


def duplicate_item_rows(spark, source) -> DataFrame:
    """Item rows repeating an earlier row, per item table."""
    data = shop_data(spark, source)
    return _duplicates("prior_lines", data.prior_lines).unionByName(
        _duplicates("train_lines", data.train_lines))


def id_uniqueness_check(spark, source) -> DataFrame:
    """Do order ids, product ids and product names identify one row?"""
    data = shop_data(spark, source)

    def check(name, df, c):
        kept = df.where(F.col(c).isNotNull()) if c == "product_name" else df
        rows = kept.agg(F.count("*").alias("rows"))
        distinct = kept.select(c).distinct().agg(F.count(c).alias("distinct_values"))
        return rows.crossJoin(distinct).select(
            F.lit(name).alias("check"), F.col("rows").cast("long"),
            F.col("distinct_values").cast("long"),
            (F.col("rows") - F.col("distinct_values")).cast("long").alias("excess"))

    return reduce(DataFrame.unionByName, [
        check("order_id", data.shop_orders, "order_id"),
        check("product_id", data.products, "product_id"),
        check("product_name", data.products, "product_name"),
    ])


def _all_item_rows(data) -> DataFrame:
    cols = ["order_id", "product_id", "add_to_cart_order", "reordered"]
    return data.prior_lines.select(*cols).unionByName(data.train_lines.select(*cols))


def reordered_distribution(spark, source) -> DataFrame:
    """Rows per reorder flag value over all item rows as stored."""
    rows = _all_item_rows(shop_data(spark, source))
    counts = rows.groupBy("reordered").agg(F.count("*").cast("long").alias("item_count"))
    return with_share(counts, "item_count").select("reordered", "item_count", "percent")


def _range(field: str, df: DataFrame, lo, hi) -> DataFrame:
    v = F.col(field)
    bad = v < lo if hi is None else (v < lo) | (v > hi)
    distinct = df.select(field).distinct().agg(F.count(field).alias("distinct_values"))
    one = df.agg(F.min(v).cast("double").alias("min_value"),
                 F.max(v).cast("double").alias("max_value"),
                 F.count_if(v.isNull()).alias("null_count"),
                 F.count_if(v.isNotNull() & bad).alias("invalid_count"))
    return one.crossJoin(distinct).select(
        F.lit(field).alias("field"), "min_value", "max_value",
        F.col("distinct_values").cast("long"), F.col("null_count").cast("long"),
        F.col("invalid_count").cast("long"))


def value_range_audit(spark, source) -> DataFrame:
    """Minimum, maximum, distinct, NULL and out-of-range counts of key fields."""
    data = shop_data(spark, source)
    o = data.shop_orders
    return reduce(DataFrame.unionByName, [
        _range("order_dow", o, 0, 6),
        _range("order_hour_of_day", o, 0, 23),
        _range("add_to_cart_order", _all_item_rows(data), 1, None),
        _range("days_since_prior_order", o, 0, 30),
    ])


def _dangling(name: str, rows: DataFrame, key: str, known: DataFrame,
              null_is_bad: bool = False) -> DataFrame:
    keys = known.select(key).where(F.col(key).isNotNull()).distinct()
    bad = rows.join(keys, key, "left_anti")
    if not null_is_bad:
        bad = bad.where(F.col(key).isNotNull())
    return bad.agg(F.lit(name).alias("check"), F.count("*").cast("long").alias("bad_rows"),
                   (F.count_distinct(F.col(key))
                    + F.max(F.when(F.col(key).isNull(), 1).otherwise(0))).cast("long")
                   .alias("bad_keys"))


def referential_integrity(spark, source) -> DataFrame:
    """References that point nowhere, by check."""
    data = shop_data(spark, source)
    items = _all_item_rows(data)
    train_orders = data.shop_orders.where(F.col("eval_set") == "train")
    other_orders = (data.shop_orders.select("order_id").distinct()
                    .join(train_orders.select("order_id").distinct(), "order_id", "left_anti"))
    wrong_set = (data.train_lines.join(other_orders, "order_id")
                 .agg(F.lit("train_order_items").alias("check"),
                      F.count("*").cast("long").alias("bad_rows"),
                      F.count_distinct("order_id").cast("long").alias("bad_keys")))
    out = reduce(DataFrame.unionByName, [
        _dangling("item_order", items, "order_id", data.shop_orders),
        _dangling("item_product", items, "product_id", data.products),
        _dangling("product_aisle", data.products, "aisle_id", data.aisles),
        _dangling("product_department", data.products, "department_id", data.departments,
                  null_is_bad=True),
        wrong_set,
    ])
    return out.select("check", F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows"),
                      F.coalesce("bad_keys", F.lit(0)).cast("long").alias("bad_keys"))


def item_count_smoke(spark, source) -> DataFrame:
    """Headline volumes of the landed data by eval set."""
    data = shop_data(spark, source)
    orders = data.orders
    order_stats = orders.groupBy("eval_set").agg(
        F.count("*").cast("long").alias("orders"),
        F.count_distinct("user_id").cast("long").alias("customers"))
    items = data.items.select("order_id", "product_id").join(
        orders.select("order_id", "eval_set"), "order_id")
    per_order = items.groupBy("eval_set", "order_id").agg(F.count("*").alias("n"))
    item_stats = per_order.groupBy("eval_set").agg(
        F.sum("n").cast("long").alias("items"),
        F.count("*").cast("long").alias("orders_with_items"))
    product_stats = (items.select("eval_set", "product_id").distinct()
                     .groupBy("eval_set").agg(F.count("*").cast("long").alias("products")))
    return (order_stats.join(item_stats, "eval_set", "left")
            .join(product_stats, "eval_set", "left")
            .select("eval_set", "orders", "customers",
                    F.coalesce("items", F.lit(0)).cast("long").alias("items"),
                    F.coalesce("orders_with_items", F.lit(0)).cast("long").alias("orders_with_items"),
                    F.coalesce("products", F.lit(0)).cast("long").alias("products")))


def order_number_profile(spark, source) -> DataFrame:
    """Customers by order count, order-number range and possible targets."""
    o = shop_data(spark, source).orders
    per_user = o.groupBy("user_id").agg(
        F.count("*").alias("n"), F.min("order_number").alias("lo"),
        F.max("order_number").alias("hi"),
        F.count_if(F.col("order_number") >= 2).alias("eligible"))
    return (per_user.groupBy(F.col("n").cast("long").alias("order_count"))
            .agg(F.count("*").cast("long").alias("customers"),
                 F.min("lo").cast("int").alias("min_order_number"),
                 F.max("hi").cast("int").alias("max_order_number"),
                 F.sum("eligible").cast("long").alias("eligible_targets"))
            .select("order_count", "customers",
                    (F.col("order_count") * F.col("customers")).cast("long").alias("orders"),
                    "min_order_number", "max_order_number", "eligible_targets"))
