"""Explicit schemas of the landed tables (never inferred at scan time)."""

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

SHOP_ORDERS = StructType([
    StructField("order_id", LongType()),
    StructField("user_id", LongType()),
    StructField("eval_set", StringType()),
    StructField("order_number", IntegerType()),
    StructField("order_dow", IntegerType()),
    StructField("order_hour_of_day", IntegerType()),
    StructField("days_since_prior_order", DoubleType()),
    StructField("loaded_at", TimestampType()),
])

ORDER_LINES = StructType([
    StructField("order_id", LongType()),
    StructField("product_id", LongType()),
    StructField("add_to_cart_order", IntegerType()),
    StructField("reordered", IntegerType()),
    StructField("loaded_at", TimestampType()),
])

PRODUCTS = StructType([
    StructField("product_id", LongType()),
    StructField("product_name", StringType()),
    StructField("aisle_id", LongType()),
    StructField("department_id", LongType()),
])

AISLES = StructType([
    StructField("aisle_id", LongType()),
    StructField("aisle", StringType()),
])

DEPARTMENTS = StructType([
    StructField("department_id", LongType()),
    StructField("department", StringType()),
])

# Small tables with names in free text.
CATALOGUE = ("products", "aisles", "departments")

LANDED = {
    "shop_orders": SHOP_ORDERS,
    "prior_lines": ORDER_LINES,
    "train_lines": ORDER_LINES,
    "products": PRODUCTS,
    "aisles": AISLES,
    "departments": DEPARTMENTS,
}
