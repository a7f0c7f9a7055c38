"""Landed grocery tables and the cleaned frames every job starts from.

Landed data is dirty in known ways: orders are sometimes sent twice, item
rows are copied or re-delivered later with a newer ``loaded_at``.  The
frames here collapse those repeats once, declaratively, so every job sees
one order per ``order_id`` and one item per ``(order_id, product_id)``.
All frames are lazy; Spark plans the scans, pushdown and shuffles.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.session import materialize
from cartlens.sources import schemas
from cartlens.sources.sinks import stored_bytes

ORDER_COLUMNS = ["user_id", "eval_set", "order_number", "order_dow",
                 "order_hour_of_day", "days_since_prior_order"]
# Landed Parquet behind one shuffle partition: about 700,000 items, which take some 300 MB to sort.
BYTES_PER_PARTITION = 8 << 20
# Landed rows behind one: Parquet may hold many times as many items in a MB, which take as much memory to sort.
ROWS_PER_PARTITION = 500_000
MERGED_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed Parquet table with its explicit schema.

    A column that the files lack would be read as NULL without a word, so it
    raises a ValueError instead.
    """
    path = os.path.join(root, f"{name}.parquet")
    schema = schemas.LANDED[name]
    landed = {c.lower() for c in spark.read.parquet(path).columns}
    missing = [c for c in schema.names if c.lower() not in landed]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def count_landed(spark: SparkSession, root: str, names: list[str]) -> int:
    """Rows of landed tables together; Spark takes them from the footers of the files."""
    return sum(spark.read.schema(schemas.LANDED[name]).parquet(os.path.join(root, f"{name}.parquet")).count()
               for name in names)


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str],
                   values: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    Written as ``max(struct(...))`` so Spark combines partial maxima on the
    map side before the shuffle and the choice is deterministic (ties fall to
    the greater value columns).
    """
    rest = [c for c in values if c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in order_by + rest])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order_by + rest]))


class ShopData:
    """The six landed tables of one source folder, plus cleaned views."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._kept = False
        sizes = {name: stored_bytes(spark, os.path.join(root, f"{name}.parquet"))
                 for name in ("shop_orders", "prior_lines", "train_lines")}
        self.stored = sum(sizes.values())
        self.rows = count_landed(spark, root, [name for name, size in sizes.items() if size])
        self.width = max(-(-self.stored // BYTES_PER_PARTITION), -(-self.rows // ROWS_PER_PARTITION))
        # Adaptive execution merges small partitions but never splits those of an aggregation,
        # so with a fixed number of them a task's memory would grow with the tables.
        if self.width > int(spark.conf.get("spark.sql.shuffle.partitions")):
            spark.conf.set("spark.sql.shuffle.partitions", self.width)
        # It merges up to 64 MB by default.  Ids and counts take some 60 times their shuffled size in memory.
        if spark.conf.get(MERGED_SIZE, None) is None:
            spark.conf.set(MERGED_SIZE, BYTES_PER_PARTITION)

    def by_order(self, items: DataFrame) -> DataFrame:
        """``items`` partitioned by order, in as many partitions as the landed tables need.

        Items shrink far more in a shuffle than in memory, so large tables are dealt into a
        fixed number of partitions, which adaptive execution does not merge.
        """
        if self.width > self.spark.sparkContext.defaultParallelism:
            return items.repartition(self.width, "order_id")
        return items.repartition("order_id")

    def by_customer(self, rows: DataFrame) -> DataFrame:
        """``rows`` partitioned by customer, always in the same number of partitions.

        Frames dealt out so can be put together and grouped per customer without another shuffle.
        """
        return rows.repartition(max(self.width, self.spark.sparkContext.defaultParallelism), "user_id")

    def table(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.root, name)

    @cached_property
    def shop_orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def prior_lines(self) -> DataFrame:
        return self.table("prior_lines")

    @cached_property
    def train_lines(self) -> DataFrame:
        return self.table("train_lines")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def aisles(self) -> DataFrame:
        return self.table("aisles")

    @cached_property
    def departments(self) -> DataFrame:
        return self.table("departments")

    # ---- cleaned frames -------------------------------------------------

    @cached_property
    def orders(self) -> DataFrame:
        """One row per order_id (re-sent copies collapse; latest landing wins)."""
        return latest_per_key(self.shop_orders, ["order_id"], ["loaded_at"],
                              ORDER_COLUMNS)

    def lines(self, name: str) -> DataFrame:
        """One item file with one row per (order_id, product_id), latest row.

        Rows are partitioned by order before repeats collapse.  Few items
        repeat, so combining them first would save little, and the join to
        orders and per-order sums reuse this partitioning.
        """
        return latest_per_key(self.by_order(self.table(name)),
                              ["order_id", "product_id"],
                              ["loaded_at"], ["add_to_cart_order", "reordered"])

    @cached_property
    def items(self) -> DataFrame:
        """Prior and train items together, one row per (order_id, product_id).

        ``eval_set`` tells the file the kept row came from.
        """
        both = (self.prior_lines.withColumn("eval_set", F.lit("prior"))
                .unionByName(self.train_lines.withColumn("eval_set", F.lit("train"))))
        return latest_per_key(self.by_order(both), ["order_id", "product_id"], ["loaded_at"],
                              ["add_to_cart_order", "reordered", "eval_set"])

    @cached_property
    def order_items(self) -> DataFrame:
        """Items with their order's attributes; items without an order drop."""
        orders = self.orders.select("order_id", "user_id", "order_number",
                                    "order_dow", "order_hour_of_day",
                                    "days_since_prior_order")
        return self.items.drop("eval_set").join(orders, "order_id")

    @cached_property
    def prior_history(self) -> DataFrame:
        """Items of prior orders only: the leakage-safe purchase history."""
        orders = (self.orders.where(F.col("eval_set") == "prior")
                  .select("order_id", "user_id", "order_number",
                          "days_since_prior_order"))
        return self.lines("prior_lines").join(orders, "order_id")

    @cached_property
    def purchases(self) -> DataFrame:
        """(user_id, product_id, items): what each customer bought in prior orders, computed once.

        Jobs on candidates read it for customers, products and departments alike.
        """
        return materialize(self.prior_history.groupBy("user_id", "product_id").agg(F.count("*").alias("items")))

    def keep_history(self) -> None:
        """Compute ``orders`` and ``prior_history`` once, for jobs that read them many times.

        When an item landed only matters until repeats have collapsed, so it is not kept.
        """
        if not self._kept:
            self.orders = materialize(self.orders)
            self.prior_history = materialize(self.prior_history.drop("loaded_at"))
            self._kept = True

    @cached_property
    def train_items(self) -> DataFrame:
        """Items of train orders: the labels of the ranking task."""
        orders = (self.orders.where(F.col("eval_set") == "train")
                  .select("order_id", "user_id", "order_number"))
        return self.lines("train_lines").join(orders, "order_id")

    @cached_property
    def product_dim(self) -> DataFrame:
        """Products with aisle and department names (NULL when unknown).

        Aisles and departments are small lookups; the planner broadcasts them
        while their size statistics allow it.
        """
        return (self.products
                .join(self.aisles, "aisle_id", "left")
                .join(self.departments, "department_id", "left")
                .select("product_id", "product_name", "aisle_id", "aisle",
                        "department_id", "department"))


def shop_data(spark: SparkSession, source) -> ShopData:
    """Open a source folder, or pass an already opened ShopData through."""
    if isinstance(source, ShopData):
        return source
    return ShopData(spark, str(source))
