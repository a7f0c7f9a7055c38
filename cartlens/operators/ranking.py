"""Exact 1..n numbering of a whole table in a total order, distributed.

``row_number()`` over an unpartitioned window moves every row into one
task.  Here the rows are range-partitioned and sorted on the order keys;
``monotonically_increasing_id`` then carries (partition, position) of each
row, and each row is shifted by the row counts of the earlier ranges (a
table with one row per partition, so it is safe to broadcast).  The ranged
frame is materialised once so both uses see the same range bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import materialize
from cartlens.operators.joins import bounded_broadcast

_LOW_BITS = 33  # monotonically_increasing_id keeps the row position in 33 bits


def global_row_number(df: DataFrame, order: list[Column], out_col: str = "rank_no",
                      partitions: int | None = None) -> DataFrame:
    """Number every row 1..n in ``order`` (which must be a total order), as a 64-bit integer."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    mid = F.monotonically_increasing_id()
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_mid", mid)
              .withColumn("_part", F.shiftright(F.col("_mid"), _LOW_BITS))
              .withColumn("_local", (F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))) + 1))
    ranged = materialize(ranged)
    sizes = ranged.groupBy("_part").agg(F.max("_local").alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    return (ranged.join(bounded_broadcast(offsets.select("_part", "_offset"), n), "_part")
            .withColumn(out_col, F.col("_offset") + F.col("_local"))
            .drop("_mid", "_part", "_local", "_offset"))


def group_row_number(df: DataFrame, group: list[str], order: list[Column],
                     out_col: str = "rank_no", partitions: int | None = None) -> DataFrame:
    """Number rows 1..n inside each group, in ``order`` (a total order per group).

    Unlike ``row_number()`` over a window partitioned by the group, a hot group
    is not sorted in one task: the rows are numbered globally in (group, order)
    with range partitions, and each row is shifted back by its group's first
    number, which a distributed aggregate finds.
    """
    keyed = [F.col(g).asc() for g in group] + list(order)
    numbered = global_row_number(df, keyed, "_global_no", partitions)
    starts = numbered.groupBy(*group).agg(F.min("_global_no").alias("_start"))
    return (numbered.join(starts, group)
            .withColumn(out_col, F.col("_global_no") - F.col("_start") + 1)
            .drop("_global_no", "_start"))


def running_totals(df: DataFrame, order: list[Column], cols: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Add ``running_<c>``: the sum of ``c`` over all rows up to this one in ``order``.

    Distributed like ``global_row_number``: rows are range-partitioned on the
    order keys, summed inside each range, and shifted by the totals of the
    earlier ranges (one row per range, safe to broadcast).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order)
                         .withColumn("_part", F.spark_partition_id()))
    w = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(c).over(w).alias(f"_local_{c}") for c in cols])
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0))
                                       .alias(f"_off_{c}") for c in cols])
    out = local.join(bounded_broadcast(offsets, n), "_part")
    for c in cols:
        out = out.withColumn(f"running_{c}", F.col(f"_off_{c}") + F.col(f"_local_{c}"))
    return out.drop("_part", *[f"_local_{c}" for c in cols], *[f"_off_{c}" for c in cols])
