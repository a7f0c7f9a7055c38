"""Pairs of items that share a group (an order, or a customer's history).

A plain self-join on the group key puts every pair of a large group into
one task.  Here each group is split by item into ``s`` buckets, where ``s``
grows with the group's size (1 for ordinary groups), and the pairs of a
large group are spread over its ``s * s`` bucket pairs: item rows of
bucket ``i`` meet item rows of bucket ``j`` in their own task.  Every
unordered pair is produced exactly once; callers aggregate the pairs right
away, so Spark combines them on the map side before the shuffle.  Both
sides are hash partitioned on the join key at a width that follows from the
number of pairs, which the group sizes give; adaptive execution, which goes by
what a join reads, would leave it too few tasks for what it emits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.session import materialize

PAIRS_PER_TASK = 10_000_000


def group_pairs(presence: DataFrame, group: str, item: str,
                carry: list[str] | None = None, rows_per_bucket: int = 4096) -> DataFrame:
    """Rows (group, item_a, item_b, carried_a.., carried_b..) with item_a < item_b.

    ``presence`` must hold each (group, item) at most once.
    """
    carry = carry or []
    presence = materialize(presence)
    sizes = presence.groupBy(group).agg(F.count("*").alias("_n"))
    n_pairs = sizes.agg(F.sum(F.col("_n").cast("double") * (F.col("_n") - 1) / 2)).first()[0] or 0
    buckets = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(rows_per_bucket)))
    sized = (presence.join(sizes, group)
             .withColumn("_s", buckets.cast("int"))
             .withColumn("_b", F.pmod(F.xxhash64(F.col(item)), F.col("_s")).cast("int")))
    partners = F.explode(F.sequence(F.lit(0), F.col("_s") - 1))
    left = sized.select(F.col(group), F.col(item).alias(f"{item}_a"),
                        *[F.col(c).alias(f"{c}_a") for c in carry],
                        F.col("_b").alias("_ba"), partners.alias("_bb"))
    right = sized.select(F.col(group), F.col(item).alias(f"{item}_b"),
                         *[F.col(c).alias(f"{c}_b") for c in carry],
                         F.col("_b").alias("_bb"), partners.alias("_ba"))
    width = max(int(presence.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(n_pairs // PAIRS_PER_TASK))
    keys = [group, "_ba", "_bb"]
    return (left.repartition(width, *keys).join(right.repartition(width, *keys), keys)
            .where(F.col(f"{item}_a") < F.col(f"{item}_b"))
            .drop("_ba", "_bb"))
