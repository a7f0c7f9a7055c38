"""Connected components of a large graph by alternating star operations.

Every round joins and groups the edge table only, writes it to the shared
folder and compares a checksum; no component is ever held in one place.  The
number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.shared import stage_table


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of each node to the smallest one among them and the node itself.

    The large star moves the neighbours above the node, the small star those
    below it.  ``edges`` has (u, v) with u > v.
    """
    if large:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        both = edges
    least = both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    moved = both.join(least, "u").where(F.col("v") > F.col("u") if large else F.lit(True))
    linked = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not large:
        linked = linked.unionByName(least.select("u", F.col("m").alias("v")))
    return linked.where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node is linked to, over edges (a, b).

    Nodes are longs.  Loops, repeated edges and edges with a NULL end add
    nothing; nodes without an edge to another node are not returned.
    """
    current = stage_table(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                          .distinct(), "edges")

    def checksum(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    before = checksum(current)
    while before[0]:
        current = stage_table(_star(_star(current, large=True), large=False), "edges")
        now = checksum(current)
        if now == before:
            break
        before = now
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
