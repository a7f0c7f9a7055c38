"""Top-k operators.

A global top-k is ``orderBy(...).limit(k)``: Spark runs it as a partial
top-k per partition plus one small merge (TakeOrderedAndProject), never a
one-partition sort of the whole input.  Ranks are numbered afterwards, on
at most k rows.  Per-group top-k uses ``row_number`` over a partitioned
window, which Spark trims early with a group limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int | None,
          rank_col: str = "rank_no") -> DataFrame:
    """The first k rows in ``order`` (a full tie-break), numbered 1..k."""
    limited = df.orderBy(*order)
    if k is not None:
        limited = limited.limit(int(k))
    # The window only ever sees the k kept rows.
    w = Window.orderBy(*order)
    return limited.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column],
                    k: int | None, rank_col: str = "rank_no") -> DataFrame:
    """Rows ranked 1..k inside each group by ``order`` (a full tie-break)."""
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= int(k))
    return ranked
