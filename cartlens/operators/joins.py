"""Broadcast only what is known to be small.

A broadcast copies one side of a join to every executor, so it is safe only
for a side that cannot grow with the data.  ``bounded_broadcast`` takes the
row bound that follows from how the side was built (a one-row aggregate, a
top-k, a fixed grid, one row per partition) and hints a broadcast only under
``MAX_BROADCAST_ROWS``; above it the join stays a shuffle join.

Catalogue lookups (aisles, departments) and aggregates whose size follows
from the data are joined without a hint: the planner broadcasts them when
their size statistics are under ``spark.sql.autoBroadcastJoinThreshold``, and
adaptive execution re-checks the real size at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows by construction."""
    if max_rows <= MAX_BROADCAST_ROWS:
        return F.broadcast(df)
    return df
