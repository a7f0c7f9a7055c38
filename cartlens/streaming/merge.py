"""Streaming upsert of landed item rows into the order-items table.

Most item rows land with their order, some arrive late, and some are delivered again
with a newer ``loaded_at``.  Rows with a valid reorder flag are appended as they
land; the table read back keeps the row with the greatest ``loaded_at`` of every
(order_id, product_id).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.sources import latest_per_key
from cartlens.sources.schemas import ORDER_LINES
from cartlens.streaming.landing import append_stream, landed_stream, read_appended

ITEM_KEY = ["order_id", "product_id"]


def read_merged_items(spark: SparkSession, target: str) -> DataFrame:
    """One row per item, the one that landed last, of all that was appended so far."""
    return latest_per_key(read_appended(spark, target, ORDER_LINES), ITEM_KEY, ["loaded_at"],
                          ["add_to_cart_order", "reordered"]).select(*ORDER_LINES.names)


def merge_late_items(spark: SparkSession, folders: list[str], target: str, checkpoint: str,
                     files_per_batch: int = 1) -> DataFrame:
    """Append every item file that landed below ``folders`` since the last run; return the merged table."""
    rows = landed_stream(spark, folders, ORDER_LINES, files_per_batch).where(F.col("reordered").isin(0, 1))
    append_stream(rows, target, checkpoint).awaitTermination()
    return read_merged_items(spark, target)
