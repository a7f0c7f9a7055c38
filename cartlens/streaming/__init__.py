"""Structured Streaming jobs over landed files."""

from cartlens.streaming.daily_sales import update_daily_sales
from cartlens.streaming.merge import merge_late_items, read_merged_items

__all__ = ["merge_late_items", "read_merged_items", "update_daily_sales"]
