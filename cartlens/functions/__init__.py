"""Reusable column expressions."""

from cartlens.functions.columns import (band, cart_band, clip, count_reordered,
                                        customer_hash_bucket, order_band, percent,
                                        safe_div, share_reordered)

__all__ = ["band", "cart_band", "clip", "count_reordered", "customer_hash_bucket",
           "order_band", "percent", "safe_div", "share_reordered"]
