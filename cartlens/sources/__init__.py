"""Sources and sinks: landed tables, explicit schemas, cleaned frames, writers."""

from cartlens.sources.landed import ShopData, latest_per_key, read_landed, shop_data

__all__ = ["ShopData", "latest_per_key", "read_landed", "shop_data"]
