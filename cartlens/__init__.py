"""cartlens: customer-intelligence analytics for grocery order data on Spark.

The library reads landed order, item and catalogue tables, cleans them, and
builds descriptive reports, recommendation candidates and rankers, customer
forecasts and next-best actions, all as DataFrame plans that Spark
distributes.  Every job is a function ``job(spark, source, **params)`` that
returns a DataFrame; ``source`` is a folder of landed Parquet tables or an
already opened :class:`cartlens.sources.ShopData`.
"""

from cartlens.sources.landed import ShopData, shop_data

__all__ = ["ShopData", "shop_data"]
