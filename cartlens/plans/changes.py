"""What changed in a table since its last complete run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cartlens.plans.metrics import customer_metrics
from cartlens.sources import shop_data
from cartlens.sources.sinks import read_newest, write_parquet

CUSTOMER_VERSIONS = "customer_versions"
TOLERANCE = 1e-9


def _differs(df: DataFrame, c: str) -> Column:
    """Whether a column of ``now`` and ``then`` differs; NULL equals NULL, and sums may end in other digits."""
    now, then = F.col(f"now.{c}"), F.col(f"then.{c}")
    if isinstance(df.schema[c].dataType, DoubleType):
        apart = F.abs(now - then) > TOLERANCE * F.greatest(F.abs(now), F.abs(then))
        return F.coalesce(apart, now.isNull() != then.isNull())
    return ~now.eqNullSafe(then)


def changed_rows(now: DataFrame, then: DataFrame | None, key: str) -> DataFrame:
    """Rows of ``now`` that ``then`` lacks (``change`` = "new") or holds with other values ("changed")."""
    if then is None:
        return now.withColumn("change", F.lit("new"))
    is_new = F.col(f"then.{key}").isNull()
    differs = is_new
    for c in now.columns:
        if c != key:
            differs = differs | _differs(now, c)
    return (now.alias("now").join(then.alias("then"), key, "left").where(differs)
            .select(key, *[F.col(f"now.{c}").alias(c) for c in now.columns if c != key],
                    F.when(is_new, "new").otherwise("changed").alias("change")))


def publish_customer_changes(spark, source, output: str | None = None) -> DataFrame:
    """Write the customers table as a new version; return the customers that are new or changed since the last.

    The last version is the newest complete one: what a broken run left is never read.
    """
    try:
        before = read_newest(spark, CUSTOMER_VERSIONS, output)
    except FileNotFoundError:
        before = None
    return changed_rows(write_parquet(customer_metrics(shop_data(spark, source)), CUSTOMER_VERSIONS, output), before,
                        "user_id")
