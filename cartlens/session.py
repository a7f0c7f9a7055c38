"""Session helpers: a tuned SparkSession and reliable lineage cuts."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: AQE re-plans joins and partition counts at
# run time, splits skewed join partitions (one customer or one product may hold
# a large share of all rows), and timestamps are read in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cartlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the recommended settings.

    On a cluster leave ``master`` as None so spark-submit decides; set
    ``shuffle_partitions`` to about total input size / 128 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when unset."""
    found = checkpoint_dir(spark)
    if found:
        spark.sparkContext.setCheckpointDir(found)
        return found
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a frame that later stages reuse many times.

    With a checkpoint folder the frame is written there as Parquet (survives the loss
    of executors, takes a fraction of the size of a checkpoint, and later stages
    read only the columns that they need); without one it is persisted in memory and on disk, which
    Spark recomputes from lineage if an executor is lost.  Either way the
    frame is computed now, once, so every later use sees the same rows.
    """
    spark = df.sparkSession
    root = checkpoint_dir(spark)
    if root:
        path = f"{root.rstrip('/')}/frames/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
