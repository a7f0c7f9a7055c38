"""Writers and the way back to what they wrote.

Outputs land in ``<output>/<table>/run=<time>-<id>`` (``output`` defaults to the
session's warehouse folder).  A rerun never deletes an earlier result: it takes its
place, because readers ask for the newest complete run.  A run is complete once
its folder has a ``_SUCCESS`` file, which Spark writes last; for a run of several
tables ``complete_run`` does.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession, output: str | None = None) -> str:
    if output:
        return output
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "cartlens")


def new_run_path(spark: SparkSession, table: str, output: str | None = None) -> str:
    return os.path.join(output_root(spark, output), table, f"run={datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}")


def _files(spark: SparkSession, path: str):
    """(file system, path) of Hadoop for a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file or of all files below a folder; 0 if it does not exist."""
    files, place = _files(spark, path)
    return files.getContentSummary(place).getLength() if files.exists(place) else 0


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Folders directly below ``path`` whose names start with ``prefix``, in order; none if it does not exist."""
    files, place = _files(spark, path)
    names = [f.getPath().getName() for f in files.listStatus(place)] if files.exists(place) else []
    return [f"{path}/{name}" for name in sorted(names) if name.startswith(prefix)]


def complete_run(spark: SparkSession, path: str) -> None:
    """Mark a run that wrote several tables below ``path`` as complete."""
    files, marker = _files(spark, f"{path}/_SUCCESS")
    files.create(marker, False).close()


def newest_run(spark: SparkSession, table: str, output: str | None = None) -> str:
    """The folder of the newest complete run of ``table``; runs that failed or still write are passed over."""
    for run in reversed(subfolders(spark, os.path.join(output_root(spark, output), table), "run=")):
        files, marker = _files(spark, f"{run}/_SUCCESS")
        if files.exists(marker):
            return run
    raise FileNotFoundError(f"no complete run of {table} below {output_root(spark, output)}")


def read_newest(spark: SparkSession, table: str, output: str | None = None) -> DataFrame:
    """The rows that the newest complete run of ``table`` wrote."""
    return spark.read.parquet(newest_run(spark, table, output))


def write_parquet(df: DataFrame, table: str, output: str | None = None,
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write zstd Parquet to a fresh run folder and return the written rows."""
    spark = df.sparkSession
    path = new_run_path(spark, table, output)
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*df.columns)
