"""Streams of landed files, appended once each to tables that are put in order when read.

Files arrive over time, with late, repeated and corrected rows.  A stream appends
what it reads with Spark's own file sink, which records each micro-batch: a batch
that died or is run again leaves its rows in the table once.  Every checkpoint
folder is a stream of its own with a folder of its own below the table, so a
new checkpoint on an old table only adds rows.  Which row of a key counts is decided
when the table is read, so neither batch sizes nor the order of arrival matter.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlens.sources.sinks import subfolders


def landed_stream(spark: SparkSession, folders: list[str], schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Files below ``folders`` as one stream with a fixed schema, oldest first.

    A micro-batch takes at most ``files_per_batch`` files of each folder.
    """
    streams = [spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).option("latestFirst", "false")
               .parquet(folder) for folder in folders]
    out = streams[0]
    for stream in streams[1:]:
        out = out.unionByName(stream)
    return out


def append_stream(rows: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Start appending the stream ``rows`` to ``table``; returns the running query.

    ``checkpoint`` keeps its progress: start again with the same folder to resume.  With
    ``available_now`` the query ends when what has landed is consumed, else it looks for
    new files every minute.
    """
    stream = hashlib.md5(checkpoint.rstrip("/").encode()).hexdigest()
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return (rows.writeStream.format("parquet").option("path", f"{table}/stream={stream}")
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_appended(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows that any stream has appended to ``table``; none before the first."""
    out = spark.createDataFrame([], schema)
    for folder in subfolders(spark, table, "stream="):
        # Read one by one: each folder has its own record of complete files.
        out = out.unionByName(spark.read.schema(schema).parquet(folder))
    return out
