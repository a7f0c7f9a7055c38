"""Shared helpers: the documents table, tables staged in the shared folder, Arrow text access.

Intermediate results that several later steps read are written as Parquet
below the session's checkpoint folder, which driver and executors share, and
read back: a lost executor costs a reread, never a wrong or partial result.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.session import checkpoint_dir

# Unicode white space beyond ASCII is left inside words: words are maximal
# runs of characters other than the space and the controls 0x09 to 0x0D.
WORD_GAP = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new, unused path in the shared folder (the warehouse where no checkpoint folder is set)."""
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/corpus/{name}-{uuid.uuid4().hex}"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the written rows."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared location, for tasks that write binary files."""
    if re.match(r"^(file:)?/", path):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)
    return fs.FileSystem.from_uri(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one that no column of ``df`` has."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_or_empty(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(""))


def text_slices(batches: Iterator[pa.RecordBatch], column: int, max_bytes: int = 4 << 20
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut Arrow batches into runs of rows of about ``max_bytes`` of text.

    Yields (rows, offsets, bytes): row ``i`` of the run has the UTF-8 bytes
    ``bytes[offsets[i]:offsets[i + 1]]``.  A longer text forms a run alone.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        ends = bounds[1:] - bounds[0]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            offsets = np.concatenate([[0], ends[start:stop] - before])
            yield batch.slice(start, stop - start), offsets, data[before:ends[stop - 1]]
            start = stop
