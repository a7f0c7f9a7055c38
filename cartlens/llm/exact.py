"""Exact duplicates by whole content, safe when one text fills a large share of the rows.

Texts are equal when they are identical after lower-casing A-Z.  Equal texts
are combined in three steps, each grouping on digest and full content: inside
every task, then per (digest, salt), then over the salts.  Only digests that
hold more than a thousandth of all rows are salted; there are fewer than a
thousand of these at any size, so their list is small enough to broadcast.
Past the salted step only the texts of salted groups travel again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.shared import free_name, stage_table, text_or_empty

HOT_SHARE = 1000
SALTS = 64
ROWS_AT_ONCE = 1000


def _digests(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE)):
        text = pc.ascii_lower(batch.column(1))
        digest = pa.array([hashlib.sha256(x.as_buffer()).digest() for x in text], pa.binary())
        last = text if with_text else batch.column(2)
        yield pa.RecordBatch.from_arrays([batch.column(0), digest, last],
                                         ["_id", "_digest", "_text" if with_text else "_raw"])


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Columns: ``doc_id``, ``keep_id`` (the largest id of the group),
    ``group_size`` (rows in the group), ``kept`` and ``text_sha256`` of the
    lower-cased text.  A NULL text counts as empty.  A NULL id is smaller than
    every other; a group of only NULL ids has a NULL ``keep_id`` and its rows
    are kept.  Rows that repeat an id and its text are all marked alike.  Other
    columns are not read.  An empty table gives no rows.
    """
    return _marked(docs, id_col, text_col).drop("_raw")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one per group of equal texts, with all columns.

    Rows that repeat an id and its text collapse to one.  A NULL text counts as
    empty, and a NULL id as smaller than every other.
    """
    raw, dropped_id, dropped_raw = (free_name(docs, name) for name in ("raw", "dropped_id", "dropped_raw"))
    dropped = (_marked(docs, id_col, text_col).where(~F.col("kept"))
               .select(F.col("doc_id").alias(dropped_id), F.col("_raw").alias(dropped_raw)))
    rows = docs.withColumn(raw, F.xxhash64(text_or_empty(text_col)))
    kept = rows.join(dropped, F.col(id_col).eqNullSafe(F.col(dropped_id))
                     & (F.col(raw) == F.col(dropped_raw)), "left_anti")
    return kept.dropDuplicates([id_col, raw]).drop(raw)


def _marked(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``exact_copies`` with a hash of the text as it stands, which tells apart rows that share an id."""
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), text_or_empty(text_col).alias("_text"))
    slim = stage_table(rows.withColumn("_raw", F.xxhash64("_text"))
                       .mapInArrow(lambda b: _digests(b, False), "_id long, _digest binary, _raw long"),
                       "digests")
    counts = slim.groupBy("_digest").agg(F.count("*").alias("_n"))
    total = slim.agg(F.count("*").alias("_all"))  # one row
    hot = stage_table(
        counts.crossJoin(F.broadcast(total))
        .where(F.col("_n") * HOT_SHARE > F.greatest(F.col("_all"), F.lit(HOT_SHARE * SALTS)))
        .select("_digest", F.lit(True).alias("_hot")), "hot-digests")
    texts = (rows.mapInArrow(lambda b: _digests(b, True), "_id long, _digest binary, _text string")
             .join(F.broadcast(hot), "_digest", "left")
             .withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64("_id"), F.lit(SALTS)))))
    salted = (texts.groupBy("_digest", "_salt", "_text")
              .agg(F.max("_id").alias("_keep"), F.count("*").alias("_size")))
    is_hot = F.col("_salt").isNotNull()
    merged = (salted.groupBy("_digest", F.when(is_hot, F.col("_text")).alias("_hot_text"),
                             F.when(~is_hot, F.xxhash64("_text")).alias("_cold_text"))
              .agg(F.max("_keep").alias("_keep"), F.sum("_size").alias("_size")))
    # Two different texts under one SHA-256 digest would leave two rows here;
    # the job then stops instead of joining rows to the wrong group.
    groups = stage_table(
        merged.groupBy("_digest")
        .agg(F.max("_keep").alias("keep_id"), F.max("_size").alias("group_size"), F.count("*").alias("_texts"))
        .where(F.when(F.col("_texts") == 1, True)
               .otherwise(F.raise_error(F.lit("different texts share a digest")).cast("boolean")))
        .drop("_texts"), "copy-groups")
    # Rows of a salted group stay where they are; the short list of these groups comes to them.
    hot_groups = groups.join(F.broadcast(hot), "_digest").drop("_hot")
    placed = (slim.join(F.broadcast(hot_groups), "_digest")
              .unionByName(slim.join(F.broadcast(hot), "_digest", "left_anti").join(groups, "_digest")))
    return placed.select(F.col("_id").alias("doc_id"), "keep_id", "group_size",
                         F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("_digest")).alias("text_sha256"), "_raw")
