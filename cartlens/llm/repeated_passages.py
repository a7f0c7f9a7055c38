"""Passages that repeat across documents, by content-defined chunks.

A chunk ends where a gear rolling hash over the last bytes is the smallest of
some stretch of text, so text that is inserted or removed moves only the chunks
around it, and the same passage gives the same chunks wherever it stands.  No
stretch is without an end, so no long passage is missed.  Chunks are compared by
digest.  Neighbouring repeated chunks form one span; a span must be longer
than what documents share by chance or as a common short line.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.shared import free_name, stage_table, text_or_empty, text_slices
from cartlens.llm.words import mix

LEAST_CHUNK = 8
HOT_SHARE = 1000
STRETCH = 64  # a power of two; chunks have about half of it on average
_WINDOW = 16
_GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def chunk_ends(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Where the chunks of all texts end; every text ends a chunk.

    The gear hash of a place is the sum of its last 16 bytes' random numbers,
    each shifted by its distance.  It is built by doubling the window.
    """
    gear = _GEAR[data]
    for width in (1, 2, 4, 8):
        shifted = gear[:-width] << np.uint32(width)
        gear[width:] += shifted
    # The hash in the high half and the place in the low half, reduced to the least of each stretch.
    least = mix(gear) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(data), dtype=np.uint64)
    width = 1
    while width < STRETCH:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    # A stretch, and the bytes that its hashes cover, lie in one text.
    inside = np.ones(len(data) + _WINDOW, bool)
    crossing = (offsets[:, None] + np.arange(1 - STRETCH, _WINDOW - 1)).ravel()
    inside[crossing[crossing >= 0]] = False
    places = (least[inside[:len(least)]] & np.uint64(0xFFFFFFFF)).astype(np.int64) + 1
    cuts, last = [], -LEAST_CHUNK
    for cut in places[np.diff(places, prepend=-1) != 0].tolist():
        if cut - last >= LEAST_CHUNK:
            cuts.append(cut)
            last = cut
    ends = np.union1d(np.array(cuts, np.int64), offsets[1:])
    return ends[ends > 0]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, offsets, data in text_slices(batches, 1):
        ends = chunk_ends(offsets, data)
        starts = np.concatenate([[0], ends])[:len(ends)].astype(np.int64)
        doc = np.searchsorted(offsets, starts, "right") - 1
        raw = data.tobytes()
        digests = b"".join([hashlib.blake2b(raw[a:b], digest_size=8).digest()
                            for a, b in zip(starts.tolist(), ends.tolist())])
        yield pa.RecordBatch.from_arrays(
            [rows.column(0).take(pa.array(doc)), pa.array(starts - offsets[doc]),
             pa.array((ends - offsets[doc]).astype(np.int64)), pa.array(np.frombuffer(digests, np.int64))],
            ["doc_id", "start", "end", "digest"])


def repeated_spans(docs: DataFrame, least_bytes: int = 64, id_col: str = "doc_id", text_col: str = "text"
                   ) -> DataFrame:
    """One row per span of a text that also stands in another document.

    Columns: ``doc_id``, ``start`` and ``end`` (bytes of the UTF-8 text, end
    exclusive), ``first_doc_id`` (the smallest id that has one of its chunks) and
    ``repeated`` (false where this document is the first and keeps the passage).
    Neighbouring chunks must reach ``least_bytes`` together.  They are then split
    into spans of which this document is the first holder throughout, or nowhere,
    so every chunk stays in the first document that has it.
    A passage that repeats inside one document only is no match, and rows that
    repeat an id count as one document.  NULL and empty texts and rows without
    an id have no spans.
    """
    rows = (docs.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("_text")))
    chunks = stage_table(rows.mapInArrow(_chunks, "doc_id long, start long, end long, digest long"), "chunks")
    repeated = stage_table(
        chunks.groupBy("digest").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("_last"),
                                     F.count("*").alias("_n"))
        .where("first_doc_id < _last").drop("_last"), "repeated-chunks")
    # Digests of very common chunks, fewer than a thousand at any size, come to the chunks;
    # the chunks that have one are dealt out by where they stand.
    hot = (repeated.where(F.col("_n") * HOT_SHARE > chunks.count())
           .select("digest", F.col("first_doc_id").alias("_hot")))
    dealt = (chunks.join(F.broadcast(hot), "digest", "left")
             .withColumn("digest", F.when(F.col("_hot").isNull(), F.col("digest"))
                         .otherwise(F.xxhash64("doc_id", "start"))))
    with_first = (dealt.join(repeated.drop("_n"), "digest", "left")
                  .withColumn("first_doc_id", F.coalesce("_hot", "first_doc_id"))
                  .where("first_doc_id is not null"))
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    apart = F.coalesce(F.col("start") > F.lag("end").over(in_order), F.lit(True))
    turns = apart | (F.col("repeated") != F.lag("repeated").over(in_order))
    spans = (with_first.withColumn("repeated", F.col("first_doc_id") < F.col("doc_id"))
             .withColumn("_apart", apart.cast("int")).withColumn("_turns", turns.cast("int"))
             .withColumn("_run", F.sum("_apart").over(in_order)).withColumn("_span", F.sum("_turns").over(in_order))
             .groupBy("doc_id", "_run", "_span", "repeated")
             .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_doc_id").alias("first_doc_id")))
    run = Window.partitionBy("doc_id", "_run")
    return (spans.withColumn("_bytes", F.max("end").over(run) - F.min("start").over(run))
            .where(F.col("_bytes") >= least_bytes)
            .select("doc_id", "start", "end", "first_doc_id", "repeated"))


def without_repeats(docs: DataFrame, least_bytes: int = 64, id_col: str = "doc_id", text_col: str = "text"
                    ) -> DataFrame:
    """``docs`` with every repeated span cut from all texts but the first that has it.

    A character that lies only partly in a span stays, and so do rows without an
    id, NULL texts and all other columns.  Ids must be unique: spans are cut by id.
    """
    cut_id, own_cuts = free_name(docs, "cut_id"), free_name(docs, "cuts")
    cuts = (repeated_spans(docs, least_bytes, id_col, text_col).where("repeated")
            .groupBy(F.col("doc_id").alias(cut_id)).agg(F.sort_array(F.collect_list(F.struct("start", "end")))
                                                        .alias(own_cuts)))

    @F.pandas_udf("string")
    def cut(texts, spans):
        def one(text, own):
            if own is None or text is None:
                return text
            raw, at, kept = text.encode(), 0, []
            for span in own:
                start, end = span["start"], span["end"]
                while start < len(raw) and raw[start] & 0xC0 == 0x80:
                    start += 1
                while end < len(raw) and raw[end] & 0xC0 == 0x80:
                    end -= 1
                kept.append(raw[at:start])
                at = max(at, start, end)
            return b"".join([*kept, raw[at:]]).decode(errors="ignore")
        return texts.combine(spans, one)

    return (docs.join(cuts, docs[id_col] == F.col(cut_id), "left")
            .withColumn(text_col, F.when(F.col(own_cuts).isNull(), F.col(text_col))
                        .otherwise(cut(F.col(text_col), F.col(own_cuts)))).drop(cut_id, own_cuts))
