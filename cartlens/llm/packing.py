"""Packing documents into training sequences of a fixed capacity with few left-over places.

Each sequence is filled greedily with the longest document that still fits.
When nothing fits any more, its smallest document is replaced by two unpacked
ones that use the widened gap more tightly.  Rows are packed in shards of a
few thousand pieces, in parallel; a shard wastes at most about one sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.shared import stage_table, text_or_empty
from cartlens.llm.tokens import encoder, small_batches

PIECES_PER_SHARD = 4000


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of every length; lengths are 1 to ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    bounds = np.searchsorted(lengths[order], np.arange(capacity + 2))
    waiting = [order[bounds[n]:bounds[n + 1]].tolist() for n in range(capacity + 1)]
    free = sum(1 << n for n in range(capacity + 1) if waiting[n])  # bit n: a piece of length n waits

    def longest(most: int) -> int:
        return (free & ((2 << most) - 1)).bit_length() - 1 if most > 0 else -1

    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while free:
        inside: list[int] = []
        gap = capacity
        while (n := longest(gap)) > 0:
            inside.append(n)
            gap -= n
            free &= ~((len(waiting[n]) == inside.count(n)) << n)
        touched = set(inside)
        if gap and inside:
            least = inside[-1]  # pieces were taken in falling length
            spare = {n: len(waiting[n]) - inside.count(n) for n in touched}
            best, pair = least, None
            first = longest(gap + least - 1)
            while first * 2 > best and best < gap + least:
                second = longest(min(first, gap + least - first))
                if second == first and spare.get(first, len(waiting[first])) < 2:
                    second = longest(first - 1)
                if second > 0 and first + second > best:
                    best, pair = first + second, (first, second)
                first = longest(first - 1)
            if pair:
                inside[-1:] = pair
        at = 0
        for n in inside:
            piece = waiting[n].pop()
            bins[piece], offsets[piece] = number, at
            at += n
        for n in touched.union(inside):
            free = free | 1 << n if waiting[n] else free & ~(1 << n)
        number += 1
    return bins, offsets


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int) -> Iterator[pa.RecordBatch]:
    code = encoder(tokenizer)
    for batch in small_batches(batches, 1):
        ids, first = code.encode(batch.column(1))
        ids = ids.astype("<u4", copy=False)
        counts = -(-np.diff(first) // capacity)
        doc = np.repeat(np.arange(len(counts)), counts)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = piece * capacity
        begin = first[doc] + start
        end = np.minimum(begin + capacity, first[doc + 1])
        crcs = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), end.tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
             pa.array(end - begin), pa.array(crcs, pa.int64())],
            ["doc_id", "piece", "start", "length", "ids_crc32"])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with the sequence and the place it is packed at.

    Only documents of more than ``capacity`` ids are cut.  Columns: ``doc_id``,
    ``piece``, ``start`` (the document's ids before the piece), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  A NULL text counts as empty
    and has one id.  Rows that repeat an id are packed like any others.  An empty
    table gives no rows.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("_text"))
    pieces = stage_table(rows.mapInArrow(lambda b: _pieces(b, tokenizer, capacity), schema), "pieces")
    shards = max(1, -(-pieces.count() // PIECES_PER_SHARD))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        bins, shard["offset"] = best_two_fit(shard["length"].to_numpy(), capacity)
        shard["sequence_id"] = (shard["_shard"].to_numpy() << 32) + bins
        return shard.drop(columns="_shard")

    # The row's place in the written table spreads even rows that are all alike.
    return (pieces.withColumn("_shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)))
            .groupBy("_shard").applyInPandas(pack, f"{schema}, sequence_id long, offset long"))
