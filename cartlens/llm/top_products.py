"""Exact search for the largest inner products, with vectors grouped by length.

The vectors are ordered by length and cut into buckets of equal size.  The bucket
of the longest vectors is searched first and gives each query a score that its
results must reach.  In every other bucket that score becomes a threshold on the
cosine: above 1 the bucket holds nothing for the query; a high threshold bounds the
coordinates of a possible result (coordinate pruning); a low one only bounds its
length (length pruning).  What is left is verified by its exact product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.shared import stage_table
from cartlens.llm.vectors import (LEAST, QUERIES_PER_BLOCK, ROWS_PER_PART, against_all, best_columns,
                                  integer_vectors, matrices, pieces)

# From this cosine on, bounds on a few coordinates leave fewer vectors than a whole product is worth.
COORDINATES_FROM = 0.95
FOCUS = 4
_QUERIES_AT_ONCE = 256
_SLACK = 1e-9
_FOUND = "query_id long, vec_id long, score long"


def _products(queries: np.ndarray, rows: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products: in float64 while every sum stays below 2^53."""
    if largest < 1 << 52:
        return (queries.astype(np.float64) @ rows.astype(np.float64).T).astype(np.int64)
    return queries @ rows.T


def _coordinate_bounds(query: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(coordinates, low, high): where unit vectors lie whose cosine with a unit vector is at least ``cosine``."""
    focus = np.argsort(-np.abs(query), kind="stable")[:FOCUS]
    angle, reach = np.arccos(np.clip(query[focus], -1, 1)), np.arccos(min(cosine, 1.0))
    return (focus, np.cos(np.minimum(angle + reach, np.pi)) - _SLACK, np.cos(np.maximum(angle - reach, 0)) + _SLACK)


def search_bucket(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The best ``k`` rows of a bucket for each query, of those that reach its ``least`` score."""
    out = [(np.zeros(0, np.int64),) * 3]
    if len(queries) and len(rows):
        rows = rows.sort_by([("length", "descending"), ("vec_id", "ascending")])
        left, right = matrices(queries["grid"], rows["grid"])
        query_id, row_id = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
        least = queries["least"].to_numpy()
        size, length = queries["length"].to_numpy(), rows["length"].to_numpy()
        wanted = np.where(least > 0, least / np.maximum(size, _SLACK), 0) * (1 - _SLACK)  # length of a result at least
        cosine = wanted / max(length[0], _SLACK)

        def keep(who: np.ndarray, which: np.ndarray) -> None:
            """Verify the products of some queries with some rows."""
            which = which[np.argsort(row_id[which], kind="stable")]  # ties go to smaller ids
            scores = _products(left[who], right[which], size[who].max() * length[0])
            scores[(scores < least[who, None]) | (query_id[who, None] == row_id[which])] = LEAST
            row, column, score = best_columns(scores, k)
            out.append((query_id[who[row]], row_id[which[column]], score))

        close = np.flatnonzero((cosine >= COORDINATES_FROM) & (cosine <= 1))
        if len(close):
            unit = right / np.maximum(length, _SLACK)[:, None]
        for i in close:
            focus, low, high = _coordinate_bounds(left[i] / size[i], cosine[i])
            near = np.flatnonzero(((unit[:, focus] >= low) & (unit[:, focus] <= high)).all(axis=1))
            if len(near):
                keep(np.array([i]), near)
        wide = np.flatnonzero(cosine < COORDINATES_FROM)
        reach = np.searchsorted(-length, -wanted[wide], "right")  # rows come by falling length
        by_reach = np.argsort(reach, kind="stable")
        for at in range(0, len(wide), _QUERIES_AT_ONCE):
            some = by_reach[at:at + _QUERIES_AT_ONCE]
            if reach[some[-1]]:
                keep(wide[some], np.arange(reach[some[-1]]))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """The ``k`` other rows with the largest inner products for each query row.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; higher scores come
    first, ties by smaller id.  With fewer other rows all are returned.  Scores
    are inner products of the components floor(256 * x).  Rows with a NULL id, and
    vectors that ``integer_vectors`` leaves out, take no part.  Vectors of unequal
    size are compared as if the shorter ended in zeros.  Of queries that repeat an
    id one counts; other rows that repeat an id are results of their own.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("is_query"),
                          F.col(vector_col).alias("vector")).where("vec_id is not null")
    rows = stage_table(integer_vectors(rows, "vector"), "vectors")
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    n_blocks = pieces(n_queries, QUERIES_PER_BLOCK)
    queries = (rows.where("is_query").groupBy("vec_id").agg(F.min(F.struct("grid", "length")).alias("q"))
               .select("vec_id", "q.*", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("block")))
    # The range shuffle makes buckets of equal size, the longest vectors in the first.
    buckets = stage_table(rows.select("vec_id", "grid", "length")
                          .repartitionByRange(pieces(n_rows, ROWS_PER_PART), F.desc("length"), "vec_id")
                          .withColumn("part", F.spark_partition_id()), "buckets")
    n_buckets = (buckets.agg(F.max("part")).first()[0] or 0) + 1

    def search(some_queries: DataFrame, some_buckets: DataFrame) -> DataFrame:
        return against_all(some_queries, n_blocks, some_buckets, n_buckets,
                           lambda q, r: search_bucket(q, r, k), _FOUND)

    longest = stage_table(against_all(queries.withColumn("least", F.lit(LEAST + 1)), n_blocks, buckets.where("part = 0"),
                                      1, lambda q, r: search_bucket(q, r, k), _FOUND), "longest")
    reached = (longest.groupBy(F.col("query_id").alias("vec_id"))
               .agg(F.when(F.count("*") >= k, F.min("score")).alias("reached")))
    with_least = (queries.join(reached, "vec_id", "left")
                  .withColumn("least", F.coalesce("reached", F.lit(LEAST + 1))).drop("reached"))
    found = longest.unionByName(search(with_least, buckets.where("part > 0")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
