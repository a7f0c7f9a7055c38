"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are inner products of integer vectors.  They are computed in a residue
number system: the matrices are reduced modulo a few small primes, multiplied in
float32, where every sum of such residues is exact, and the signed scores follow
from the remainders by the Chinese remainder theorem.  The number of primes
follows from the lengths of the vectors.

The rows are read twice: once for the positives of each anchor, and once for the
negatives whose score lies in the window below each positive's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.shared import stage_table
from cartlens.llm.vectors import (LEAST, QUERIES_PER_BLOCK, ROWS_PER_PART, against_all, best_columns,
                                  integer_vectors, matrices, pieces)

# 64 products of two residues of at most 510 stay below 2^24, up to where float32 holds every integer.
PRIMES = (1021, 1019, 1013, 1009, 997, 991)
_DIMS_AT_ONCE = 64
_ANCHORS_AT_ONCE = 256


def _residues(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders from -(prime - 1) / 2 to (prime - 1) / 2."""
    return ((x + prime // 2) % prime - prime // 2).astype(np.float32)


class Products:
    """Exact inner products with the rows of an integer matrix."""

    def __init__(self, rows: np.ndarray, longest_query: float):
        longest = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1).max(initial=0))
        self.primes, self.modulus = [], 1
        for prime in PRIMES:
            self.primes.append(prime)
            self.modulus *= prime
            if self.modulus > 2.001 * longest * longest_query + 2:
                break
        self.rows = [_residues(rows, p) for p in self.primes]

    def with_queries(self, queries: np.ndarray) -> np.ndarray:
        total, modulus = np.zeros((len(queries), len(self.rows[0])), np.int64), 1
        for prime, rows in zip(self.primes, self.rows):
            mine = _residues(queries, prime)
            product = np.zeros(total.shape, np.int64)
            for at in range(0, queries.shape[1], _DIMS_AT_ONCE):
                part = slice(at, at + _DIMS_AT_ONCE)
                product += (mine[:, part] @ rows[:, part].T).astype(np.int64)
            # The next digit of the score in the mixed radix of the primes so far.
            total += (product - total) * pow(modulus, -1, prime) % prime * modulus
            modulus *= prime
        total[total > modulus // 2] -= modulus
        return total


def _scored(anchors: pa.Table, rows: pa.Table):
    """(first anchor, scores, whether labels are equal) of some anchors at a time; a row is not its own partner."""
    left, right = matrices(anchors["grid"], rows["grid"])
    products = Products(right, anchors["length"].to_numpy().max(initial=0))
    ids, labels = ([t[c].to_numpy() for t in (anchors, rows)] for c in ("vec_id", "label"))
    for at in range(0, len(left), _ANCHORS_AT_ONCE):
        some = slice(at, at + _ANCHORS_AT_ONCE)
        scores = products.with_queries(left[some])
        scores[ids[0][some, None] == ids[1]] = LEAST
        yield at, scores, labels[0][some, None] == labels[1]


def _by_id(rows: pa.Table) -> pa.Table:
    return rows.sort_by("vec_id")


def _positives(anchors: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    rows = _by_id(rows)
    out = [(np.zeros(0, np.int64),) * 3]
    if len(anchors) and len(rows):
        for at, scores, same in _scored(anchors, rows):
            row, column, score = best_columns(np.where(same, scores, LEAST), k)
            out.append((anchors["vec_id"].to_numpy()[at + row], rows["vec_id"].to_numpy()[column], score))
    return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), map(np.concatenate, zip(*out)))))


def _negatives(anchors: pa.Table, rows: pa.Table, k: int, low: int, high: int) -> pa.Table:
    rows = _by_id(rows)
    names = ("anchor_id", "place", "negative_id", "negative_score")
    out = [(np.zeros(0, np.int64),) * len(names)]
    if len(anchors) and len(rows):
        (positives,) = matrices(anchors["positive_scores"])
        n_positives = np.diff(anchors["positive_scores"].combine_chunks().offsets.to_numpy())
        for at, scores, same in _scored(anchors, rows):
            scores[same] = LEAST
            some = slice(at, at + len(scores))
            for place in range(positives.shape[1]):
                positive = positives[some, place, None]
                # Bounds as whole numbers: ceil(low * p / 100) and floor(high * p / 100).
                fits = (scores >= -(-low * positive // 100)) & (scores <= high * positive // 100)
                fits &= (place < n_positives[some])[:, None]
                row, column, score = best_columns(np.where(fits, scores, LEAST), k)
                out.append((anchors["vec_id"].to_numpy()[at + row], np.full(len(row), place),
                            rows["vec_id"].to_numpy()[column], score))
    return pa.table(dict(zip(names, map(np.concatenate, zip(*out)))))


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 3,
                   low: int = 50, high: int = 95, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the best rows of another label in a window of scores.

    An anchor's positives are its ``n_positives`` best other rows of the same
    label; a positive's negatives are the ``n_negatives`` best rows of another
    label that score ``low`` to ``high`` percent of the positive.  Higher scores
    come first, ties by smaller id.  Where there are fewer rows, all are returned.

    Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score``, ``negative_score``.  Scores are inner products of the
    components floor(256 * x).  Rows with a NULL id or label, and vectors that
    ``integer_vectors`` leaves out, take no part.  Vectors of unequal size are
    compared as if the shorter ended in zeros.  Of anchors that repeat an id one
    counts; other rows that repeat an id count each, but never as partners of that id.
    """
    labels = vectors.select(label_col).schema[0].dataType.simpleString()
    if labels not in ("tinyint", "smallint", "int", "bigint"):
        raise ValueError(f"{label_col} must hold whole numbers, not {labels}")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.col(vector_col).alias("vector"))
    rows = stage_table(integer_vectors(rows.where("vec_id is not null and label is not null"), "vector"), "vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    n_parts, n_blocks = pieces(n_rows, ROWS_PER_PART), pieces(n_anchors, QUERIES_PER_BLOCK)

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    anchors = (rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "grid", "length")).alias("a"))
               .select("vec_id", "a.*", dealt(n_blocks).alias("block")))
    others = rows.select("vec_id", "label", "grid", dealt(n_parts).alias("part"))

    def first(found: DataFrame, keys: list[str], kind: str, k: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    positives = stage_table(first(
        against_all(anchors, n_blocks, others, n_parts, lambda a, r: _positives(a, r, n_positives),
                    "anchor_id long, positive_id long, positive_score long"),
        ["anchor_id"], "positive", n_positives).withColumn("place", F.col("rank").cast("long") - 1).drop("rank"),
        "positives")
    by_anchor = (positives.groupBy("anchor_id")
                 .agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("p"))
                 .select(F.col("anchor_id").alias("vec_id"), F.col("p.positive_score").alias("positive_scores")))
    negatives = against_all(anchors.join(by_anchor, "vec_id"), n_blocks, others, n_parts,
                            lambda a, r: _negatives(a, r, n_negatives, low, high),
                            "anchor_id long, place long, negative_id long, negative_score long")
    return (first(negatives, ["anchor_id", "place"], "negative", n_negatives)
            .join(positives, ["anchor_id", "place"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
