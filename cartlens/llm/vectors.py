"""Vectors on an integer grid, and a set of queries worked on against all of them in blocks.

Scores of integer vectors are exact, so ties are real ties and results do not
depend on the order of a sum.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID = 256
# Longer integer vectors are left out: 100 times a score must fit in 64 bits.
LONGEST = 1 << 27
ROWS_PER_PART = 8192
QUERIES_PER_BLOCK = 4096
LEAST = np.iinfo(np.int64).min


def _on_grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the vectors in the last column by integers and their length; drop those that have none."""
    for batch in batches:
        *others, vectors = batch.columns
        offsets = vectors.offsets.to_numpy()
        sizes = np.diff(offsets)
        values = vectors.values.slice(offsets[0], offsets[-1] - offsets[0]).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(sizes)), sizes)
        broken = np.bincount(row[~np.isfinite(values)], minlength=len(sizes)) > 0
        scaled = np.floor(GRID * np.where(np.isfinite(values), values, 0))
        length = np.sqrt(np.bincount(row, scaled * scaled, len(sizes)))
        good = vectors.is_valid().to_numpy(zero_copy_only=False) & ~broken & (length <= LONGEST)
        grid = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes[good])]), pa.int32()),
                                        pa.array(scaled[good[row]].astype(np.int32)))
        kept = [x.filter(pa.array(good)) for x in others]
        yield pa.RecordBatch.from_arrays([*kept, grid, pa.array(length[good])],
                                         [*batch.schema.names[:-1], "grid", "length"])


def integer_vectors(df: DataFrame, vector_col: str) -> DataFrame:
    """``df`` with each component x of its vectors as floor(256 * x) in ``grid``, and their ``length``.

    Rows with a NULL vector, or with a NULL, infinite or NaN component, are left
    out, and so are vectors longer than 524,288, whose scores do not fit in 64 bits.
    """
    others = [c for c in df.columns if c != vector_col]
    kinds = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in others)
    return (df.select(*others, F.col(vector_col).cast("array<double>"))
            .mapInArrow(_on_grid, f"{kinds}, grid array<int>, length double"))


def matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Columns of integer vectors as matrices of one width; shorter vectors end in zeros."""
    flat = [c.combine_chunks() for c in columns]
    sizes = [np.diff(c.offsets.to_numpy()) for c in flat]
    width = max((int(s.max(initial=0)) for s in sizes), default=0)
    out = []
    for c, n in zip(flat, sizes):
        table = np.zeros((len(n), width), np.int64)
        table[np.arange(width) < n[:, None]] = c.flatten().to_numpy()
        out.append(table)
    return out


def best_columns(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, score) of the ``k`` largest scores of each row, ties to the left; LEAST is none.

    ``scores`` is used up.
    """
    rows, found = np.arange(len(scores)), []
    for _ in range(min(k, scores.shape[1])):
        column = scores.argmax(axis=1)
        best = scores[rows, column]
        some = best > LEAST
        found.append((rows[some], column[some], best[some]))
        scores[rows, column] = LEAST
    if not found:
        return tuple(np.zeros((3, 0), np.int64))
    return tuple(np.concatenate(x) for x in zip(*found))


def against_all(queries: DataFrame, n_blocks: int, rows: DataFrame, n_parts: int,
                work: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Call ``work`` with every ``block`` of queries and every ``part`` of rows, each pair in a group of its own.

    Blocks and parts are of bounded size, so no task holds more than two of them.
    """
    own = queries.select(*[F.col(c).alias(c) for c in queries.columns])  # both may come from one table
    sent = own.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
    met = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    return (sent.groupBy("part", "block").cogroup(met.groupBy("part", "block"))
            .applyInArrow(lambda q, r: work(q, r), schema))


def pieces(rows: int, size: int) -> int:
    """How many pieces of about ``size`` rows to make; one at least."""
    return max(1, -(-rows // size))
