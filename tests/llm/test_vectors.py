"""Searches over vectors against brute force, on small vectors made up here."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import vectors
from cartlens.llm.hard_negatives import Products, hard_negatives
from cartlens.llm.top_products import _coordinate_bounds, largest_products

SCHEMA = "vec_id long, embedding array<float>, label int, grid string, part string, length string"


def made_up_vectors(seed=3, n=400, dims=9):
    """Clusters with tied copies, lengths from 0.1 to 30, and odd rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dims))
    rows = []
    for i in range(n):
        label = int(rng.integers(6))
        v = centres[label] + rng.normal(size=dims) * 0.3
        v *= rng.choice([0.1, 1, 1, 1, 30]) / np.linalg.norm(v)
        rows.append((i, v.astype(np.float32).tolist(), label))
    rows += [(n + k, rows[50][1], (rows[50][2] + k) % 6) for k in range(30)]  # ties
    rows += [(500, None, 1), (550, [1.0, None] + [0.0] * 7, 1), (551, [float("nan")] * 9, 1),
             (552, [float("inf")] * 9, 2), (600, [0.0] * 9, 3), (601, [], 3), (602, [0.5, 0.5], 2),
             (650, rows[0][1], None), (None, rows[0][1], 2), (700, [1e30] * 9, 2)]
    return [(*r, "x", "y", "z") for r in rows]


def on_grid(rows):
    """(id, integers, label) of the rows that take part."""
    out = []
    for i, v, label, *_ in rows:
        if i is None or v is None or any(x is None or not np.isfinite(x) or abs(x) > 1e6 for x in v):
            continue
        x = np.zeros(9, np.int64)
        x[:len(v)] = [int(np.floor(256.0 * np.float32(c))) for c in v]
        out.append((i, x, label))
    return out


@pytest.fixture(scope="module")
def small_blocks():
    """Several blocks and parts, so that results are merged across them."""
    import cartlens.llm.hard_negatives as h
    import cartlens.llm.top_products as t
    with pytest.MonkeyPatch.context() as patch:
        for module in (h, t):
            patch.setattr(module, "ROWS_PER_PART", 90)
            patch.setattr(module, "QUERIES_PER_BLOCK", 5)
        yield


def test_largest_products_match_all_products(spark, small_blocks):
    rows = made_up_vectors()
    df = spark.createDataFrame(rows, SCHEMA)
    got = collections.defaultdict(list)
    for r in largest_products(df, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r["rank"], r.vec_id, r.score))
    held = on_grid(rows)
    wanted = {}
    for q, x, _ in held:
        if q % 50 == 0:
            best = sorted((-int(x @ y), i) for i, y, _ in held if i != q)[:5]
            wanted[q] = [(k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert len(wanted) > 9 and dict(got) == wanted
    assert largest_products(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    assert largest_products(df.where("vec_id = 50 or vec_id = 3"), F.col("vec_id") == 50).count() == 1


def test_hard_negatives_match_all_products(spark, small_blocks):
    rows = made_up_vectors()
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in hard_negatives(df, F.col("vec_id") % 50 == 0).collect())
    held = [r for r in on_grid(rows) if r[2] is not None]
    wanted = []
    for a, x, label in held:
        if a % 50 == 0:
            scores = sorted((-int(x @ y), i, other == label) for i, y, other in held if i != a)
            for p, positive, _ in [s for s in scores if s[2]][:5]:
                fits = [(i, -s) for s, i, same in scores if not same and 50 * -p <= 100 * -s <= 95 * -p][:3]
                wanted += [(a, positive, k + 1, i, -p, s) for k, (i, s) in enumerate(fits)]
    assert len(wanted) > 50 and got == sorted(wanted)
    assert hard_negatives(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


@pytest.mark.parametrize("dims,size", [(3, 5), (64, 300), (200, 90_000), (64, 6_000_000)])
def test_products_by_residues_are_exact(dims, size):
    rng = np.random.default_rng(dims)
    a, b = rng.integers(-size, size, (7, dims)), rng.integers(-size, size, (11, dims))
    longest = np.sqrt((a.astype(float) ** 2).sum(axis=1).max())
    assert (Products(b, longest).with_queries(a) == a @ b.T).all()


def test_coordinate_bounds_hold_every_close_vector():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(4000, 5))
    x /= np.linalg.norm(x, axis=1)[:, None]
    for q in x[:20]:
        for cosine in (0.2, 0.9, 0.99):
            focus, low, high = _coordinate_bounds(q, cosine)
            near = x[x @ q >= cosine][:, focus]
            assert ((near >= low) & (near <= high)).all()


def test_vectors_too_long_for_64_bit_scores_are_left_out(spark):
    df = spark.createDataFrame([(1, [600_000.0]), (2, [500_000.0])], "id int, v array<double>")
    assert [r.id for r in vectors.integer_vectors(df, "v").collect()] == [2]
