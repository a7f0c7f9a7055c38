"""Similar customers against all pairs; small cells so that the index has work to do."""

import numpy as np
import pyarrow as pa
import pytest
from cartlens.plans.customers import similar_customers
from row_checks import duck_rows

SCHEMA = "id long, keys array<long>, counts array<long>"


def all_cosines(profiles):
    keys = sorted({k for _, ks, _ in profiles for k in ks})
    dense = np.zeros((len(profiles), len(keys)))
    for row, (_, ks, counts) in enumerate(profiles):
        dense[row, [keys.index(k) for k in ks]] = counts
    unit = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    return unit @ unit.T


def check(profiles, found, k):
    """Every law of the result; returns the share of rows as similar as the true k-th."""
    place = {p[0]: i for i, p in enumerate(profiles)}
    cosines = all_cosines(profiles)
    np.fill_diagonal(cosines, -1)
    rows = {}
    for r in found:
        assert r.id != r.other and abs(r.similarity - cosines[place[r.id], place[r.other]]) < 1e-9
        rows.setdefault(r.id, []).append((r.rank, -r.similarity, r.other))
    full, good = min(k, len(profiles) - 1), 0
    for i, got in rows.items():
        got.sort()
        assert [g[0] for g in got] == list(range(1, full + 1)) and len({g[2] for g in got}) == full
        assert [g[1:] for g in got] == sorted(g[1:] for g in got)
        good += sum(-g[1] >= np.sort(cosines[place[i]])[-full] - 1e-9 for g in got)
    assert set(rows) == (set(place) if full else set())
    return good / max(1, sum(map(len, rows.values())))


def made_up(n, groups, seed=3):
    """Customers of a few tastes; a third of them buy exactly the same."""
    rng = np.random.default_rng(seed)
    tastes = rng.dirichlet(np.full(60, 0.1), groups)
    out = []
    for i in range(n):
        counts = rng.multinomial(80, tastes[i % groups]) if i % 3 else np.r_[5, 2, np.zeros(58, int)]
        keys = np.nonzero(counts)[0]
        out.append((i * 7 - 50, [int(k) * 1000 for k in keys], [int(c) for c in counts[keys]]))
    return out


def test_customers_meet_those_of_their_taste(spark, sf_small):
    _, rows = duck_rows("""
        with lines as (select order_id, product_id from prior_lines union select order_id, product_id from train_lines)
        select user_id, list(aisle_id), list(n) from (
            select user_id, aisle_id, count(*) as n from lines join products using (product_id)
            join (select distinct order_id, user_id from shop_orders) using (order_id) group by all)
        group by user_id""", sf_small)
    found = similar_customers(spark, sf_small)
    assert found.dtypes == [("user_id", "bigint"), ("neighbour_rank", "int"), ("neighbour_id", "bigint"),
                            ("similarity", "double")]
    assert check(rows, found.toDF("id", "rank", "other", "similarity").collect(), 10) == 1
