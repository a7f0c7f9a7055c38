"""Basket rules against brute force over all product sets, on small made-up baskets."""

import itertools

import numpy as np
import pytest

from cartlens.plans.baskets import basket_rules, frequent_sets, rules_of


def brute_rules(baskets, min_support, min_confidence):
    n = len(baskets)
    products = sorted(set().union(*baskets))
    held = {s: sum(set(s) <= b for b in baskets)
            for k in range(1, 6) for s in itertools.combinations(products, k)}
    out = set()
    for items, orders in held.items():
        if len(items) < 2 or orders / n < min_support:
            continue
        for consequent in items:
            others = tuple(i for i in items if i != consequent)
            confidence = orders / held[others]
            if confidence >= min_confidence:
                out.add((",".join(map(str, others)), consequent, orders, round(orders / n, 9), round(confidence, 9),
                         round(confidence / (held[consequent,] / n), 9)))
    return out


@pytest.mark.parametrize("min_support,min_confidence", [(0.1, 0.2), (0.05, 0.5), (0.15, 0.0)])
def test_rules_match_every_product_set(spark, min_support, min_confidence):
    rng = np.random.default_rng(4)
    baskets = [{p for p in (2, 10, 9, 100, 33, 7) if rng.random() < {2: .7, 10: .4, 9: .35}.get(p, .15)} for _ in range(40)]
    baskets = [b or {2} for b in baskets]
    df = spark.createDataFrame([([int(p) for p in b],) for b in baskets], "items array<long>")
    got = {(r.antecedent, r.consequent, r.rule_orders, round(r.support, 9), round(r.confidence, 9), round(r.lift, 9))
           for r in rules_of(df, min_support, min_confidence).collect()}
    assert got and got == brute_rules(baskets, min_support, min_confidence)


def test_sets_grow_from_frequent_products_only(spark):
    """Every basket has a product of its own, which is in no set."""
    baskets = spark.range(0, 4000, 1, 2).selectExpr("array(3L, 20L, 100L, 1000L + id) items")
    sets = {tuple(r["items"]): r["orders"] for r in frequent_sets(baskets, 4000, 0.5).collect()}
    assert sets == {s: 4000 for k in (1, 2, 3) for s in itertools.combinations((3, 20, 100), k)}


def test_repeated_rows_do_not_matter(spark, sf_small):
    rules = basket_rules(spark, sf_small, min_support=0.02)
    assert rules.columns == ["antecedent", "consequent", "rule_orders", "support", "confidence", "lift"]
    assert rules.count() == rules.select("antecedent", "consequent").distinct().count() > 0
