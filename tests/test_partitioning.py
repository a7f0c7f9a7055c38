"""Candidates of many customers stay where their purchases lie, and merged partitions stay small."""

import datetime

import pytest

from cartlens.plans import recommend
from cartlens.plans.features import customer_product_frame
from cartlens.plans.recommend import ranking_frame
from cartlens.sources import ShopData, landed, schemas
from cartlens.sources.landed import BYTES_PER_PARTITION, MERGED_SIZE


@pytest.fixture
def shop(spark, tmp_path):
    """Two customers, each with a prior and a train order, and three products."""
    at = datetime.datetime(2024, 1, 1)
    orders = [{"order_id": u * 10 + n, "user_id": u, "order_number": n, "eval_set": kind, "order_dow": 1,
               "order_hour_of_day": 9, "days_since_prior_order": 7.0, "loaded_at": at}
              for u in (1, 2) for n, kind in ((1, "prior"), (2, "train"))]

    def lines(n, products):
        return [{"order_id": u * 10 + n, "product_id": p + u, "add_to_cart_order": 1, "reordered": 0, "loaded_at": at}
                for u in (1, 2) for p in products]

    tables = {"shop_orders": orders, "prior_lines": lines(1, (0,)), "train_lines": lines(2, (0, 1)),
              "products": [{"product_id": p, "product_name": f"p{p}", "aisle_id": 1, "department_id": 1} for p in (1, 2, 3)],
              "aisles": [{"aisle_id": 1, "aisle": "a"}], "departments": [{"department_id": 1, "department": "d"}]}
    for name, rows in tables.items():
        schema = schemas.LANDED[name]
        spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema).write.parquet(
            str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def above_union(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("Union")[0]


def test_ranking_rows_are_not_shuffled(spark, shop):
    rows = ranking_frame(ShopData(spark, shop))
    assert "Exchange" not in above_union(rows)
    found = {(r.user_id, r.product_id): (r.target, r.previous_purchases, r.product_purchase_count) for r in rows.collect()}
    assert found == {(1, 1): (1, 1, 1), (1, 2): (1, 0, 1), (2, 1): (0, 0, 1), (2, 2): (1, 1, 1)}


def test_purchases_are_summed_up_where_the_customer_lies(spark, shop):
    data = ShopData(spark, shop)
    data.keep_history()
    assert "loaded_at" not in data.prior_history.columns
    features = customer_product_frame(data.by_customer(data.prior_history))
    assert features._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(r[:3] + (r.purchase_recency,) for r in features.collect()) == [(1, 1, 1, 0), (2, 2, 1, 0)]


@pytest.mark.parametrize("bound", [0, 100_000])
def test_large_catalogues_give_the_same_ranking_rows(spark, shop, monkeypatch, bound):
    monkeypatch.setattr(recommend, "BROADCAST_PRODUCTS", bound)
    found = sorted((r.user_id, r.product_id, r.previous_purchases, r.product_purchase_count)
                   for r in ranking_frame(ShopData(spark, shop)).collect())
    assert found == [(1, 1, 1, 1), (1, 2, 0, 1), (2, 1, 0, 1), (2, 2, 1, 1)]


def test_merged_partitions_stay_small_unless_set(spark, shop):
    spark.conf.unset(MERGED_SIZE)
    ShopData(spark, shop)
    assert int(spark.conf.get(MERGED_SIZE)) == BYTES_PER_PARTITION
    spark.conf.set(MERGED_SIZE, "1m")
    ShopData(spark, shop)
    assert spark.conf.get(MERGED_SIZE) == "1m"
    spark.conf.unset(MERGED_SIZE)


def test_shuffles_widen_with_rows_that_compress_well(spark, shop, monkeypatch):
    """Ten rows in a few small files are still dealt into ten partitions if each is to hold one."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    monkeypatch.setattr(landed, "ROWS_PER_PARTITION", 1)
    try:
        assert ShopData(spark, shop).lines("prior_lines").rdd.getNumPartitions() == 10
        assert int(spark.conf.get("spark.sql.shuffle.partitions")) == 10
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
