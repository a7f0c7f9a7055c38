"""Distributed operators against brute-force answers on small built frames."""

import itertools
import random
import threading
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from cartlens.operators.evaluation import binary_metrics, regression_metrics
from cartlens.operators.learn import at_once, repeatable_layout
from cartlens.operators.pairs import group_pairs
from cartlens.operators.ranking import global_row_number, group_row_number, running_totals
from cartlens.operators.stats import exact_quantiles
from cartlens.session import materialize
from cartlens.sources import ShopData, landed, read_landed
from cartlens.sources.sinks import stored_bytes
from row_checks import assert_same_rows, duck_rows


def _scored_rows(n=300, seed=7):
    rnd = random.Random(seed)
    # Scores rounded to one decimal so many ties occur.
    return [(rnd.randint(0, 1), round(rnd.random(), 1)) for _ in range(n)]


def _brute_ap(rows):
    pos = sum(y for y, _ in rows)
    ap, prev_recall = 0.0, 0.0
    for s in sorted({s for _, s in rows}, reverse=True):
        tp = sum(y for y, x in rows if x >= s)
        k = sum(1 for _, x in rows if x >= s)
        recall = tp / pos
        ap += (recall - prev_recall) * tp / k
        prev_recall = recall
    return ap


def _brute_auc(rows):
    pos = [x for y, x in rows if y == 1]
    neg = [x for y, x in rows if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_binary_metrics_match_brute_force(spark):
    rows = _scored_rows()
    df = spark.createDataFrame(rows, "label int, score double").repartition(5)
    m = binary_metrics(df, "label", "score").first()
    assert m["pr_auc"] == pytest.approx(_brute_ap(rows))
    assert m["roc_auc"] == pytest.approx(_brute_auc(rows))
    tp = sum(1 for y, s in rows if y == 1 and s >= 0.5)
    pp = sum(1 for _, s in rows if s >= 0.5)
    assert m["precision"] == pytest.approx(tp / pp)
    assert m["recall"] == pytest.approx(tp / sum(y for y, _ in rows))


def test_regression_metrics_match_numpy(spark):
    rnd = random.Random(3)
    rows = [(rnd.random() * 10, rnd.random() * 10) for _ in range(200)]
    df = spark.createDataFrame(rows, "y double, p double")
    m = regression_metrics(df, "y", "p").first()
    y, p = np.array(rows).T
    assert m["mae"] == pytest.approx(np.mean(np.abs(p - y)))
    assert m["rmse"] == pytest.approx(np.sqrt(np.mean((p - y) ** 2)))
    assert m["r2"] == pytest.approx(1 - np.sum((p - y) ** 2) / np.sum((y - y.mean()) ** 2))


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(5)
    values = [float(rnd.randint(0, 50)) for _ in range(101)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4)
    got = exact_quantiles(df, "v", {"p25": 0.25, "median": 0.5, "p75": 0.75}).first()
    arr = np.array([v for v in values if v is not None])
    assert got["p25"] == pytest.approx(np.quantile(arr, 0.25))
    assert got["median"] == pytest.approx(np.quantile(arr, 0.5))
    assert got["p75"] == pytest.approx(np.quantile(arr, 0.75))


def test_row_numbers_and_running_totals(spark):
    # One hot group holds most rows, as a skewed key would.
    rows = [("hot", i, i % 7) for i in range(400)] + [("a", 1, 2), ("b", 5, 1), ("b", 2, 3)]
    df = spark.createDataFrame(rows, "g string, k int, v int").repartition(6)
    got = global_row_number(df, [F.col("g"), F.col("k")], "n").select("g", "k", "n").collect()
    want = {(g, k): i + 1 for i, (g, k, _) in enumerate(sorted(rows))}
    assert global_row_number(df, [F.col("g"), F.col("k")], "n").schema["n"].dataType.typeName() == "long"
    assert {(r["g"], r["k"]): r["n"] for r in got} == want
    per = group_row_number(df, ["g"], [F.col("k").desc()], "r").collect()
    for r in per:
        members = sorted((k for g, k, _ in rows if g == r["g"]), reverse=True)
        assert members.index(r["k"]) + 1 == r["r"]
    run = running_totals(df, [F.col("g"), F.col("k")], ["v"]).collect()
    ordered = sorted(rows)
    cum = dict(zip([(g, k) for g, k, _ in ordered], itertools.accumulate(v for *_, v in ordered)))
    assert all(r["running_v"] == cum[(r["g"], r["k"])] for r in run)


def test_group_pairs_emits_each_pair_once(spark):
    rows = [(1, p) for p in range(60)] + [(2, 3), (2, 9), (3, 4)]
    df = spark.createDataFrame(rows, "grp int, item int")
    got = group_pairs(df, "grp", "item", rows_per_bucket=8).select(
        "grp", "item_a", "item_b").collect()
    want = set()
    for g in {g for g, _ in rows}:
        items = sorted(i for h, i in rows if h == g)
        want |= {(g, a, b) for a, b in itertools.combinations(items, 2)}
    got_t = [(r["grp"], r["item_a"], r["item_b"]) for r in got]
    assert len(got_t) == len(set(got_t))
    assert set(got_t) == want


def test_landed_table_without_a_column_is_refused(spark, tmp_path):
    spark.createDataFrame([(1, "fruit")], "aisle_id int, label string").write.parquet(f"{tmp_path}/aisles.parquet")
    with pytest.raises(ValueError, match="lacks the columns aisle$"):
        read_landed(spark, str(tmp_path), "aisles")


def test_training_partitions_follow_from_the_rows(spark):
    """Few rows are one partition however wide the session shuffles, so a pass over them is one task."""
    rows = spark.range(1000)
    assert repeatable_layout(rows, ["id"]).rdd.getNumPartitions() == 1


def test_independent_fits_run_side_by_side(spark):
    """Each job waits for the others to start, so one after the other they would never end."""
    started = threading.Barrier(3, timeout=60)

    def fit(n):
        started.wait()
        return spark.range(n).count()

    assert at_once([partial(fit, n) for n in (5, 3, 4)]) == [5, 3, 4]


def test_kept_frames_take_no_more_room_than_their_values(spark):
    """Columns that repeat a value are stored once, not row by row."""
    rows = spark.range(200_000).select("id", *[F.lit(7).cast("long").alias(f"c{i}") for i in range(20)])
    kept = materialize(rows)
    folder = kept.inputFiles()[0].rpartition("/")[0]
    assert stored_bytes(spark, folder) < 200_000 * 8 * 2
    assert kept.where("c3 = 7").count() == 200_000 and kept.columns == rows.columns


def test_shuffles_widen_with_the_landed_tables(spark, sf_small, monkeypatch):
    """Twice the bytes are dealt into twice the partitions, so a task's share stays the same."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        widths = []
        for share in (20, 40):
            size = ShopData(spark, sf_small).stored
            monkeypatch.setattr(landed, "BYTES_PER_PARTITION", -(-size // share))
            data = ShopData(spark, sf_small)
            assert data.lines("prior_lines").rdd.getNumPartitions() == data.width
            assert int(spark.conf.get("spark.sql.shuffle.partitions")) == data.width
            widths.append(data.width)
        assert widths[1] == pytest.approx(2 * widths[0], abs=1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
