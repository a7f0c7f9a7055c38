"""Streaming upsert of item rows: restarts, replays and batch sizes give one answer."""

import datetime
import os
import shutil
import tempfile

from cartlens.sources.schemas import ORDER_LINES, SHOP_ORDERS
from cartlens.streaming import merge_late_items, read_merged_items, update_daily_sales

T0 = datetime.datetime(2026, 3, 1, 8, 0, 0)


def _t(minutes):
    return T0 + datetime.timedelta(minutes=minutes)


# Landing files, oldest first; rows are made up for the test.  Keys repeat
# as exact copies, as re-deliveries with a newer loaded_at, as an older
# delivery that arrives after a newer one, and with invalid reorder flags.
FILES_A = [
    [(1, 10, 1, 0, _t(0)), (1, 11, 2, 1, _t(0)), (1, 11, 2, 1, _t(0)), (2, 10, 1, 2, _t(1))],
    [(2, 10, 1, 1, _t(2)), (3, 12, 1, 0, _t(3)), (1, 10, 1, 0, _t(60))],
    [(3, 12, 4, 1, _t(500)), (4, 13, 1, 0, _t(5)), (4, 14, 2, 2, _t(6))],
    [(3, 12, 9, 0, _t(100)), (5, 15, 1, 1, _t(7)), (1, 11, 2, 1, _t(0))],
]
FILES_B = [
    [(6, 16, 1, 0, _t(8)), (6, 17, 2, 1, _t(8)), (6, 16, 1, 0, _t(9000))],
]


def _write(spark, folder, rows, index):
    spark.createDataFrame(rows, ORDER_LINES).coalesce(1).write.parquet(
        os.path.join(folder, f"range={index:04d}"))


def _expected():
    best = {}
    for rows in FILES_A + FILES_B:
        for order_id, product_id, cart, reordered, loaded in rows:
            if reordered not in (0, 1):
                continue
            key = (order_id, product_id)
            if key not in best or loaded > best[key][4]:
                best[key] = (order_id, product_id, cart, reordered, loaded)
    return sorted(best.values())


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_restart_and_replay_give_the_one_batch_result(spark):
    run = tempfile.mkdtemp(prefix="merge-test-")
    a, b = os.path.join(run, "a"), os.path.join(run, "b")
    target, stream = os.path.join(run, "target"), os.path.join(run, "stream")
    for i, rows in enumerate(FILES_A[:2]):
        _write(spark, a, rows, i)
    _write(spark, b, FILES_B[0], 0)
    first = _rows(merge_late_items(spark, [a, b], target, stream))
    assert (3, 12, 1, 0, _t(3)) in first
    # More files land; the stopped query resumes from its checkpoint.
    for i, rows in enumerate(FILES_A[2:], start=2):
        _write(spark, a, rows, i)
    merged = merge_late_items(spark, [a, b], target, stream)
    assert _rows(merged) == _expected()
    # Merging rows again changes nothing.
    replay = os.path.join(run, "replay")
    _write(spark, replay, FILES_A[0] + FILES_A[3], 0)
    merge_late_items(spark, [replay], target, os.path.join(run, "replayed"))
    assert _rows(read_merged_items(spark, target)) == _expected()
    # A batch that died half-way leaves files behind that no reader takes for rows.
    died = next(f for f in os.scandir(target) if f.name.startswith("stream=")).path
    spark.createDataFrame([(77, 77, 1, 0, _t(9))], ORDER_LINES).write.mode("append").parquet(os.path.join(run, "died"))
    part = next(f.path for f in os.scandir(os.path.join(run, "died")) if f.name.endswith(".parquet"))
    shutil.copy(part, os.path.join(died, "part-99999-died.parquet"))
    assert _rows(read_merged_items(spark, target)) == _expected()
    # A new checkpoint folder on an old table adds rows and loses none.
    late = os.path.join(run, "late")
    _write(spark, late, [(9, 19, 1, 0, _t(9)), (9, 20, 2, 0, None)], 0)
    merged = merge_late_items(spark, [late], target, os.path.join(run, "stream2"))
    assert sorted(r[:2] for r in _rows(merged.select("order_id", "product_id"))) == sorted(
        [r[:2] for r in _expected()] + [(9, 19), (9, 20)])


def test_batch_size_does_not_change_the_result(spark):
    run = tempfile.mkdtemp(prefix="merge-test-")
    a, b = os.path.join(run, "a"), os.path.join(run, "b")
    for i, rows in enumerate(FILES_A):
        _write(spark, a, rows, i)
    _write(spark, b, FILES_B[0], 0)
    one = merge_late_items(spark, [a, b], os.path.join(run, "t1"), os.path.join(run, "s1"),
                           files_per_batch=100)
    many = merge_late_items(spark, [a, b], os.path.join(run, "t2"), os.path.join(run, "s2"),
                            files_per_batch=1)
    assert _rows(one) == _rows(many) == _expected()


# Orders, made up for the test: one sent twice, one whose items never come.
ORDERS = [[(1, 7, 1), (2, 7, 2), (1, 7, 1)], [(3, 8, 1), (8, 9, 1)], [(4, 8, 2), (5, 9, 2), (6, 7, 3)]]


def _daily(files):
    day = {order: (user, (T0 + datetime.timedelta(days=number)).date()) for part in ORDERS for order, user, number in part}
    sold = {}
    for order, product in {(r[0], r[1]) for rows in files for r in rows}:
        if order in day:
            sold.setdefault((day[order][1], product), []).append((order, day[order][0]))
    return sorted((*key, len(found), len({user for _, user in found})) for key, found in sold.items())


def test_daily_sales_do_not_depend_on_who_comes_first(spark):
    orphan = [(99, 10, 1, 0, _t(1))]  # its order never comes
    files = [*FILES_A, *FILES_B, orphan]

    def order_rows(part):
        return [(o, u, "prior", n, 1, 8, 3.0, T0 + datetime.timedelta(days=n)) for o, u, n in part]

    def land(folder, schema, rows, index):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"range={index:04d}"))

    for items_first in (True, False):
        run = tempfile.mkdtemp(prefix="sales-test-")
        folders = [os.path.join(run, "orders")], [os.path.join(run, "items")]
        args = (*folders, os.path.join(run, "target"), os.path.join(run, "progress"))
        early, late = (files, [ORDERS[0]]) if items_first else (files[:1], ORDERS)
        for i, rows in enumerate(early):
            land(folders[1][0], ORDER_LINES, rows, i)
        for i, part in enumerate(late):
            land(folders[0][0], SHOP_ORDERS, order_rows(part), i)
        first = update_daily_sales(spark, *args)
        assert 0 < first.count() < len(_daily(files))
        for i in range(len(early), len(files)):
            land(folders[1][0], ORDER_LINES, files[i], i)
        for i in range(len(late), len(ORDERS)):
            land(folders[0][0], SHOP_ORDERS, order_rows(ORDERS[i]), i)
        assert _rows(update_daily_sales(spark, *args, files_per_batch=3)) == _daily(files)
