"""Data folders, rows from DuckDB and row comparison for the tests."""

import datetime
import math
import os

LANDED_TABLES = ["shop_orders", "prior_lines", "train_lines", "products", "aisles", "departments"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(sql: str, root: str):
    """Run SQL on DuckDB with the landed tables of ``root`` as views."""
    import duckdb
    con = duckdb.connect()
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_df, cols, rows, tol=1e-6):
    """Compare a Spark frame with rows of another engine as multisets."""
    names = spark_df.columns
    missing = [c for c in names if c not in cols]
    assert not missing, f"reference lacks columns {missing}"
    idx = [cols.index(c) for c in names]
    ref = [tuple(_norm(r[i]) for i in idx) for r in rows]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    assert len(got) == len(ref), f"row count {len(got)} != {len(ref)}"

    def key(t):
        return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in t)
    got.sort(key=key)
    ref.sort(key=key)
    for g, r in zip(got, ref):
        assert all(_close(a, b, tol) for a, b in zip(g, r)), f"{g} != {r}"
