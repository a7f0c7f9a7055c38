"""Column expressions shared by the jobs (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num, den) -> Column:
    """num / den as double, NULL when den is 0 or NULL (ANSI-safe)."""
    return col(num).cast("double") / F.nullif(col(den).cast("double"), F.lit(0.0))


def percent(num, den) -> Column:
    """100 * num / den as double, NULL when den is 0."""
    return F.lit(100.0) * safe_div(num, den)


def clip(c, lo=None, hi=None) -> Column:
    out = col(c)
    if lo is not None:
        out = F.greatest(out, F.lit(float(lo)))
    if hi is not None:
        out = F.least(out, F.lit(float(hi)))
    return out


def share_reordered(reordered="reordered") -> Column:
    """Share (0..1) of rows whose reorder flag is 1; invalid flags count as 0."""
    return F.avg(F.when(col(reordered) == 1, 1.0).otherwise(0.0))


def count_reordered(reordered="reordered") -> Column:
    return F.sum(F.when(col(reordered) == 1, 1).otherwise(0)).cast("long")


def band(c, edges: list[tuple[float, str]], last: str) -> Column:
    """Label by the first upper bound (inclusive) the value does not exceed.

    NULL values fall to ``last``.
    """
    expr = None
    for upper, label in edges:
        cond = col(c) <= F.lit(upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(last)


# Order-count bands of a customer (highest order number).
ORDER_BANDS = [(5, "1-5"), (10, "6-10"), (20, "11-20"), (30, "21-30")]
ORDER_BAND_LAST = "31+"

# Cart-position bands of an item or of a product's mean position.
CART_BANDS = [(3, "1-3"), (5, "4-5"), (10, "6-10"), (20, "11-20")]
CART_BAND_LAST = "21+"


def order_band(c="total_orders") -> Column:
    return band(c, ORDER_BANDS, ORDER_BAND_LAST)


def cart_band(c) -> Column:
    return band(c, CART_BANDS, CART_BAND_LAST)


def customer_hash_bucket(user_id="user_id", buckets: int = 100) -> Column:
    """Portable multiplicative hash of a customer id, in 0..buckets-1.

    floor(((id mod 2^31) * 2654435761) / 65536) mod buckets, in 64-bit
    integers, so any SQL engine reproduces the same split.
    """
    h = F.pmod(col(user_id).cast("long"), F.lit(2147483648)) * F.lit(2654435761)
    # h is non-negative, so floor(h / 65536) is an exact right shift by 16.
    return F.pmod(F.shiftright(h, 16), F.lit(buckets)).cast("int")


def utc_month(c) -> Column:
    """First day of the UTC month of a timestamp, whatever the session's time zone."""
    return F.trunc(utc_day(c), "month")


def utc_day(c) -> Column:
    """UTC date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(col(c)) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def bool_to_int(c) -> Column:
    return F.when(col(c), 1).otherwise(0)
