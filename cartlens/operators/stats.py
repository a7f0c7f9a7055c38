"""Whole-table statistics attached to rows without a one-partition window.

Totals, maxima and medians are computed as one-row aggregates (partial
aggregation on every partition, one tiny merge) and attached to the rows
with a broadcast cross join of that single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from cartlens.operators.joins import bounded_broadcast


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row."""
    return df.crossJoin(bounded_broadcast(one_row, 1))


def with_share(df: DataFrame, count_col: str, out_col: str = "percent",
               total: Column | None = None) -> DataFrame:
    """``out_col`` = 100 * count / sum(count) over all rows of ``df``."""
    tot = df.agg((total if total is not None else F.sum(count_col)).alias("_total"))
    return (attach(df, tot)
            .withColumn(out_col, F.lit(100.0) * F.col(count_col).cast("double")
                        / F.nullif(F.col("_total").cast("double"), F.lit(0.0)))
            .drop("_total"))


def exact_median(c) -> Column:
    """Exact median; for an even count the mean of the two middle values.

    Spark's percentile keeps a value -> count map per partial buffer, so the
    state grows with the number of distinct values, not with rows.
    """
    return F.percentile(c, F.lit(0.5))


def min_max_scale(df: DataFrame, cols: list[str], suffix: str = "_scaled",
                  constant: float = 0.5) -> DataFrame:
    """Scale columns to [0, 1] over all rows; ``constant`` when max == min."""
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    out = attach(df, df.agg(*aggs))
    for c in cols:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        out = out.withColumn(
            f"{c}{suffix}",
            F.when(hi == lo, F.lit(constant))
            .otherwise((F.col(c) - lo).cast("double") / (hi - lo).cast("double")))
    return out.drop(*[f"_min_{c}" for c in cols], *[f"_max_{c}" for c in cols])


def exact_quantiles(df: DataFrame, c: str, qs: dict[str, float]) -> DataFrame:
    """One row of exact quantiles of column ``c`` (NULLs skipped), linear interpolation.

    The values are numbered 1..n in sorted order with the distributed
    row numbering, and only the rows at the needed positions are kept, so no
    task holds all values.  Matches ``percentile`` / ``quantile_cont``.
    """
    from cartlens.operators.ranking import global_row_number
    values = df.select(F.col(c).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    numbered = global_row_number(values, [F.col("_v").asc()], "_i")
    n = numbered.agg(F.count("*").alias("_n"))
    wanted = [(name, F.lit(1.0) + F.lit(q) * (F.col("_n") - 1)) for name, q in qs.items()]
    picks = attach(numbered, n)
    aggs = []
    for name, pos in wanted:
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.max(F.when(F.col("_i") == lo, F.col("_v"))).alias(f"_lo_{name}"),
                 F.max(F.when(F.col("_i") == hi, F.col("_v"))).alias(f"_hi_{name}"),
                 F.max(pos - lo).alias(f"_fr_{name}")]
    one = picks.agg(*aggs)
    return one.select(*[
        (F.col(f"_lo_{name}") + F.col(f"_fr_{name}") * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}")))
        .alias(name) for name in qs])
