"""Model quality metrics as distributed aggregations.

Scores are first grouped by distinct value (ties share one threshold), and
cumulative counts come from the range-partitioned running totals, so no
metric sorts all predictions in one task or collects them to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.ranking import running_totals


def _score_groups(df: DataFrame, label: str, score: str) -> DataFrame:
    return df.groupBy(F.col(score).alias("_s")).agg(
        F.sum(F.col(label).cast("long")).alias("tp"),
        F.sum((1 - F.col(label)).cast("long")).alias("fp"),
        F.count("*").cast("long").alias("n"))


def binary_metrics(df: DataFrame, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """One row: points, positive_rate, pr_auc (average precision), roc_auc,
    precision, recall and f1 at ``threshold``.

    Average precision is the sum over distinct scores, from high to low, of
    (recall gain) x (precision at that score).  ROC-AUC is the rank-sum
    statistic with tied scores given their mean rank.
    """
    groups = _score_groups(df, label, score)
    desc = running_totals(groups, [F.col("_s").desc()], ["tp", "fp"])
    asc = running_totals(groups.select("_s", "tp", "n"), [F.col("_s").asc()], ["n"])
    ap = desc.agg((F.sum(F.col("tp") * F.col("running_tp")
                         / (F.col("running_tp") + F.col("running_fp")))).alias("_ap_sum"))
    ranks = asc.agg(F.sum(F.col("tp") * (F.col("running_n") - F.col("n")
                                         + (F.col("n") + 1) / 2.0)).alias("_rank_sum"))
    pred = F.col(score) >= threshold
    pos = F.col(label) == 1
    counts = df.agg(F.count("*").alias("points"),
                    F.sum(pos.cast("long")).alias("_p"),
                    F.sum((pred & pos).cast("long")).alias("_tp"),
                    F.sum(pred.cast("long")).alias("_pp"))
    one = counts.crossJoin(ap).crossJoin(ranks)
    p, neg = F.col("_p"), F.col("points") - F.col("_p")
    precision = F.col("_tp") / F.nullif(F.col("_pp"), F.lit(0))
    recall = F.col("_tp") / F.nullif(p, F.lit(0))
    return one.select(
        F.col("points").cast("long").alias("points"),
        (p / F.col("points")).alias("positive_rate"),
        (F.col("_ap_sum") / F.nullif(p, F.lit(0))).alias("pr_auc"),
        ((F.col("_rank_sum") - p * (p + 1) / 2.0) / F.nullif(p * neg, F.lit(0))).alias("roc_auc"),
        precision.alias("precision"), recall.alias("recall"),
        (2 * precision * recall / F.nullif(precision + recall, F.lit(0))).alias("f1"))


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: points, mae, rmse, r2 (1 - SSE/SST, NULL when SST is 0)."""
    err = F.col(prediction) - F.col(label)
    one = df.agg(F.count("*").alias("points"), F.avg(F.abs(err)).alias("mae"),
                 F.avg(err * err).alias("_mse"), F.sum(err * err).alias("_sse"),
                 F.avg(label).alias("_mean"))
    sst = (df.crossJoin(one.select("_mean"))
           .agg(F.sum((F.col(label) - F.col("_mean")) ** 2).alias("_sst")))
    return one.crossJoin(sst).select(
        F.col("points").cast("long").alias("points"), "mae", F.sqrt("_mse").alias("rmse"),
        (1 - F.col("_sse") / F.nullif(F.col("_sst"), F.lit(0.0))).alias("r2"))
