"""Model fitting helpers on Spark ML: leakage gate, boosted trees, selection.

Every fit goes through ``check_no_leakage`` first: no target column and no
column derived from the next order may be a feature.  Models are Spark ML
estimators (distributed training on the executors); scores are read back as
plain double columns, so everything downstream stays a DataFrame.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial
from multiprocessing.pool import ThreadPool
from threading import BoundedSemaphore

from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from cartlens.operators.evaluation import binary_metrics, regression_metrics
from cartlens.operators.joins import bounded_broadcast
from cartlens.sources.sinks import complete_run, new_run_path, newest_run

ROWS_PER_TASK = 100_000
# Fits that run side by side; each keeps its rows in executor memory.
FITS_AT_ONCE = 3
_fitting = BoundedSemaphore(FITS_AT_ONCE)


def at_once(jobs: list[Callable]) -> list:
    """The results of independent jobs, in order, each job run from its own thread.

    A boosted tree is a chain of short Spark jobs, one a level, and between them cores
    stand idle; other fits fill them.
    """
    if len(jobs) < 2:
        return [job() for job in jobs]
    run = inheritable_thread_target(SparkSession.active())(lambda job: job())
    with ThreadPool(len(jobs)) as pool:
        return pool.map(run, jobs, chunksize=1)


def check_no_leakage(features: list[str], forbidden: list[str]) -> None:
    """Raise when a feature is a target or comes from the predicted order."""
    bad = sorted(set(features) & set(forbidden)
                 | {f for f in features if f.startswith("next_")})
    if bad:
        raise ValueError(f"leakage: features hold target columns {bad}")


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """Pack feature columns into one vector; a missing value becomes 0."""
    cast = df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"_f_{c}")
                            for c in features])
    return VectorAssembler(inputCols=[f"_f_{c}" for c in features], outputCol=out,
                           handleInvalid="keep").transform(cast).drop(
        *[f"_f_{c}" for c in features])


def fit_gbt(train: DataFrame, features: list[str], label: str, kind: str, params: dict,
            weight: str | None = None, seed: int = 42):
    """Fit a boosted-tree classifier (``kind='classifier'``) or regressor."""
    est_cls = GBTClassifier if kind == "classifier" else GBTRegressor
    est = est_cls(featuresCol="features", labelCol=label, seed=seed, **params)
    if weight:
        est = est.setWeightCol(weight)
    used = [label] + ([weight] if weight else [])
    with _fitting:
        # Bins and statistics are found in passes of their own before the first tree.
        data = (assemble(repeatable_layout(train, features + used), features)
                .select("features", F.col(label).cast("double").alias(label), *used[1:])
                .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            return est.fit(data)
        finally:
            data.unpersist()


def repeatable_layout(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows hash-partitioned and sorted on ``cols``, so their layout depends on values only.

    Subsampled trees draw rows per partition in row order, and after a
    shuffle both depend on the plan and on task timing; with this layout the
    same rows give the same model on every run.  Every level of every tree is a pass
    over all partitions, so their number follows from the rows (``df`` is counted for it):
    with many small ones, starting tasks would take longer than the passes.
    """
    n = max(1, -(-df.count() // ROWS_PER_TASK))
    return df.repartition(n, *cols).sortWithinPartitions(*cols)


def score(model, df: DataFrame, features: list[str], out: str, kind: str) -> DataFrame:
    """Add the model's score as ``out`` (positive-class probability for classifiers)."""
    scored = model.transform(assemble(df, features))
    if kind == "classifier":
        value = vector_to_array(F.col("probability"))[1]
    else:
        value = F.col("prediction")
    drop = [c for c in ("features", "rawPrediction", "probability", "prediction")
            if c in scored.columns]
    # Compute under a private name first: ``out`` may equal a model column.
    return (scored.withColumn("_score_value", value.cast("double")).drop(*drop)
            .withColumnRenamed("_score_value", out))


def select_config(train: DataFrame, selection: DataFrame, features: list[str], label: str,
                  kind: str, configs: list[dict], weight: str | None = None) -> dict:
    """Fit every config on ``train``; return the best on ``selection``.

    Classifiers are ranked by average precision (higher wins), regressors by
    MAE (lower wins); ties keep the earlier config.
    """
    def value_of(params: dict) -> float:
        scored = score(fit_gbt(train, features, label, kind, params, weight), selection, features, "_score", kind)
        if kind == "classifier":
            return binary_metrics(scored, label, "_score").first()["pr_auc"] or 0.0
        return regression_metrics(scored, label, "_score").first()["mae"]

    best, best_value = None, None
    for params, value in zip(configs, at_once([partial(value_of, params) for params in configs])):
        if best_value is None or (value > best_value if kind == "classifier" else value < best_value):
            best, best_value = params, value
    return best


def class_balance_weight(df: DataFrame, label: str, out: str = "_weight") -> DataFrame:
    """Balanced class weights n / (2 n_class), so both classes weigh n / 2."""
    counts = df.agg(F.sum(F.col(label).cast("double")).alias("_pos"),
                    F.count("*").cast("double").alias("_all"))
    pos, all_ = F.col("_pos"), F.col("_all")
    w = F.when(F.col(label) == 1, all_ / (2 * pos)).otherwise(all_ / (2 * (all_ - pos)))
    return df.crossJoin(bounded_broadcast(counts, 1)).withColumn(out, w).drop("_pos", "_all")


def fit_logistic(train: DataFrame, features: list[str], label: str, weight: str,
                 strength: float = 1.0, max_iter: int = 200):
    """Standardised, weighted logistic regression with L2 strength ``strength``.

    With ``strength`` C the penalty is ||w||^2 / 2 against C x the weighted
    log loss; Spark averages the loss over the total weight W, so its
    ``regParam`` is 1 / (C W).  The scaler is fitted on the training rows only.
    """
    data = assemble(train, features, "raw").withColumn(label, F.col(label).cast("double"))
    total = data.agg(F.sum(weight)).first()[0] or 1.0
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                            withStd=True).fit(data)
    lr = LogisticRegression(featuresCol="features", labelCol=label, weightCol=weight,
                            maxIter=max_iter, regParam=1.0 / (strength * total),
                            elasticNetParam=0.0, standardization=False)
    return scaler, lr.fit(scaler.transform(data))


def score_logistic(scaler, model, df: DataFrame, features: list[str], out: str) -> DataFrame:
    scored = model.transform(scaler.transform(assemble(df, features, "raw")))
    return (scored.withColumn("_score_value", vector_to_array(F.col("probability"))[1])
            .drop("raw", "features", "rawPrediction", "probability", "prediction")
            .withColumnRenamed("_score_value", out))


def save_model(model, features: list[str], name: str, output: str | None = None) -> str:
    """Save a fitted boosted-tree model with the features it reads, as a new run of ``name``."""
    spark = SparkSession.active()
    path = new_run_path(spark, name, output)
    kind = "classifier" if isinstance(model, GBTClassificationModel) else "regressor"
    model.save(f"{path}/model")
    about = json.dumps({"kind": kind, "features": features})
    spark.createDataFrame([(about,)], "value string").coalesce(1).write.text(f"{path}/about")
    complete_run(spark, path)
    return path


def load_model(name: str, features: list[str], output: str | None = None):
    """The newest saved model of ``name``; raises if it was fitted on other features."""
    spark = SparkSession.active()
    path = newest_run(spark, name, output)
    about = json.loads(spark.read.text(f"{path}/about").first()[0])
    if about["features"] != features:
        changed = sorted(set(about["features"]) ^ set(features)) or "their order"
        raise ValueError(f"{path} was fitted on other features: {changed}")
    kinds = {"classifier": GBTClassificationModel, "regressor": GBTRegressionModel}
    return kinds[about["kind"]].load(f"{path}/model")
