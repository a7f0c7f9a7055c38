"""Next-basket product ranking: datasets, rankers, evaluation and recommendations.

Train customers (whose last order has known items) give a labelled table:
their hybrid candidates with 17 history features and target = 1 when the
product is in the train order.  Customers whose last order is a test order
get the same candidates and features for scoring.  Rankers are Spark ML
estimators; top-K quality is computed per customer with windows partitioned
by user_id (a customer's candidates are a bounded list) and then averaged.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import customer_hash_bucket, percent
from cartlens.operators.evaluation import binary_metrics
from cartlens.operators.learn import (at_once, check_no_leakage, class_balance_weight, fit_gbt,
                                      fit_logistic, save_model, score, score_logistic)
from cartlens.operators.ranking import global_row_number
from cartlens.operators.topk import top_k, top_k_per_group
from cartlens.plans.features import (RANKING_FEATURES, customer_facts, customer_product_frame, history_of,
                                     product_facts, ranking_features, test_customers, train_customers,
                                     with_product_facts, with_targets)
from cartlens.session import materialize
from cartlens.sources import ShopData, shop_data
from cartlens.sources.sinks import write_parquet
from cartlens.operators.joins import bounded_broadcast

KS = (5, 10, 20)
VALID_BUCKETS = 20
NEGATIVE_RATIO = 5
SEED = 42
HASH_RANGE_BITS = 10
POPULARITY_SCORE = "product_purchase_count"
# Facts of so many products take some 20 MB in each executor.
BROADCAST_PRODUCTS = 100_000

# Boosted ranker: deep trees with large leaves.  The number of trees was chosen by
# recall@10 on customers set apart from the train split; more trees did worse.
BOOSTED_PARAMS = {"maxIter": 70, "maxDepth": 6, "stepSize": 0.05, "subsamplingRate": 0.8,
                  "featureSubsetStrategy": "0.8", "minInstancesPerNode": 300}

# Settings compared by the tuning job: name -> Spark ML GBT parameters.
TUNING_CONFIGS = {
    "shallow_fast": {"maxIter": 60, "maxDepth": 4, "stepSize": 0.1, "subsamplingRate": 0.8,
                     "featureSubsetStrategy": "0.8"},
    "baseline": BOOSTED_PARAMS,
    "deeper": {"maxIter": 80, "maxDepth": 8, "stepSize": 0.05, "subsamplingRate": 0.8,
               "featureSubsetStrategy": "0.8"},
    "slow_learner": {"maxIter": 150, "maxDepth": 6, "stepSize": 0.03, "subsamplingRate": 0.8,
                     "featureSubsetStrategy": "0.8"},
    "regularised": {"maxIter": 100, "maxDepth": 5, "stepSize": 0.05, "subsamplingRate": 0.7,
                    "featureSubsetStrategy": "0.7", "minInstancesPerNode": 20},
}

FORBIDDEN = ["target", "is_target", "previously_bought"]


# ---- datasets ---------------------------------------------------------------

def featured_candidates(data: ShopData, customers: DataFrame, popularity: DataFrame, k: int = 100, d: int = 3,
                        p: int = 15) -> DataFrame:
    """The customers' hybrid candidates with the ranking features.

    The same pairs as ``candidates.hybrid_frame``.  Facts on products and on customers are
    computed once; the top lists follow from them, and what is known of a pair
    travels with it.
    """
    history = history_of(data, customers)
    products = materialize(product_facts(data, popularity))
    people = materialize(customer_facts(data, history))
    sold = products.where("product_purchase_count > 0")
    order = [F.col("product_purchase_count").desc(), F.col("product_id").asc()]
    best = top_k(sold, order, k).select("product_id")
    n_departments = data.departments.count()
    best_of = top_k_per_group(sold.where("department_id is not null"), ["department_id"], order, p)
    lists = materialize(best.withColumn("department_id", F.lit(None).cast("long"))
                        .unionByName(best_of.select("product_id", "department_id")))
    n_listed = k + n_departments * p
    about = products.select("product_id", F.struct(*[c for c in products.columns if c != "product_id"]).alias("about"))
    listed = about.join(bounded_broadcast(lists.select("product_id").distinct(), n_listed), "product_id", "left_semi")
    lists = materialize(lists.join(listed, "product_id", "left"))
    own = F.struct(*RANKING_FEATURES[:7])
    # Purchases are dealt out by customer before they are summed up, and stay there if the catalogue can be broadcast.
    purchases = customer_product_frame(data.by_customer(history)).select("user_id", "product_id", own.alias("own"))
    if products.count() <= BROADCAST_PRODUCTS:
        bought = purchases.join(F.broadcast(about), "product_id", "left")
    else:
        bought = data.by_customer(with_product_facts(purchases, about, listed, n_listed))
    # Lists are opened where the customer's purchases lie, so their many rows are never shuffled.
    for_all = data.by_customer(customers).crossJoin(
        bounded_broadcast(lists.where("department_id is null").select("product_id", "about"), k))
    tastes = people.select("user_id", F.explode(F.slice("departments", 1, d)).alias("t")).select(
        "user_id", "t.department_id")
    by_taste = data.by_customer(tastes).join(bounded_broadcast(lists, n_listed), "department_id").select(
        "user_id", "product_id", "about")
    none = F.lit(None).cast(bought.schema["own"].dataType)
    pairs = (bought.select("user_id", "product_id", "own", "about").unionByName(for_all.withColumn("own", none)).unionByName(by_taste.withColumn("own", none))
             .groupBy("user_id", "product_id").agg(F.max("own").alias("own"), F.max("about").alias("about")))
    return ranking_features(pairs, data.by_customer(people))


def ranking_frame(data: ShopData, popularity: DataFrame | None = None) -> DataFrame:
    """Train customers' hybrid candidates, 17 features and the 0/1 target.

    Product popularity comes from the ``popularity`` items, by default the
    prior items of the train customers.
    """
    data.keep_history()
    customers = train_customers(data)
    popularity = history_of(data, customers) if popularity is None else popularity
    rows = featured_candidates(data, customers, popularity)
    return with_targets(data, rows).withColumn("target", F.col("is_target").cast("int")).drop("is_target")


def check_ranking_rows(rows: DataFrame) -> dict:
    """No NULL feature, unique (user_id, product_id), target in 0/1; raises otherwise."""
    dup = (rows.groupBy("user_id", "product_id").count().where(F.col("count") > 1)
           .agg(F.count("*").alias("duplicate_keys")))
    one = rows.agg(
        F.count("*").alias("rows"),
        F.count(F.when(~F.col("target").isin(0, 1) | F.col("target").isNull(), True))
        .alias("bad_targets"),
        *[F.count(F.when(F.col(c).isNull(), True)).alias(f"null_{c}") for c in RANKING_FEATURES])
    report = dup.crossJoin(one).first().asDict()
    if report["duplicate_keys"] or report["bad_targets"] or any(
            report[f"null_{c}"] for c in RANKING_FEATURES):
        raise ValueError(f"ranking rows failed checks: {report}")
    return report


def ranking_dataset(spark, source, output: str | None = None) -> DataFrame:
    """Labelled ranking table of train customers; written and checked."""
    written = write_parquet(ranking_frame(shop_data(spark, source)), "ranking_dataset", output)
    check_ranking_rows(written)
    return written


def inference_frame(data: ShopData) -> DataFrame:
    """Candidates and features of customers whose last order is a test order.

    Product popularity here is over all prior orders (the whole history known
    at scoring time).
    """
    data.keep_history()
    customers = test_customers(data)
    return featured_candidates(data, customers, history_of(data))


def inference_dataset(spark, source) -> DataFrame:
    """Candidates and the 17 features of test customers, ready for scoring."""
    return inference_frame(shop_data(spark, source))


def with_split(rows: DataFrame) -> DataFrame:
    """split = 'valid' for about 20% of customers by a portable hash, else 'train'."""
    return rows.withColumn("split", F.when(customer_hash_bucket("user_id") < VALID_BUCKETS,
                                           "valid").otherwise("train"))


def customer_split(spark, source) -> DataFrame:
    """Deterministic customer-level 80/20 split of the ranking rows."""
    rows = ranking_frame(shop_data(spark, source))
    return with_split(rows).select("user_id", "product_id", "target", "split")


def downsample_negatives(rows: DataFrame, ratio: int = NEGATIVE_RATIO,
                         seed: int = SEED) -> DataFrame:
    """All positives plus min(ratio x positives, negatives) seeded negatives.

    The first negatives by a seeded hash of their key are taken.  Counts of hash
    ranges tell where the cut falls; only the rows of that range are sorted and
    numbered.  The choice is exact and repeatable.  ``rows`` is read several times.
    """
    hashed = rows.withColumn("_h", F.xxhash64(F.lit(seed), "user_id", "product_id"))
    part = F.shiftright("_h", 64 - HASH_RANGE_BITS)
    counts = {(target, at): n for target, at, n in
              hashed.groupBy("target", part.alias("at")).count().collect()}  # two rows a range
    left = ratio * sum(n for (target, _), n in counts.items() if target == 1)
    cut = None
    for at, n in sorted((at, n) for (target, at), n in counts.items() if target == 0):
        cut = at
        if n >= left:
            break
        left -= n
    negatives = hashed.where(F.col("target") == 0)
    kept = rows.where(F.col("target") == 1)
    if cut is not None:
        order = [F.col("_h").asc(), F.col("user_id").asc(), F.col("product_id").asc()]
        last = global_row_number(negatives.where(part == cut), order, "_i").where(F.col("_i") <= left).drop("_i")
        kept = kept.unionByName(negatives.where(part < cut).unionByName(last).drop("_h"))
    return kept


def _split_rows(data: ShopData) -> DataFrame:
    """Ranking rows with split, computed once per job (models scan them often)."""
    return materialize(with_split(ranking_frame(data)))


def negative_downsampling(spark, source, ratio: int = NEGATIVE_RATIO,
                          seed: int = SEED) -> DataFrame:
    """Ranker training rows: every positive of the train split plus seeded negatives."""
    rows = _split_rows(shop_data(spark, source)).where(F.col("split") == "train")
    return downsample_negatives(rows, ratio, seed).select("user_id", "product_id", "target")


# ---- rankers ----------------------------------------------------------------

def fit_logistic_ranker(rows: DataFrame):
    check_no_leakage(RANKING_FEATURES, FORBIDDEN)
    train = class_balance_weight(rows.where(F.col("split") == "train"), "target", "_w")
    return fit_logistic(train, RANKING_FEATURES, "target", "_w", strength=1.0)


def logistic_ranker(spark, source) -> DataFrame:
    """Class-balanced logistic regression on standardised features: coefficients by |value|."""
    scaler, model = fit_logistic_ranker(_split_rows(shop_data(spark, source)))
    coef = [float(x) for x in model.coefficients]
    table = spark.createDataFrame(list(zip(RANKING_FEATURES, coef)),
                                  "feature string, coefficient double")
    # One row per feature (17 rows): the window orders only those.
    w = Window.orderBy(F.abs("coefficient").desc(), F.col("feature").asc())
    return table.withColumn("abs_rank", F.row_number().over(w).cast("int"))


def boosted_training_rows(rows: DataFrame) -> DataFrame:
    """The thinned train split, computed once for all fits on it."""
    return materialize(downsample_negatives(rows.where(F.col("split") == "train")))


def fit_boosted_ranker(training_rows: DataFrame, params: dict | None = None):
    check_no_leakage(RANKING_FEATURES, FORBIDDEN)
    return fit_gbt(training_rows, RANKING_FEATURES, "target", "classifier", params or BOOSTED_PARAMS)


def boosted_ranker(spark, source) -> DataFrame:
    """Boosted-tree ranker on down-sampled rows: feature importances, ranked."""
    rows = _split_rows(shop_data(spark, source))
    return feature_importances(spark, fit_boosted_ranker(boosted_training_rows(rows)))


def feature_importances(spark, model) -> DataFrame:
    """The ranking features by their importance to a boosted ranker; shares of 1."""
    imp = model.featureImportances.toArray()
    total = float(sum(imp)) or 1.0
    table = spark.createDataFrame([(f, float(v) / total) for f, v in zip(RANKING_FEATURES, imp)],
                                  "feature string, importance double")
    # One row per feature (17 rows): the window orders only those.
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return table.withColumn("importance_rank", F.row_number().over(w).cast("int"))


# ---- evaluation ---------------------------------------------------------------

def _ideal_dcg(n: Column, k: int) -> Column:
    """Sum of 1/log2(i+1) for i = 1..min(n, k), from a k-entry lookup."""
    table = [sum(1.0 / math.log2(i + 1) for i in range(1, j + 1)) for j in range(1, k + 1)]
    return F.element_at(F.array(*[F.lit(v) for v in table]), F.least(n, F.lit(k)).cast("int"))


def topk_metrics(scored: DataFrame, score_col: str, ks=KS) -> DataFrame:
    """Mean precision, recall, MAP and NDCG at each k over customers with a positive.

    Candidates are ranked per customer by score descending, product_id
    ascending.
    """
    w = Window.partitionBy("user_id").orderBy(F.col(score_col).desc(), F.col("product_id").asc())
    kmax = max(ks)
    ranked = (scored.select("user_id", "product_id", "target", score_col)
              .withColumn("_pos", F.sum("target").over(Window.partitionBy("user_id")))
              .where(F.col("_pos") > 0)
              .withColumn("_i", F.row_number().over(w))
              .where(F.col("_i") <= kmax)
              .withColumn("_hits", F.sum("target").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    hit = F.col("target") == 1
    per_user = ranked.groupBy("user_id", "_pos").agg(*[
        agg for k in ks for agg in (
            F.count(F.when(hit & (F.col("_i") <= k), True)).alias(f"h{k}"),
            F.sum(F.when(hit & (F.col("_i") <= k), F.col("_hits") / F.col("_i"))).alias(f"ap{k}"),
            F.sum(F.when(hit & (F.col("_i") <= k), 1.0 / F.log2(F.col("_i") + 1.0)))
            .alias(f"dcg{k}"))])
    means = per_user.agg(*[
        agg for k in ks for agg in (
            F.avg(F.col(f"h{k}") / k).alias(f"p{k}"),
            F.avg(F.col(f"h{k}") / F.col("_pos")).alias(f"r{k}"),
            F.avg(F.coalesce(F.col(f"ap{k}"), F.lit(0.0)) / F.least("_pos", F.lit(k)))
            .alias(f"m{k}"),
            F.avg(F.coalesce(F.col(f"dcg{k}"), F.lit(0.0)) / _ideal_dcg(F.col("_pos"), k))
            .alias(f"n{k}"))])
    return means.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(f"p{k}").alias("precision_at_k"),
                 F.col(f"r{k}").alias("recall_at_k"), F.col(f"m{k}").alias("map_at_k"),
                 F.col(f"n{k}").alias("ndcg_at_k")) for k in ks])).alias("_m")).select("_m.*")


def ranking_report(scored: DataFrame, score_col: str, ks=KS) -> DataFrame:
    """Top-k rows per k plus a k = 0 row with average precision and ROC-AUC."""
    top = topk_metrics(scored, score_col, ks).select(
        F.col("k").cast("int").alias("k"), "precision_at_k", "recall_at_k", "map_at_k",
        "ndcg_at_k", F.lit(None).cast("double").alias("average_precision"),
        F.lit(None).cast("double").alias("roc_auc"))
    overall = binary_metrics(scored, "target", score_col).select(
        F.lit(0).alias("k"), *[F.lit(None).cast("double").alias(c) for c in
                               ("precision_at_k", "recall_at_k", "map_at_k", "ndcg_at_k")],
        F.col("pr_auc").alias("average_precision"), "roc_auc")
    return top.unionByName(overall)


def popularity_ranking_metrics(spark, source) -> DataFrame:
    """Quality of ranking validation candidates by product purchase count."""
    rows = with_split(ranking_frame(shop_data(spark, source))).where(F.col("split") == "valid")
    scored = rows.select("user_id", "product_id", "target",
                         F.col(POPULARITY_SCORE).cast("double").alias("_score"))
    # The metrics read the rows several times: compute them once.
    return ranking_report(materialize(scored), "_score")


def _scored_validation(rows: DataFrame, gbt=None) -> dict[str, DataFrame]:
    """Validation candidates scored by each ranker; ``gbt`` is a boosted one fitted before, if any."""
    valid = rows.where(F.col("split") == "valid")
    scaler, lr = fit_logistic_ranker(rows)
    gbt = gbt or fit_boosted_ranker(boosted_training_rows(rows))
    return {
        "popularity": valid.withColumn("_score", F.col(POPULARITY_SCORE).cast("double")),
        "logistic": score_logistic(scaler, lr, valid, RANKING_FEATURES, "_score"),
        "boosted": score(gbt, valid, RANKING_FEATURES, "_score", "classifier"),
    }


def model_comparison(spark, source) -> DataFrame:
    """Popularity, logistic and boosted rankers per k and metric, with improvement."""
    return compare_rankers(_scored_validation(_split_rows(shop_data(spark, source))))


def compare_rankers(scored: dict[str, DataFrame]) -> DataFrame:
    """Metrics of each scored frame per k, and their improvement over the popularity order."""
    longs = []
    for name, df in scored.items():
        m = topk_metrics(df, "_score")
        longs.append(m.select(F.lit(name).alias("model"), F.col("k").cast("int").alias("k"),
                              F.explode(F.array(*[
                                  F.struct(F.lit(metric).alias("metric"),
                                           F.col(f"{metric}_at_k").alias("value"))
                                  for metric in ("precision", "recall", "map", "ndcg")]))
                              .alias("_v")).select("model", "k", "_v.metric", "_v.value"))
    allm = longs[0].unionByName(longs[1]).unionByName(longs[2])
    base = (allm.where(F.col("model") == "popularity")
            .select("k", "metric", F.col("value").alias("_base")))
    improvement = F.col("value") - F.col("_base")
    return (allm.join(base, ["k", "metric"])
            .select("model", "k", "metric", "value", improvement.alias("improvement"),
                    percent(improvement, "_base").alias("relative_improvement")))


def ranker_tuning(spark, source, configs: dict | None = None) -> DataFrame:
    """Boosted-tree settings on the validation split, best first by PR-AUC, recall@10, @20."""
    configs = configs or TUNING_CONFIGS
    rows = _split_rows(shop_data(spark, source))
    valid = rows.where(F.col("split") == "valid")
    training_rows = boosted_training_rows(rows)
    results = []
    models = at_once([partial(fit_boosted_ranker, training_rows, params) for params in configs.values()])
    for (name, params), model in zip(configs.items(), models):
        scored = score(model, valid, RANKING_FEATURES, "_score", "classifier")
        overall = binary_metrics(scored, "target", "_score").select("pr_auc", "roc_auc")
        top = topk_metrics(scored, "_score", (10, 20)).groupBy().pivot("k", [10, 20]).agg(
            F.first("recall_at_k"))
        results.append(overall.crossJoin(top).select(
            F.lit(name).alias("setting"), F.lit(int(params["maxIter"])).alias("trees"),
            F.lit(int(params["maxDepth"])).alias("max_depth"),
            F.lit(float(params["stepSize"])).alias("learning_rate"), "pr_auc", "roc_auc",
            F.col("10").alias("recall_at_10"), F.col("20").alias("recall_at_20")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    # One row per setting: the window orders only those.
    w = Window.orderBy(F.col("pr_auc").desc(), F.col("recall_at_10").desc(),
                       F.col("recall_at_20").desc(), F.col("setting").asc())
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def positive_rate_diagnostics(spark, source) -> DataFrame:
    """Positive rate of ranking rows by the customer's previous purchases of the product."""
    rows = ranking_frame(shop_data(spark, source))
    per_user = (rows.groupBy("previous_purchases", "user_id")
                .agg(F.count("*").alias("n"), F.sum("target").alias("t")))
    return per_user.groupBy("previous_purchases").agg(
        F.sum("n").cast("long").alias("rows"), F.sum("t").cast("long").alias("positives"),
        (F.sum("t") / F.sum("n")).cast("double").alias("positive_rate"),
        F.count("*").cast("long").alias("customers"))


# Upper bounds of the customer's reorder rate of a product, each exclusive.
REORDER_BANDS = [(0.25, "1-24%"), (0.50, "25-49%"), (0.75, "50-74%")]


def ranking_label_breakdown(spark, source) -> DataFrame:
    """Positive rate of the ranking rows in all and by the customer's reorder rate of the product."""
    rate = F.col("customer_product_reorder_rate")
    band = F.when(rate == 0, "0%")
    for upper, label in REORDER_BANDS:
        band = band.when(rate < upper, label)
    per_user = (ranking_frame(shop_data(spark, source))
                .select("user_id", "target", F.explode(F.array(F.lit("all"), band.otherwise("75%+"))).alias("reorder_band"))
                .groupBy("reorder_band", "user_id").agg(F.count("*").alias("n"), F.sum("target").alias("t")))
    own = F.col("t") / F.col("n")
    return per_user.groupBy("reorder_band").agg(
        F.sum("n").alias("ranking_rows"), F.sum("t").alias("positives"), (F.sum("t") / F.sum("n")).alias("positive_rate"),
        F.count("*").alias("customers"), F.avg(own).alias("avg_customer_rate"), F.min(own).alias("min_customer_rate"),
        F.max(own).alias("max_customer_rate"))


def ranking_feature_ranges(spark, source) -> DataFrame:
    """Range of each ranking feature, and its mean among bought and not bought candidates."""
    def figures(f: str) -> Column:
        x = F.col(f).cast("double")
        return F.struct(F.lit(f).alias("feature"), F.min(x).alias("min_value"), F.max(x).alias("max_value"),
                        F.avg(F.when(F.col("target") == 1, x)).alias("mean_positive"),
                        F.avg(F.when(F.col("target") == 0, x)).alias("mean_negative"))
    one = ranking_frame(shop_data(spark, source)).agg(F.array(*map(figures, RANKING_FEATURES)).alias("f"))
    return one.select(F.explode("f").alias("f")).select("f.*")


FEATURE_MEANINGS = {
    "previous_purchases": "how often the customer bought the product",
    "previous_reorders": "how often the customer came back for the product",
    "customer_product_reorder_rate": "share of the customer's purchases of the product that were repeats",
    "first_purchase_order": "how early in their history the customer discovered the product",
    "last_purchase_order": "in which order the customer last bought the product",
    "purchase_recency": "orders since the customer last bought the product",
    "avg_cart_position": "how early the product goes into the customer's cart",
    "previous_orders": "how long the customer has been ordering",
    "avg_basket_size": "how large the customer's orders are",
    "avg_days_between_orders": "how many days the customer waits between orders",
    "customer_reorder_rate": "how much the customer sticks to known products",
    "product_purchase_count": "how much of the product is sold",
    "product_unique_customers": "how many customers the product reaches",
    "product_reorder_rate": "how often buyers of the product come back for it",
    "customer_department_purchases": "how much the customer buys in the product's department",
    "customer_department_share": "how much of the customer's shopping is in the product's department",
    "product_department_popularity": "how much of its department's sales the product makes",
}


def ranking_feature_guide(spark, source) -> DataFrame:
    """The ranking features by importance, each with its meaning in business terms."""
    meanings = spark.createDataFrame(list(FEATURE_MEANINGS.items()), "feature string, meaning string")
    return boosted_ranker(spark, source).join(meanings, "feature").select(
        "importance_rank", "feature", "meaning", "importance")


# ---- recommendations ------------------------------------------------------------

RANKER = "recommendation_ranker"


def all_ranking_rows(data: ShopData) -> DataFrame:
    """Ranking rows of all train customers, with product popularity over all prior orders.

    Rows to score have the same popularity, so a product looks equally popular in both.
    """
    data.keep_history()
    return materialize(ranking_frame(data, popularity=history_of(data)))


def fit_recommendation_ranker(data: ShopData):
    return fit_boosted_ranker(materialize(downsample_negatives(all_ranking_rows(data))))


def save_recommendation_ranker(spark, source, output: str | None = None) -> str:
    """Fit the ranker of the recommendations and save it; returns its folder."""
    return save_model(fit_recommendation_ranker(shop_data(spark, source)), RANKING_FEATURES, RANKER, output)


def recommendations_frame(data: ShopData, k: int = 20, ranker=None) -> DataFrame:
    """Top-k scored candidates of every test customer with names and departments.

    ``ranker`` is a fitted one, such as ``load_model`` returns; without it one is fitted.
    """
    model = ranker or fit_recommendation_ranker(data)
    scored = score(model, inference_frame(data), RANKING_FEATURES, "probability", "classifier")
    order = [F.col("probability").desc(), F.col("product_id").asc()]
    top = top_k_per_group(scored, ["user_id"], order, k, "recommendation_rank")
    return (top.join(data.product_dim, "product_id", "left")
            .select("user_id", "recommendation_rank", "product_id",
                    F.least(F.greatest("probability", F.lit(0.0)), F.lit(1.0))
                    .alias("probability"),
                    F.when(F.col("previous_purchases") > 0, 1).otherwise(0).cast("int")
                    .alias("previously_purchased"),
                    "product_name", "aisle", "department"))


def build_recommendations(spark, source, k: int = 20, output: str | None = None, ranker=None) -> DataFrame:
    """End to end: features, candidates, ranker, top-k products per test customer; written."""
    return write_parquet(recommendations_frame(shop_data(spark, source), k, ranker),
                         "recommendations", output)


def summarize_recommendations(recs: DataFrame) -> DataFrame:
    """Previously purchased vs new-to-customer recommendations, and all of them."""
    kind = F.when(F.col("previously_purchased") == 1, "Previously Purchased").otherwise(
        "New-to-Customer")
    tagged = recs.select(F.explode(F.array(kind, F.lit("All"))).alias("recommendation_type"),
                         "user_id", "product_id", "probability", "recommendation_rank",
                         "product_name")
    # Distinct customers and products per type as staged aggregations.
    base = tagged.groupBy("recommendation_type").agg(
        F.count("*").cast("long").alias("recommendations"),
        F.avg("probability").alias("mean_probability"),
        F.max("recommendation_rank").cast("int").alias("max_rank"),
        F.count(F.when(F.col("product_name").isNull(), True)).cast("long").alias("missing_names"))
    users = (tagged.select("recommendation_type", "user_id").distinct()
             .groupBy("recommendation_type").agg(F.count("*").cast("long").alias("customers")))
    products = (tagged.select("recommendation_type", "product_id").distinct()
                .groupBy("recommendation_type").agg(F.count("*").cast("long").alias("products")))
    total = recs.agg(F.count("*").alias("_all"))
    return (base.join(users, "recommendation_type").join(products, "recommendation_type")
            .crossJoin(bounded_broadcast(total, 1))
            .select("recommendation_type", "recommendations", "customers", "products",
                    "mean_probability", percent("recommendations", "_all").alias("share"),
                    "max_rank", "missing_names"))


def recommendation_summary(spark, source) -> DataFrame:
    """Audit of the top-20 recommendations by type."""
    return summarize_recommendations(build_recommendations(spark, source))


# ---- demand ----------------------------------------------------------------------

def purchase_probability(p: Column, kept_share: float) -> Column:
    """The chance of a purchase when the ranker saw only ``kept_share`` of the negatives.

    Thinning divides the odds against a purchase by 1 / ``kept_share``; this multiplies them back.
    """
    return kept_share * p / (kept_share * p + 1 - p)


def purchase_chances(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """``candidates`` with the ``chance`` of each purchase, learned from labelled ``rows``."""
    sample = materialize(downsample_negatives(rows))
    is_negative = F.count_if(F.col("target") == 0)
    kept, negatives = (df.agg(is_negative).first()[0] for df in (sample, rows))
    scored = score(fit_boosted_ranker(sample), candidates, RANKING_FEATURES, "_score", "classifier")
    return scored.withColumn("chance", purchase_probability(F.col("_score"), kept / max(negatives, 1))).drop("_score")


def next_order_demand(spark, source, output: str | None = None) -> DataFrame:
    """Expected purchases of each product in the next orders of the customers to come; written.

    Sums the purchase chances over all candidates of customers whose last order is a
    test order.  Purchases of products that are no candidates are not forecast.
    """
    data = shop_data(spark, source)
    demand = (purchase_chances(all_ranking_rows(data), inference_frame(data)).groupBy("product_id")
              .agg(F.count("*").alias("candidate_customers"),
                   F.count_if(F.col("previous_purchases") > 0).alias("previous_buyers"),
                   F.sum("chance").alias("expected_purchases"))
              .join(data.products.select("product_id", "product_name"), "product_id", "left"))
    return write_parquet(demand.select("product_id", "product_name", "candidate_customers", "previous_buyers",
                                       "expected_purchases"), "next_order_demand", output)
