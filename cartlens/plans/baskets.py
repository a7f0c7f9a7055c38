"""What belongs together in a basket, and what a customer is due to buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.operators.joins import bounded_broadcast
from cartlens.session import materialize
from cartlens.sources import shop_data


def frequent_sets(baskets: DataFrame, n: int, min_support: float) -> DataFrame:
    """(items, orders) of each product set, of any size, that a share ``min_support`` of the ``n`` baskets holds.

    Sets grow by one product a pass: a frequent set is a frequent set with one later product.
    Occurrences are added up inside tasks, so only the counts of sets are shuffled, and a
    task's memory depends on the number of sets, not of baskets.
    """
    def frequent(found: DataFrame) -> DataFrame:
        return materialize(found.groupBy("items").agg(F.count("*").alias("orders"))
                           .where(F.col("orders") / n >= min_support))

    levels = [frequent(baskets.select(F.explode("items").alias("item")).select(F.array("item").alias("items")))]
    # At most the mean basket size / min_support products.
    products = [row[0][0] for row in levels[0].select("items").collect()]
    # One row per basket and frequent set in it; ``later`` holds the frequent products after its last one.
    held = baskets.select(F.array().cast(baskets.schema["items"].dataType).alias("items"),
                          F.array_sort(F.filter("items", lambda p: p.isin(products))).alias("later"))
    size = 1
    while True:
        grown = held.select("items", "later", F.posexplode("later").alias("at", "item")).select(
            F.concat("items", F.array("item")).alias("items"),
            F.slice("later", F.col("at") + 2, F.size("later")).alias("later"))
        if size > 1:
            levels.append(frequent(grown))
        n_sets = levels[-1].count()
        if n_sets <= size:  # a set of one more product has more frequent subsets than that
            break
        if size > 1:
            grown = materialize(grown.where(F.size("later") > 0).join(
                bounded_broadcast(levels[-1].select("items"), n_sets), "items", "left_semi"))
        held, size = grown, size + 1
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out


def rules_of(baskets: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Association rules over ``baskets`` (``items``: an array of distinct product ids).

    Each frequent set gives a rule for each of its members: the others (``antecedent``,
    ids in order) lead to it.  Bounds are inclusive.
    """
    n = baskets.count()
    sets = frequent_sets(baskets, n, min_support)
    members = (sets.where(F.size("items") > 1)
               .select("items", "orders", F.explode("items").alias("consequent"))
               .withColumn("others", F.array_remove("items", F.col("consequent"))))
    held = sets.select(F.col("items").alias("others"), F.col("orders").alias("_with_others"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"),
                                                     F.col("orders").alias("_with_consequent"))
    confidence = F.col("orders") / F.col("_with_others")
    return (members.join(held, "others").join(single, "consequent").where(confidence >= min_confidence)
            .select(F.array_join("others", ",").alias("antecedent"), "consequent", F.col("orders").alias("rule_orders"),
                    (F.col("orders") / n).alias("support"), confidence.alias("confidence"),
                    (confidence / (F.col("_with_consequent") / n)).alias("lift")))


def basket_rules(spark, source, min_support: float = 0.005, min_confidence: float = 0.2) -> DataFrame:
    """Which product tends to join a set of one or more products in the same order."""
    data = shop_data(spark, source)
    lines = data.prior_lines.select("order_id", "product_id").unionByName(data.train_lines.select("order_id", "product_id"))
    baskets = lines.groupBy("order_id").agg(F.collect_set("product_id").alias("items"))
    return rules_of(materialize(baskets.select("items")), min_support, min_confidence)


def due_for_reorder(spark, source, min_purchases: int = 3) -> DataFrame:
    """Products a customer buys regularly, and whether the usual time since the last purchase has passed.

    A customer's calendar is the running sum of the days between their orders, test
    orders included; an unknown gap counts as 0.
    """
    data = shop_data(spark, source)
    calendar = Window.partitionBy("user_id").orderBy("order_number", "order_id").rowsBetween(Window.unboundedPreceding, 0)
    days = data.orders.select("order_id", "user_id",
                              F.sum(F.coalesce("days_since_prior_order", F.lit(0.0))).over(calendar).alias("day"))
    today = days.groupBy("user_id").agg(F.max("day").alias("today"))
    bought = (data.items.select("order_id", "product_id").join(days, "order_id").groupBy("user_id", "product_id")
              .agg(F.count("*").alias("purchases"), F.min("day").alias("first"), F.max("day").alias("last"))
              .where(F.col("purchases") >= min_purchases))
    gap, since = (F.col("last") - F.col("first")) / (F.col("purchases") - 1), F.col("today") - F.col("last")
    return bought.join(today, "user_id").select("user_id", "product_id", "purchases", gap.alias("mean_gap_days"),
                                                since.alias("days_since_last"), (since >= gap).alias("is_due"))
