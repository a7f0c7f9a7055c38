"""Rankers beat the popularity order on validation customers; recommendations are well formed."""

import pytest
from pyspark.sql import functions as F

from cartlens.operators.evaluation import binary_metrics
from cartlens.operators.learn import load_model, save_model, score
from cartlens.plans import recommend as rc
from cartlens.sources import shop_data


@pytest.fixture(scope="module")
def rows(spark, sf_mid):
    return rc._split_rows(shop_data(spark, sf_mid))


@pytest.fixture(scope="module")
def scored(rows):
    return rc._scored_validation(rows)


def _recall10(df):
    return rc.topk_metrics(df, "_score", (10,)).first()["recall_at_k"]


def test_split_is_per_customer(rows):
    mixed = rows.groupBy("user_id").agg(F.countDistinct("split").alias("n")).where("n > 1")
    assert mixed.count() == 0
    share = rows.select("user_id", "split").distinct().agg(
        F.avg((F.col("split") == "valid").cast("double"))).first()[0]
    assert 0.1 < share < 0.3


def test_downsampling_keeps_positives_and_ratio(rows):
    train = rows.where(F.col("split") == "train")
    sample = rc.downsample_negatives(train)
    pos = train.where("target = 1").count()
    neg = train.where("target = 0").count()
    got = sample.groupBy("target").count().collect()
    counts = {r["target"]: r["count"] for r in got}
    assert counts[1] == pos
    assert counts[0] == min(5 * pos, neg)
    assert sample.select("user_id", "product_id").distinct().count() == sample.count()
    again = rc.downsample_negatives(train)
    assert sample.exceptAll(again).count() == 0


def test_logistic_beats_positive_rate_and_popularity(scored):
    lr = binary_metrics(scored["logistic"], "target", "_score").first()
    pop = binary_metrics(scored["popularity"], "target", "_score").first()
    assert lr["pr_auc"] > lr["positive_rate"]
    assert lr["pr_auc"] > pop["pr_auc"]


def test_boosted_recall_at_10_beats_popularity_and_logistic(scored):
    boosted = _recall10(scored["boosted"])
    assert boosted > _recall10(scored["popularity"])
    assert boosted > _recall10(scored["logistic"])


def test_recommendations_are_well_formed(spark, sf_small):
    recs = rc.recommendations_frame(shop_data(spark, sf_small)).cache()
    assert recs.where(~F.col("probability").between(0, 1)).count() == 0
    per_user = recs.groupBy("user_id").agg(
        F.count("*").alias("n"), F.countDistinct("product_id").alias("p"),
        F.max("recommendation_rank").alias("m"))
    assert per_user.where("n != p or m != n or n > 20").count() == 0
    test_users = (shop_data(spark, sf_small).orders.where("eval_set = 'test'")
                  .select("user_id").distinct())
    assert recs.select("user_id").distinct().join(test_users, "user_id", "left_anti").count() == 0


def test_purchase_chances_add_up_to_the_purchases(rows):
    train = rows.where(F.col("split") == "train")
    valid = rows.where(F.col("split") == "valid")
    chances = rc.purchase_chances(train, valid)
    expected, bought = chances.agg(F.sum("chance"), F.sum("target")).first()
    assert abs(expected - bought) <= max(0.1 * bought, 4 * bought ** 0.5)


def test_thinned_odds_are_put_right():
    # One purchase among 100 candidates; of the 99 others a third was kept.
    assert rc.purchase_probability(1 / 34, 1 / 3) == pytest.approx(0.01)


def test_saved_ranker_scores_like_the_fitted_one(rows, tmp_path):
    model = rc.fit_boosted_ranker(rc.boosted_training_rows(rows), {"maxIter": 3, "maxDepth": 3})
    save_model(model, rc.RANKING_FEATURES, "ranker", str(tmp_path))
    loaded = load_model("ranker", rc.RANKING_FEATURES, str(tmp_path))
    scored = [score(m, rows, rc.RANKING_FEATURES, "p", "classifier").agg(F.sum("p")).first()[0] for m in (model, loaded)]
    assert scored[0] == pytest.approx(scored[1])
    with pytest.raises(ValueError, match="other features"):
        load_model("ranker", rc.RANKING_FEATURES[:-1], str(tmp_path))


def test_demand_has_one_row_per_candidate_product(spark, sf_small, tmp_path):
    demand = rc.next_order_demand(spark, sf_small, str(tmp_path))
    assert demand.count() == demand.select("product_id").distinct().count() > 0
    assert demand.where("not expected_purchases between 0 and candidate_customers "
                        "or previous_buyers > candidate_customers").count() == 0
    pairs = rc.inference_frame(shop_data(spark, sf_small))
    assert demand.agg(F.sum("candidate_customers")).first()[0] == pairs.count()


def test_ranking_check_refuses_repeated_rows_and_gaps(rows):
    few = rows.drop("split").limit(5)
    rc.check_ranking_rows(few)
    for bad in (few.union(few), few.withColumn("avg_basket_size", F.lit(None).cast("double")),
                few.withColumn("target", F.lit(2))):
        with pytest.raises(ValueError):
            rc.check_ranking_rows(bad)
