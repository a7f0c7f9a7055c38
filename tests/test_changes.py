"""Only new and changed customers are handed on, whatever a broken run left behind."""

from cartlens.plans.changes import CUSTOMER_VERSIONS, changed_rows, publish_customer_changes
from cartlens.sources.sinks import new_run_path


def test_changes_are_told_from_noise(spark):
    schema = "id long, n long, x double"
    then = spark.createDataFrame([(1, 1, 0.1), (2, 1, None), (3, 1, 1.0), (4, None, 2.0), (5, 7, None)], schema)
    now = spark.createDataFrame([(1, 1, 0.1 + 1e-15), (2, 1, None), (3, 1, 1.001), (4, 0, 2.0), (5, 7, 0.0), (6, 1, None)], schema)
    got = {r.id: r.change for r in changed_rows(now, then, "id").collect()}
    assert got == {3: "changed", 4: "changed", 5: "changed", 6: "new"}


def test_an_unfinished_version_is_passed_over(spark, sf_small, tmp_path):
    first = publish_customer_changes(spark, sf_small, str(tmp_path))
    assert {r.change for r in first.select("change").distinct().collect()} == {"new"}
    unfinished = new_run_path(spark, CUSTOMER_VERSIONS, str(tmp_path))
    first.limit(2).drop("change").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(unfinished)
    assert publish_customer_changes(spark, sf_small, str(tmp_path)).count() == 0
