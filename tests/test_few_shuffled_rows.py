"""Steps that leave rows of large tables where they are give what ranking or comparing all rows gives."""

import pytest
from pyspark.sql import functions as F

from paylens.operators import cleaning, sampling, training
from paylens.operators.encoding import ZoneRateEncoder


@pytest.fixture(scope="module")
def rows(spark):
    kinds = F.when(F.col("id") % 10 < 7, "a").when(F.col("id") % 10 < 9, "b")
    return spark.range(5000).select((F.col("id") % 1700).alias("x"), kinds.alias("payment_label")).cache()


def test_quotas_take_the_first_ranks(spark, rows):
    quotas = {"a": 1234, "b": 0}
    ranked = sampling.hash_rank(rows, 7, ["payment_label"], "split", rows_per_bucket=300)
    expected = ranked.filter("payment_label = 'a' AND _rank <= 1234").drop("_rank")
    chosen = sampling.within_quotas(rows, quotas, 7, "split", rows_per_bucket=300)
    found = chosen.filter("_within").drop("_within")
    assert found.count() == 1234 and found.exceptAll(expected).isEmpty()
    assert chosen.drop("_within").exceptAll(rows).isEmpty() and chosen.count() == 5000


@pytest.mark.parametrize("most", [0, 1000])
def test_distinct_rows_compare_nulls_as_equal(spark, most):
    table = spark.createDataFrame([(1, None), (1, None), (None, 2.0), (1, 2.0), (1, 0.0), (1, -0.0)], "a int, b double").repartition(8)
    found = cleaning.distinct_rows(table, most)
    assert sorted(map(str, found.collect())) == sorted(map(str, cleaning.dedup_rows(table).collect())) and found.count() == 4


def test_trips_stay_in_place_when_zones_are_encoded(spark):
    trips = spark.range(60).selectExpr("int(id % 3) AS PULocationID", "int(id % 4) AS DOLocationID", "int(id % 2) AS label")
    model = ZoneRateEncoder(labelCol="label").fit(trips)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = model.transform(trips)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("BroadcastHashJoin") == 3 and "SortMergeJoin" not in plan


def test_a_median_between_equal_bounds_is_not_counted(spark, monkeypatch):
    counted = []
    median = F.median
    monkeypatch.setattr(F, "median", lambda c: counted.append(c) or median(c))
    table = spark.range(1001).selectExpr("double(id * id) AS a", "IF(id < 400, NULL, double(id % 9 = 0)) AS b", "double(NULL) AS c")
    assert training.exact_medians(table, ["a", "b", "c"]) == [250000.0, 0.0, None] and len(counted) == 1
