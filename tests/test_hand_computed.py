"""Jobs against values computed by hand or with NumPy on small made-up rows."""

import datetime as dt
import json
import math
import threading

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators import cleaning, distributions, encoding, sampling, screening, stats, training
from paylens.operators.logit import fit_logits
from paylens.plans import evaluation, preparation
from paylens.plans import sampling as sampling_plans
from paylens.plans import steps
from paylens.trips import CARD, CASH, FLEX, INTERPRETABLE_EXPORT, LABEL, PERFORMANCE_EXPORT


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(8)
    return {FLEX: rng.normal(0, 1, 60), CARD: rng.normal(0.5, 2, 80).round(1), CASH: rng.normal(1, 1, 70).round(1)}


@pytest.fixture(scope="module")
def table(spark, groups):
    return spark.createDataFrame([(c, float(v)) for c, values in groups.items() for v in values], f"{LABEL} string, x double").cache()


def test_welch_statistic(table, groups):
    card, cash = groups[CARD], groups[CASH]
    a, b = card.var(ddof=1) / 80, cash.var(ddof=1) / 70
    found = stats.welch_ttest(table.filter(F.col(LABEL) != FLEX), ["x"]).first()
    assert abs(found["t"]) == pytest.approx(abs(card.mean() - cash.mean()) / math.sqrt(a + b))
    assert found["df"] == pytest.approx((a + b) ** 2 / (a * a / 79 + b * b / 69))
    assert 0 < found["p"] < 1


def test_anova_and_kruskal_statistics(table, groups):
    everything = np.concatenate(list(groups.values()))
    between = sum(len(g) * (g.mean() - everything.mean()) ** 2 for g in groups.values())
    within = sum(((g - g.mean()) ** 2).sum() for g in groups.values())
    assert stats.anova_oneway(table, ["x"]).first()["f"] == pytest.approx(between / 2 / (within / 207))

    ranks = {v: np.mean(np.flatnonzero(np.sort(everything) == v)) + 1 for v in everything}
    n = len(everything)
    h = 12 / (n * (n + 1)) * sum(sum(ranks[v] for v in g) ** 2 / len(g) for g in groups.values()) - 3 * (n + 1)
    ties = np.unique(everything, return_counts=True)[1].astype(float)
    assert stats.kruskal_wallis(table, ["x"]).first()["h"] == pytest.approx(h / (1 - (ties**3 - ties).sum() / (n**3 - n)))


def test_nested_models_fitted_together_equal_models_fitted_alone(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 3))
    y = rng.random(600) < 1 / (1 + np.exp(-(x[:, 0] - 0.5 * x[:, 1])))
    rows = spark.createDataFrame([(*map(float, r), float(r[0]), int(t)) for r, t in zip(x, y)], "a double, b double, c double, twin double, is_cash int")
    nested = [["a"], ["a", "b"], ["a", "b", "c"], ["a", "twin"]]
    together = fit_logits(rows, nested)
    for model, fit in zip(nested, together):
        assert fit["coef"] == pytest.approx(fit_logits(rows, [model])[0]["coef"], abs=1e-6)
    likelihoods = [fit["ll"] for fit in together]
    assert likelihoods[0] < likelihoods[1] <= likelihoods[2]
    # A column given twice shares its effect and has no error of its own.
    assert together[3]["ll"] == pytest.approx(likelihoods[0]) and together[3]["std_err"] == [None] * 3
    assert sum(together[3]["coef"]) == pytest.approx(together[0]["coef"][0], rel=1e-4)

    one = {r.term: r for r in screening.coefficient_rows(spark, together[0]).collect()}["a"]
    chance = 1 / (1 + np.exp(-(together[0]["coef"][0] * x[:, 0] + together[0]["intercept"])))
    design = np.column_stack([x[:, 0], np.ones(600)])
    error = np.sqrt(np.linalg.inv(design.T @ (design * (chance * (1 - chance))[:, None]))[0, 0])
    assert (one.std_err, one.odds_ratio) == (pytest.approx(error), pytest.approx(math.exp(one.coef)))
    assert one.p == pytest.approx(math.erfc(abs(one.coef / error) / math.sqrt(2)))


def test_an_infinite_vif_is_the_largest(spark):
    assert [tuple(r) for r in screening.vif_rows(spark, {"a": None, "b": 3.0}).collect()] == [("a", None, True), ("b", 3.0, False)]
    assert [tuple(r) for r in screening.vif_rows(spark, {"a": 1.0, "b": 3.001}).collect()] == [("a", 1.0, False), ("b", 3.0, True)]


def test_binned_density_stays_near_the_exact_one(spark):
    rng = np.random.default_rng(9)
    values = np.concatenate([rng.normal(0, 1, 3000), rng.exponential(3, 3000)])
    rows = spark.createDataFrame([(CARD, float(v)) for v in values], f"{LABEL} string, x double")
    exact, binned = (distributions.kernel_density(rows, ["x"], cells_per_bandwidth=k).orderBy("point").toPandas().density for k in (None, 10))
    seen = exact > exact.max() / 100
    assert (binned / exact - 1)[seen].abs().max() < 0.01


def test_samples_are_exact_with_many_repeated_rows(spark):
    rows = spark.range(30_000).select(F.when(F.col("id") < 20_000, 0).otherwise(F.col("id")).alias("v"), F.lit(CARD).alias(LABEL))
    assert sampling.sample_exact(rows, 100).count() == 100
    assert sampling.sample_exact(rows, 40_000).count() == 30_000
    even = spark.range(30_000).select("id", F.when(F.col("id") % 3 == 0, CASH).otherwise(CARD).alias(LABEL))
    drawn = sampling.sample_per_class(even, 500)
    assert {r[0]: r[1] for r in drawn.groupBy(LABEL).count().collect()} == {CARD: 500, CASH: 500} and drawn.distinct().count() == 1000
    mean = sampling.sample_exact(even, 2000).agg(F.avg("id")).first()[0]
    assert abs(mean - 15_000) < 5 * 8660 / math.sqrt(2000)


def test_subsample_keeps_class_shares(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 700, CARD).when(F.col("id") < 950, FLEX).otherwise(CASH).alias(LABEL))
    cut = sampling.stratified_subsample(rows, 100)
    assert {r[0]: r[1] for r in cut.groupBy(LABEL).count().collect()} == {CARD: 70, FLEX: 25, CASH: 5}
    assert sampling.stratified_subsample(rows, 1000).count() == 1000


def test_balanced_weights_even_out_classes(spark):
    rows = spark.createDataFrame([(k,) for k in [0] * 6 + [1] * 3 + [2]], "label int")
    assert {r.label: r.weight for r in training.balanced_weights(rows).collect()} == pytest.approx({0: 10 / 18, 1: 10 / 9, 2: 10 / 3})


def test_random_forest_learns_a_visible_rule(spark):
    # Made-up trips: dear ones are paid in cash, late ones are flex fares.
    rng = np.random.default_rng(4)
    rows = []
    for k in range(900):
        fare, hour = float(rng.uniform(5, 60)), int(rng.integers(0, 24))
        rows.append((2.0, fare, 9.0, 0.0, 0.0, k % 5, k % 7, hour, k % 7, 2, 0, 2 if fare > 40 else 0 if hour > 17 else 1))
    clean = spark.createDataFrame(rows, "trip_distance double, fare_amount double, trip_duration double, cbd_congestion_fee double, "
                                  "tolls_amount double, PULocationID int, DOLocationID int, hour int, day_of_week int, VendorID int, is_airport int, label int")
    for family, params in (("random_forest", {"n_estimators": 10, "max_depth": 5}), ("boosted_trees", {"n_estimators": 3, "max_depth": 3})):
        model = training.fit_chain(clean.filter("PULocationID <> 0"), family, params)
        assert training.macro_f1(model.transform(clean.filter("PULocationID = 0"))) > 0.9


def test_feature_sets_are_exported_without_encodings(spark, sf0001, tmp_path):
    found = {r.set_name: r for r in sampling_plans.export_feature_sets(spark, sf0001, str(tmp_path)).collect()}
    rows = preparation.stored_card_cash_table(spark, sf0001).count()
    for name, features in (("performance", PERFORMANCE_EXPORT), ("interpretable", INTERPRETABLE_EXPORT)):
        stored = spark.read.parquet(f"{tmp_path}/{name}")
        assert stored.columns[: len(features)] == features and not [c for c in stored.columns if c.endswith("_te")]
        assert (found[name].n_rows, found[name].n_columns) == (rows, len(stored.columns)) == (stored.count(), len(features) + 4)
    assert steps.select_feature_set(spark, sf0001).count() == rows


def test_encoding_summary(spark):
    rows = spark.createDataFrame([(0.1, 0.2, 0.5, 1), (0.3, 0.6, 0.5, 0), (0.2, 0.4, 0.5, 0)], "pu_te double, do_te double, route_te double, is_cash int")
    found = {r.encoding: r for r in sampling_plans.encoding_summary(rows).collect()}
    pu = found["pu_te"]
    assert (pu.mean, pu.sd, pu.min, pu.max, pu.base_rate, pu.r_pu_do) == pytest.approx((0.2, 0.1, 0.1, 0.3, 1 / 3, 1.0)) and pu.redundant


def test_run_log_grows_by_one_row(spark, sf0001, tmp_path):
    before = spark.read.parquet(f"{sf0001}/run_log.parquet")
    row = before.first().asDict() | {"run_at": "2026-06-30 12:00:00", "n_rows": 7}
    log = evaluation.append_run_log(spark, sf0001, row)
    assert log.count() == before.count() + 1 and log.filter("run_at = '2026-06-30 12:00:00'").first()["n_rows"] == 7
    with pytest.raises(ValueError):
        evaluation.append_run_log_row(spark, str(tmp_path), {"run_at": "now"})


def test_classes_are_boosted_side_by_side(spark, monkeypatch):
    # Each fit waits for the other two: one after another, they would never all have begun.
    together = threading.Barrier(training.N_CLASSES, timeout=60)
    fit = training.GBTClassifier.fit
    monkeypatch.setattr(training.GBTClassifier, "fit", lambda self, rows: (together.wait(), fit(self, rows))[1])
    rows = spark.createDataFrame([(Vectors.dense(float(k % 3), 1.0), k % 3, 1.0) for k in range(60)], ["features", "label", "weight"])
    model = training.OneVsRestBoosting(boostParams='{"maxIter": 2, "maxDepth": 2}').fit(rows)
    assert [m.predict(Vectors.dense(1.0, 1.0)) for m in model.models] == [0.0, 1.0, 0.0]


def test_training_rows_are_dealt_evenly(spark):
    rows = spark.range(0, 4000, numPartitions=1).union(spark.range(10))
    sizes = training.evenly_dealt(rows, 4010, most=100).groupBy(F.spark_partition_id()).count().select("count").collect()
    assert sum(r[0] for r in sizes) == 4010 and len(sizes) % spark.sparkContext.defaultParallelism == 0
    assert max(r[0] for r in sizes) <= 110


@pytest.mark.parametrize("size", [1, 2, 3, 4, 7, 50, 101, 20_000])
def test_exact_medians(spark, size):
    values = np.random.default_rng(size).normal(size=size).round(3)
    rows = spark.createDataFrame([(float(v), 0.75 if i % 5 else None, None) for i, v in enumerate(values)], "a double, b double, c double")
    some, same, none = training.exact_medians(rows, ["a", "b", "c"])
    assert some == pytest.approx(float(np.median(values))) and same == (0.75 if size > 1 else None) and none is None


def test_medians_count_few_distinct_values(spark, monkeypatch):
    counted = []
    median = F.median
    monkeypatch.setattr(F, "median", lambda c: counted.append(c) or median(c))
    rows = spark.range(50_000).select(F.col("id").cast("double").alias("a"))
    assert training.exact_medians(rows, ["a"]) == [24999.5]
    assert rows.select(counted[0].alias("a")).distinct().count() < 5_000


def test_out_of_fold_encoding_shuffles_no_rows(spark):
    rows = spark.range(1000).selectExpr("cast(id % 7 as int) PULocationID", "cast(id % 5 as int) DOLocationID", "cast(id % 2 as int) is_cash",
                                        "cast(id % 3 as int) fold", "id AS trip")
    plan = encoding.target_encode_oof(rows)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 1


def test_ranking_shuffles_rows_once(spark, monkeypatch):
    monkeypatch.setattr(DataFrame, "count", lambda rows: 5_000_000)  # many buckets from few rows
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = sampling.hash_rank(spark.range(100))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") == 1


def test_rows_are_dealt_before_copies_are_dropped(spark):
    rows = spark.range(10).selectExpr("id % 4 AS a", "IF(id % 4 = 1, NULL, 'x') AS b")
    plan = cleaning.dedup_rows(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
    assert sorted(map(tuple, cleaning.dedup_rows(rows).collect())) == [(0, "x"), (1, None), (2, "x"), (3, "x")]


def test_stored_training_rows_are_read_in_small_partitions(spark, tmp_path):
    path = str(tmp_path / "rows with spaces")
    training.evenly_dealt(spark.range(8000), 8000, most=100).write.parquet(path)
    rows = training.read_evenly(spark, path, 8000, most=100)
    sizes = rows.groupBy(F.spark_partition_id()).count().select("count").collect()
    assert rows.distinct().count() == sum(r[0] for r in sizes) == 8000 and max(r[0] for r in sizes) <= 220


def test_class_rates_read_rows_once_for_all_classes(spark):
    rows = spark.createDataFrame([(1, 2, 0), (1, 2, 1), (1, 3, 2), (4, 2, 2), (None, 2, 1)], "PULocationID int, DOLocationID int, label int")
    rates = encoding.multiclass_rates(rows, m=1.0)
    found = {(r["kind"], r["key"], r["class"], r["n"]): (r["k"], r["te"]) for r in rates.collect()}
    assert found["pu", "1", 2, 3] == (1, pytest.approx((1 + 0.4) / 4)) and found["do", "2", 1, 4] == (2, pytest.approx((2 + 0.4) / 5))
    assert found["route", "1_2", 1, 2] == (1, pytest.approx((1 + 0.4) / 3)) and found["route", None, 2, 0] == (0, pytest.approx(0.4))
    assert rates._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") <= 2
