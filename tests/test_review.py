"""Operators on small made-up rows whose results follow by hand."""

import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.operators import sampling, screening, stats
from paylens.plans import preparation, sampling as sampling_plans
from paylens.streaming import jobs as streaming
from paylens.trips import CARD, CASH, LABEL


def test_null_strata_keep_their_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, None)], f"x int, {LABEL} string")
    assert {(r.x, r[LABEL], r[sampling.RANK]) for r in sampling.hash_rank(rows, strata=[LABEL]).collect() if r[LABEL]} == {(1, "a", 1)}
    assert sorted(r[sampling.RANK] for r in sampling.hash_rank(rows, strata=[LABEL]).where(F.col(LABEL).isNull()).collect()) == [1, 2]


def test_one_collinear_pair_leaves_other_factors_finite(spark):
    rng = np.random.default_rng(0)
    a, c = rng.normal(size=400), rng.normal(size=400)
    table = spark.createDataFrame([(float(x), float(2 * x), float(y), 5.0) for x, y in zip(a, c)], "a double, b double, c double, d double")
    found = screening.vif_values(table, ["a", "b", "c", "d"])
    r = np.corrcoef(a, c)[0, 1]
    assert found["a"] is None and found["b"] is None and found["d"] is None
    assert found["c"] == pytest.approx(1 / (1 - r * r))


def test_rank_tests_have_no_statistic_for_a_constant(spark):
    rows = spark.createDataFrame([(7.0, [CARD, CASH][k % 2]) for k in range(50)], f"x double, {LABEL} string")
    assert stats.mann_whitney(rows, ["x"]).first()["z"] is None
    assert stats.kruskal_wallis(rows, ["x"], groups=[CARD, CASH]).first()["h"] is None


def test_sweep_draws_repeated_values_in_proportion(spark):
    # Most card fares are 10, some 30; cash fares are 10 or 20. Card means 14, cash 12.
    rows = [(k, 30.0 if k % 5 == 0 else 10.0, CARD) for k in range(4000)] + [(k, 20.0 if k % 5 == 0 else 10.0, CASH) for k in range(4000)]
    table = spark.createDataFrame(rows, f"trip int, fare_amount double, {LABEL} string")
    found = {r.n: r.cohens_d for r in stats.sample_size_sweep(table, sizes=[2000]).collect()}
    assert found[2000] == pytest.approx(found[4000], abs=0.08) and found[4000] > 0.2


def test_changed_trips_are_cleaned_again(spark, sf0001, tmp_path):
    trips = spark.read.parquet(f"{sf0001}/trips.parquet")
    folder = str(tmp_path)
    trips.limit(500).write.parquet(f"{folder}/trips.parquet")
    before = preparation.stored_clean_table(spark, folder).count()
    trips.write.mode("append").parquet(f"{folder}/trips.parquet")
    after = preparation.stored_clean_table(spark, folder)
    assert after.count() == preparation.clean_table(spark, folder).count() > before
    feats = sampling_plans.build_features(spark, folder)
    assert {"log_dist", "pu_te", "route_te", "hour"} <= set(feats.columns)


def test_streams_read_a_folder_of_files(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/trips.parquet").repartition(3).write.parquet(f"{tmp_path}/trips.parquet")
    shutil.copy(f"{sf0001}/trips.parquet", f"{tmp_path}/one.parquet")
    whole = preparation.clean_table(spark, sf0001).count()
    for k, name in enumerate(("trips.parquet", "one.parquet")):
        found = streaming.clean_stream(spark, f"{tmp_path}/{name}", f"{tmp_path}/out{k}", f"{tmp_path}/state{k}", max_files=2)
        assert found.count() == whole


def test_stream_state_lies_on_disk_and_a_second_run_adds_nothing(spark, sf0001, tmp_path):
    source, out, state = f"{sf0001}/trips.parquet", f"{tmp_path}/out", tmp_path / "state"
    first = streaming.clean_stream(spark, source, out, str(state)).count()
    assert streaming.clean_stream(spark, source, out, str(state)).count() == first > 0
    assert list(state.glob("state/**/*.sst"))
    assert spark.conf.get(streaming.STATE_STORE, None) is None
