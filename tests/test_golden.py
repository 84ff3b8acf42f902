"""Small hand-checked cases for the operators whose obvious Spark call differs."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from paylens.functions import tails
from paylens.functions.features import day_of_week, duration_minutes, right_closed_bin
from paylens.operators import correlation, metrics, profiling, stats, training
from paylens.operators.encoding import target_encode
from paylens.operators.sampling import largest_remainder


def test_published_confusion_matrix_gives_published_scores(spark):
    # Rows actual, columns predicted, classes flex, card, cash.
    matrix = [[162093, 9469, 4075], [8406, 381027, 142593], [1632, 33974, 34982]]
    rows = [("r", a, p, n) for a, row in enumerate(matrix) for p, n in enumerate(row)]
    cells = spark.createDataFrame(rows, "run_id string, actual int, predicted int, n bigint")
    rep = metrics.class_report_from_cells(cells)
    out = metrics.overall_from(rep).first()
    assert out["accuracy"] == pytest.approx(0.742822, abs=1e-6)
    assert out["macro_f1"] == pytest.approx(0.668759, abs=1e-6)
    assert out["weighted_f1"] == pytest.approx(0.780184, abs=1e-6)
    assert out["macro_precision"] == pytest.approx(0.677306, abs=1e-6)
    assert out["macro_recall"] == pytest.approx(0.711549, abs=1e-6)


def test_test_quotas_by_largest_remainder():
    counts = {0: 878188, 1: 2660128, 2: 352939}
    total = math.ceil(0.2 * sum(counts.values()))
    assert largest_remainder(counts, total) == {0: 175637, 1: 532026, 2: 70588}


def test_quartiles_skew_and_population_sd(spark):
    df = spark.createDataFrame([(float(v),) * 5 for v in (1, 2, 3, 10)],
                               "trip_distance double, fare_amount double, trip_duration double, "
                               "cbd_congestion_fee double, tolls_amount double")
    d = profiling.describe_numeric(df).filter("feature = 'fare_amount'").first()
    assert d["q50"] == pytest.approx(2.5) and d["q25"] == pytest.approx(1.75)
    s = profiling.skewness_profile(df).filter("feature = 'fare_amount'").first()
    assert s["skew"] == pytest.approx(1.763633, abs=1e-6)
    model = training.PopulationScaler(inputCols=["fare_amount"]).fit(df)
    assert model.getOrDefault("sds")[0] == pytest.approx(3.535534, abs=1e-6)
    med = training.MedianImputer(inputCols=["fare_amount"]).fit(df)
    assert med.getOrDefault("medians")[0] == pytest.approx(2.5)


def test_constant_column_has_zero_skew_and_null_correlation(spark):
    df = spark.createDataFrame([(1.0, float(i)) for i in range(5)], "a double, b double")
    r = correlation.pairwise_pearson(df, ["a", "b"]).filter("col_a = 'a' and col_b = 'b'").first()
    assert r["r"] is None and r["n"] == 5
    full = spark.createDataFrame([(1.0,) * 5] * 4, "trip_distance double, fare_amount double, trip_duration double, "
                                                  "cbd_congestion_fee double, tolls_amount double")
    assert profiling.skewness_profile(full).first()["skew"] == 0.0


def test_pairwise_complete_correlation(spark):
    # The fourth row has a missing first value and is left out of the pair.
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 4.0), (None, 9.0)], "a double, b double")
    r = correlation.pairwise_pearson(df, ["a", "b"]).filter("col_a = 'a' and col_b = 'b'").first()
    assert r["r"] == pytest.approx(0.981981, abs=1e-6) and r["n"] == 3


def test_yates_chi_square_on_two_by_two(spark):
    rows = [("t", "x", "A")] * 10 + [("t", "x", "B")] * 20 + [("t", "y", "A")] * 30 + [("t", "y", "B")] * 40
    long = spark.createDataFrame(rows, "feature string, level string, payment_label string")
    cells = stats.contingency_cells(long, ["feature"], ["A", "B"])
    chi2 = stats.chi2_tables(cells, ["feature"]).first()["chi2"]
    assert chi2 == pytest.approx(0.446429, abs=1e-6)


def test_target_encoding_small_case(spark):
    df = spark.createDataFrame([(0, 0, 1), (0, 0, 1), (0, 0, 0), (1, 1, 0), (1, 1, 0)],
                               "PULocationID int, DOLocationID int, is_cash int")
    t = {(r["kind"], r["key"]): r["te"] for r in target_encode(df).collect()}
    assert t[("pu", "0")] == pytest.approx(42 / 103)
    assert t[("pu", "1")] == pytest.approx(40 / 102)
    assert t[("pu", None)] == pytest.approx(0.4)


def test_monday_is_zero_and_duration_in_fractional_minutes(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 5, 4, 10, 0, 0), dt.datetime(2026, 5, 4, 10, 1, 30))],
                               "a timestamp_ntz, b timestamp_ntz")
    r = df.select(day_of_week("a").alias("d"), duration_minutes("a", "b").alias("m")).first()
    assert r["d"] == 0 and r["m"] == pytest.approx(1.5)


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (2.01,), (301.0,)], "x double")
    got = [r[0] for r in df.select(right_closed_bin(F.col("x"), [0, 2, 5, 10, 14, 18, 25, 300])).collect()]
    assert got == [None, 1, 2, None]


def test_cohens_d_needs_fifty_rows_per_group(spark):
    rows = [("신용카드", float(i)) for i in range(49)] + [("현금", float(i) + 1) for i in range(60)]
    df = spark.createDataFrame(rows, "payment_label string, fare_amount double")
    assert stats.cohens_d(df, ["fare_amount"]).first()["cohens_d"] is None


def test_tail_probabilities_against_closed_forms():
    for t in (0.5, 1.0, 3.0, 20.0):
        assert tails.t_two_sided(t, 1.0) == pytest.approx(1 - 2 / math.pi * math.atan(t), rel=1e-9)
    for x in (0.1, 1.0, 10.0, 200.0):
        assert tails.chi2_sf(x, 2.0) == pytest.approx(math.exp(-x / 2), rel=1e-9)
    assert tails.f_sf(4.0, 1.0, 10.0) == pytest.approx(tails.t_two_sided(2.0, 10.0), rel=1e-9)
    assert tails.normal_sf(1.959963985) == pytest.approx(0.025, rel=1e-6)
    assert tails.chi2_sf(900.0, 2.0) == pytest.approx(math.exp(-450.0), rel=1e-6)
