"""Rejected trips, trust in cash rates, intervals of scores, value audits and what model inputs are worth."""

import datetime as dt
import json
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from paylens.operators import cash_rates, cleaning, intervals, record_values, screening, training
from paylens.plans import preparation, runs, sampling
from paylens.plans import training as training_jobs
from paylens.sources.tables import STAGE_RECORDS_SCHEMA
from paylens.streaming import jobs as streaming
from paylens.trips import CARD, CASH, CLEAN_COLUMNS, FLEX, RAW_SCHEMA


def trip(**changes):
    """A made-up clean card trip, with some values changed."""
    at = dt.datetime(2026, 5, 4, 10)
    usual = dict(VendorID=2, tpep_pickup_datetime=at, tpep_dropoff_datetime=at + dt.timedelta(minutes=9), trip_distance=2.0,
                 PULocationID=7, DOLocationID=8, payment_type=1, fare_amount=12.0, cbd_congestion_fee=0.0, tolls_amount=0.0)
    row = usual | changes
    return tuple(row.get(f.name) for f in RAW_SCHEMA.fields)


# ---------------------------------------------------------------- rejected trips


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejected_trips_match_reference_sql(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    assert_matches(preparation.rejected_trips(spark, path), path, cleaning.REJECTED_TRIPS_SQL)


def test_rejected_and_clean_trips_are_all_trips(spark, odd):
    steps = dict(preparation.rejected_trips(spark, odd).groupBy("step").count().collect())
    funnel = {r.step: r.removed_rows for r in preparation.filter_funnel(spark, odd).collect()}
    assert {s: steps.get(s, 0) for s in funnel} == funnel
    raw = spark.read.parquet(f"{odd}/trips.parquet").count()
    assert sum(steps.values()) + preparation.clean_table(spark, odd).count() == raw


def test_copies_of_rejected_trips_all_stay(spark):
    rows = [trip()] * 8 + [trip(fare_amount=0.0)] * 2 + [trip(fare_amount=-5.0)] + [trip(trip_distance=None)] + [trip(VendorID=None)]
    table = spark.createDataFrame(rows, RAW_SCHEMA)
    for size in (1, 3, 7, 100):
        found = cleaning.rejected_trips(table, size).collect()
        assert Counter((r.step, r.fare_amount, r.is_refund) for r in found) == {
            (0, 12.0, False): 7, (0, 0.0, False): 1, (1, 0.0, False): 1, (1, -5.0, True): 1, (2, 12.0, False): 1, (8, 12.0, False): 1}
    assert cleaning.rejected_trips(table.limit(0)).count() == 0


# ---------------------------------------------------------------- cash rates


def test_zone_excess_matches_reference_sql(spark, sf001):
    assert_matches(sampling.zone_cash_excess(spark, sf001), sf001, cash_rates.ZONE_CASH_EXCESS_SQL, rel=1e-6)


def test_zones_of_their_own_kind_have_no_excess(spark):
    rows = [(h, 0, 1, 0, h, 50, int(k < h)) for h in range(4) for k in range(5)]
    table = spark.createDataFrame(rows, "hour int, day_of_week int, VendorID int, is_airport int, PULocationID int, DOLocationID int, is_cash int")
    found = {(r.kind, r.zone): r for r in cash_rates.zone_cash_excess(table).collect()}
    assert found["pu", 0].ratio is None and [found["pu", h].ratio for h in (1, 2, 3)] == pytest.approx([1, 1, 1])
    assert (found["do", 50].n, found["do", 50].cash, found["do", 50].unusual) == (20, 6, False)


def test_stability_covers_what_trips_are_given(spark, sf0001):
    feats = sampling.encoded_features(spark, sf0001)
    rows = feats.select("PULocationID", "is_cash", "fold", "pu_te").toPandas()
    found = {(r.kind, r.key): r for r in sampling.encoding_stability(spark, sf0001).collect()}
    assert sum(r.n for (kind, _), r in found.items() if kind == "route") == len(rows)
    for zone, own in rows.groupby("PULocationID"):
        te = []
        for f in range(5):
            prior = rows[rows.fold != f].is_cash.mean()
            others = own[own.fold != f]
            te.append((others.is_cash.sum() + 100 * prior) / (len(others) + 100))
            assert np.allclose(own[own.fold == f].pu_te, te[-1])
        r = found["pu", str(zone)]
        assert (r.n, r.cash) == (len(own), own.is_cash.sum())
        assert (r.te_min, r.te_max, r.te_mean, r.te_sd) == pytest.approx((min(te), max(te), np.mean(te), np.std(te, ddof=1)))
        assert r.te_min <= r.te_mean <= r.te_max


def test_smoothing_losses_equal_those_of_single_trips(spark):
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(3)), int(rng.integers(4)), int(rng.random() < 0.3), bool(k < 60)) for k in range(90)] + [(9, 9, 1, False)]
    schema = "PULocationID int, DOLocationID int, is_cash int, past boolean"
    found = cash_rates.route_smoothing_comparison(spark.createDataFrame(rows, schema), F.col("past")).collect()
    past, new = [r for r in rows if r[3]], [r for r in rows if not r[3]]
    share = sum(r[2] for r in past) / len(past)

    def rate(own, m, base):
        return (sum(r[2] for r in own) + m * base) / (len(own) + m)

    expected = {}
    for m in cash_rates.STRENGTHS:
        for fallback in ("overall", "pickup"):
            loss = 0
            for pu, do, cash, _ in new:
                base = share if fallback == "overall" else rate([r for r in past if r[0] == pu], m, share)
                p = rate([r for r in past if r[:2] == (pu, do)], m, base)
                loss -= math.log(p if cash else 1 - p)
            expected[fallback, m] = loss / len(new)
    assert {(r.fallback, r.m): r.log_loss for r in found} == pytest.approx(expected)
    assert [(r.fallback, r.m) for r in found if r.best] == [min(expected, key=expected.get)]
    assert {r.n_trips for r in found} == {31}


@pytest.mark.parametrize("rows, n_new", [([(1, 2, 0, True), (1, 2, 1, False)], 1), ([(1, 2, 0, True), (1, 2, 1, True)], 0), ([], 0)])
def test_smoothing_without_past_classes_or_new_trips(spark, rows, n_new):
    table = spark.createDataFrame(rows, "PULocationID int, DOLocationID int, is_cash int, past boolean")
    found = cash_rates.route_smoothing_comparison(table, F.col("past")).collect()
    assert len(found) == 12 and {(r.n_trips, r.log_loss, r.best) for r in found} == {(n_new, None, False)}


def test_equal_losses_prefer_strong_smoothing_without_pickup_zone(spark):
    rows = [(1, 2, 0, True), (1, 2, 1, True), (5, 6, 1, False)]  # a new zone gets the overall share throughout
    table = spark.createDataFrame(rows, "PULocationID int, DOLocationID int, is_cash int, past boolean")
    best = cash_rates.route_smoothing_comparison(table, F.col("past")).filter("best").collect()
    assert [(r.fallback, r.m) for r in best] == [("overall", 1000)]


def test_correlations_of_screening_features(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 2))
    y = (x[:, 0] + rng.normal(size=200) < 0).astype(int)
    rows = [(float(a), float(b), 0.1, int(t)) for (a, b), t in zip(x, y)]
    table = spark.createDataFrame(rows, "a double, b double, same double, is_cash int").repartition(7)
    found = [tuple(r) for r in screening.correlation_screen(table, {"X": ["same", "b"], "Y": ["a"]}).orderBy("rank").collect()]
    assert [(f, block, rank) for f, block, _, rank in found] == [("a", "Y", 1), ("b", "X", 2), ("same", "X", 3)]
    assert [found[0][2], found[1][2]] == pytest.approx([np.corrcoef(x[:, 0], y)[0, 1], np.corrcoef(x[:, 1], y)[0, 1]])
    assert found[2][2] is None


# ---------------------------------------------------------------- intervals


def test_intervals_agree_with_resampled_rows(spark):
    rng = np.random.default_rng(5)
    actual = rng.choice(3, 400, p=[0.2, 0.6, 0.2])
    predicted = np.where(rng.random(400) < 0.7, actual, rng.choice(3, 400))
    rows = [("r", k, int(a), int(p)) for k, (a, p) in enumerate(zip(actual, predicted))]
    rows += rows[:50] + [("sure", k, k % 2, k % 2) for k in range(30)]
    table = spark.createDataFrame(rows, "run_id string, trip_ref long, actual int, predicted int")
    found = {(r.run_id, r.metric): r for r in intervals.metric_intervals(table).collect()}

    def scores(a, p):
        f1 = [2 * np.sum((a == c) & (p == c)) / max(1, np.sum(a == c) + np.sum(p == c)) for c in range(3)]
        return np.mean(a == p), np.mean(f1), f1[2]

    drawn = []
    for _ in range(4000):
        pick = rng.integers(400, size=400)
        drawn.append(scores(actual[pick], predicted[pick]))
    low, high = np.percentile(drawn, [2.5, 97.5], axis=0)
    for i, metric in enumerate(("accuracy", "macro_f1", "cash_f1")):
        r = found["r", metric]
        assert r.n_rows == 400 and r.value == pytest.approx(scores(actual, predicted)[i])
        assert abs(r.low - low[i]) < 0.1 * (high[i] - low[i]) and abs(r.high - high[i]) < 0.1 * (high[i] - low[i])
    assert tuple(found["sure", "accuracy"])[2:] == (30, 1.0, 1.0, 1.0)
    assert tuple(found["sure", "cash_f1"])[2:] == (30, 0.0, 0.0, 0.0)


# ---------------------------------------------------------------- values of stage records


def test_values_are_checked_wherever_they_stand(spark):
    data = {"shape": {"rows": 5.0, "columns": 2.5}, "columns": "free text", "parameters": {"count": -1}, "removed_row_count": "3",
            "filters": [{"name": "a", "rule": "b", "before_rows": 3, "after_rows": 4, "removed_rows": -1}, {"name": "a"}, 7],
            "deep": [[{"mean": True, "std": 0, "folds": 1, "correlation": -1}]], "values": [[1, 2.5], [None], 4],
            "accuracy": {"support": 1e3}, "f1": None}
    checked, bad_values, bad_items = record_values.check_values(data)
    assert checked == 16
    assert bad_values == ["accuracy", "deep[0][0].folds", "deep[0][0].mean", "f1", "filters[0].removed_rows", "removed_row_count",
                          "shape.columns", "values[0][1]", "values[1][0]"]
    assert bad_items == ["filters[1]", "filters[2]"]

    def body(stage, status="complete"):
        return json.dumps({"schema_version": 1, "stage": stage, "status": status, "generated_at": None, "data": data, "error": None})

    at = dt.datetime(2026, 5, 1)
    rows = [("r", "eda.json", at, body("eda")), ("r", "run.json", at, body("eda")), ("r", "model.json", at, body("model", "failed")),
            ("r", "other.json", at, body("other")), ("s", "run.json", at, "{cut off"), ("s", "eda.json", at, "{}")]
    found = record_values.audit_record_values(spark.createDataFrame(rows, STAGE_RECORDS_SCHEMA)).collect()
    assert [tuple(r) for r in found] == [("r", "eda", checked, bad_values, bad_items)]


# ---------------------------------------------------------------- models


def test_plain_weights_win_accuracy_and_lose_cash(spark, sf001):
    rows = training_jobs.class_weight_tradeoff(spark, sf001).collect()
    assert sorted((r.weighting, r.label) for r in rows) == sorted((w, c) for w in ("none", "balanced", "undersampled") for c in (FLEX, CARD, CASH))
    cash = {r.weighting: r for r in rows if r.label == CASH}
    assert max(cash, key=lambda w: cash[w].accuracy) == min(cash, key=lambda w: cash[w].recall) == "none"
    for w, r in cash.items():
        own = [x for x in rows if x.weighting == w]
        assert sum(x.n_predicted for x in own) == sum(x.support for x in own)
        assert r.accuracy == pytest.approx(sum(x.n_correct for x in own) / sum(x.support for x in own))
        assert r.macro_f1 == pytest.approx(sum(x.f1 for x in own) / 3)


def test_ablated_models_equal_models_fitted_alone(spark, sf0001):
    train, test = training_jobs.labelled_split(spark, sf0001)
    train, test = (part.withColumn("tolls_amount", F.lit(0.0)) for part in (train, test))
    cells = training.ablated_cells(train, test, {"none": [], "constant": ["tolls_amount"], "zones": ["pu", "do", "route"]}, "logistic")
    found = {name: {(r.actual, r.predicted): r.n for r in cells.collect() if r.removed == name} for name in ("none", "constant", "zones")}
    alone = training.fit_chain(train, "logistic").transform(test).groupBy("label", "predicted").count().collect()
    assert found["none"] == found["constant"] == {(r["label"], r["predicted"]): r["count"] for r in alone}
    assert found["zones"] != found["none"] and sum(found["zones"].values()) == test.count()


def test_arriving_trips_are_scored_once_and_blindly(spark, sf0001, tmp_path):
    cutoff = "2026-05-25 00:00:00"
    past = preparation.timed_clean_table(spark, sf0001).filter(f"pickup_time < TIMESTAMP_NTZ '{cutoff}'")
    training.fit_chain(past.select(*CLEAN_COLUMNS, cleaning.label_codes().alias("label")), "logistic").save(f"{tmp_path}/model")
    day = dt.datetime(2026, 5, 26, 10)
    new = dict(tpep_pickup_datetime=day, tpep_dropoff_datetime=day + dt.timedelta(minutes=12))
    first = [trip(**new, fare_amount=10.0 + k, payment_type=k, PULocationID=900 + k) for k in range(6)] + [trip()]
    second = [*first[:3], trip(**new, fare_amount=10.0, payment_type=4, tip_amount=5.0, PULocationID=900), trip(**new, fare_amount=-1.0)]

    def arrive(source, rows, name):
        spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{source}")
        return streaming.score_stream(spark, f"{tmp_path}/{source}", f"{tmp_path}/model", f"{tmp_path}/{name}", f"{tmp_path}/{name}-progress",
                                      cutoff, max_files=1)

    assert arrive("trips", first, "scores").count() == 6
    found = arrive("trips", second, "scores").collect()  # a second start goes on where the first ended
    assert Counter(r.payment_type for r in found) == {0: 1, 1: 1, 2: 1, 3: 1, 4: 2, 5: 1}
    assert all(r.p_flex + r.p_card + r.p_cash == pytest.approx(1) for r in found)
    same = {(r.p_flex, r.p_card, r.p_cash, r.predicted_label) for r in found if r.PULocationID == 900}
    assert len(same) == 1
    at_once = arrive("together", first + second, "scores-at-once").collect()
    assert sorted(map(tuple, at_once)) == sorted(map(tuple, found))
