"""Jobs that look forward in time, compare parts or runs, and the summaries built beside them."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paylens.operators import cleaning, distributions, drift, metrics, profiling, run_history
from paylens.plans import forecasts, preparation, sampling, training
from paylens.sources.tables import STAGE_RECORDS_SCHEMA
from paylens.trips import CARD, CASH, FLEX, NUM, RAW_SCHEMA



def trip(**changes):
    """A made-up clean card trip of two miles, with some values changed."""
    at = dt.datetime(2026, 5, 4, 10)
    usual = dict(VendorID=2, tpep_pickup_datetime=at, tpep_dropoff_datetime=at + dt.timedelta(minutes=9), trip_distance=2.0,
                 PULocationID=7, DOLocationID=8, payment_type=1, fare_amount=12.0, cbd_congestion_fee=0.0, tolls_amount=0.0)
    row = usual | changes
    return tuple(row.get(f.name) for f in RAW_SCHEMA.fields)


def test_new_trips_are_encoded_by_past_ones(spark, tmp_path):
    new = dt.datetime(2026, 5, 26)
    past = [trip(fare_amount=10.0 + k, payment_type=2 if k < 3 else 1) for k in range(10)]
    past += [trip(PULocationID=9, fare_amount=50.0 + k, payment_type=k % 3) for k in range(6)]

    def encoded(folder, codes):
        later = [trip(tpep_pickup_datetime=new, tpep_dropoff_datetime=new + dt.timedelta(minutes=5), payment_type=code,
                      PULocationID=zone, DOLocationID=drop) for code, (zone, drop) in zip(codes, [(7, 8), (8, 7), (500, 8)])]
        spark.createDataFrame(past + later, RAW_SCHEMA).write.parquet(f"{tmp_path}/{folder}/trips.parquet")
        return sorted((r.pu_te, r.do_te, r.route_te) for r in forecasts.encode_new_trips(spark, f"{tmp_path}/{folder}").collect())

    # 14 past card and cash trips, 5 of them cash; zone 7 has 10 and 3, drop-off 8 has all.
    prior = 5 / 14
    pu, do = (3 + 100 * prior) / 110, (5 + 100 * prior) / 114
    expected = sorted([(pu, do, pu), (prior, prior, prior), (prior, do, prior)])
    for folder, codes in (("a", [1, 2, 0]), ("b", [0, 1, 2])):
        for found, wanted in zip(encoded(folder, codes), expected, strict=True):
            assert found == pytest.approx(wanted)


def test_without_past_trips_encodings_are_null(spark, sf0001):
    found = forecasts.encode_new_trips(spark, sf0001, cutoff="2026-05-01 00:00:00")
    assert found.count() == preparation.stored_clean_table(spark, sf0001).count() == found.filter("pu_te IS NULL AND route_te IS NULL").count()


def test_later_days_are_scored_by_a_model_of_earlier_ones(spark, sf0001, monkeypatch):
    seen, fit = [], training.TR.fit_chain
    monkeypatch.setattr(forecasts.TR, "fit_chain", lambda rows, *how: seen.append(rows.count()) or fit(rows, *how))
    rows = forecasts.time_split_evaluation(spark, sf0001).collect()
    times = preparation.timed_clean_table(spark, sf0001).select("pickup_time").toPandas().pickup_time
    assert seen == [(times < "2026-05-25").sum()]
    days = times[times >= "2026-05-25"].dt.date.value_counts().to_dict()
    for total in ("support", "n_predicted"):
        assert {day: sum(r[total] for r in rows if r.pickup_date == day) for day in days} == days
    assert len(rows) == 3 * len(days)


def test_one_and_two_stage_models_score_the_same_rows(spark, sf0001):
    rows = training.two_stage_comparison(spark, sf0001).collect()
    assert sorted((r.approach, r.label) for r in rows) == sorted((a, c) for a in ("single", "two_stage") for c in (FLEX, CARD, CASH))
    support = {(r.label, r.support) for r in rows}
    assert len(support) == 3
    for approach in ("single", "two_stage"):
        own = [r for r in rows if r.approach == approach]
        assert sum(r.n_predicted for r in own) == sum(n for _, n in support)
        assert own[0].macro_f1 == pytest.approx(sum(r.f1 for r in own) / 3)
        largest = max(n for _, n in support) / sum(n for _, n in support)
        assert own[0].macro_f1 > 2 * largest / (1 + largest) / 3


def test_threshold_curve_compares_decimals(spark):
    chances = [0.07, 0.069999, 0.29, 0.57, 0.58, 1.0, 0.0, 0.99, 0.005]
    rows = [("r", k, (1, 2, 2, 0, 2, 2, 1, 1, 2)[k], p) for k, p in enumerate(chances)]
    table = spark.createDataFrame(rows + rows[:4] + [("s", 1, 1, 0.5)], "run_id string, trip_ref long, actual int, p_cash double")
    found = {(r.run_id, r.threshold_pct): r for r in metrics.cash_threshold_curve(table).collect()}
    assert len(found) == 2 * 99
    for pct in range(1, 100):
        called = [actual for _, _, actual, p in rows if Decimal(str(p)) * 100 >= pct]
        r = found["r", pct]
        assert (r.n_called, r.n_correct, r.card_called_cash) == (len(called), called.count(2), called.count(1))
        assert r.recall == pytest.approx(called.count(2) / 5) and r.f1 == pytest.approx(2 * called.count(2) / (len(called) + 5))
    best = [pct for (run, pct), r in found.items() if run == "r" and r.best]
    assert best == [min(range(1, 100), key=lambda pct: (-found["r", pct].f1, pct))]
    assert [pct for (run, pct), r in found.items() if run == "s" and r.best] == [1] and found["s", 1].f1 == 0


def stage_files(run, macro_f1, **changes):
    """Made-up records of one run whose numbers agree, with some payloads replaced."""
    data = {"run": {}, "eda": {},
            "preprocessing": {"input_shape": {"rows": 110, "columns": 20}, "output_shape": {"rows": 100, "columns": 12},
                              "removed_row_count": 10, "retention_ratio": 0.9091},
            "model": {"split": {"train_samples": 80, "validation_samples": 0, "test_samples": 20},
                      "model": {"id": "m1", "training_seconds": 4}},
            "evaluation": {"model_id": "m1", "metrics": {"accuracy": 0.5, "macro_f1": macro_f1},
                           "class_metrics": [{"label": "a", "support": 20}]}} | changes
    at = dt.datetime(2026, 5, 1)
    return [(run, f"{stage}.json", at, part if isinstance(part, str) else json.dumps(
        {"schema_version": 1, "stage": stage, "status": "complete", "generated_at": None, "data": part, "error": None}))
        for stage, part in data.items()]


def test_history_ranks_runs_whose_records_agree(spark):
    rows = [*stage_files("b", 0.6), *stage_files("a", 0.6), *stage_files("c", 0.7), *stage_files("d", 0.9, evaluation="{cut off"),
            *stage_files("e", 0.9, model={"split": {"test_samples": "20"}, "model": {"id": 5}})]
    rows += [("c", "model.json", dt.datetime(2026, 5, 2), stage_files("c", 0)[3][3].replace('"test_samples": 20', '"test_samples": 21')),
             ("a", "model.json", dt.datetime(2026, 4, 2), "an older version")]
    found = {r.run_id: r for r in run_history.run_history(spark.createDataFrame(rows, STAGE_RECORDS_SCHEMA)).collect()}
    assert {k: (r.n_complete, r.consistent, r["rank"]) for k, r in found.items()} == {
        "a": (5, True, 1), "b": (5, True, 2), "c": (5, False, None), "d": (4, False, None), "e": (5, False, None)}
    assert tuple(found["a"])[1:9] == (5, 110, 100, "m1", 4.0, 20, 0.5, 0.6)
    assert found["d"].macro_f1 is None and (found["e"].model_id, found["e"].test_rows, found["e"].training_seconds) == (None, None, None)


def test_drift_between_parts(spark):
    rows = [("train", float(k), "a" if k < 6 else "b") for k in range(8)] + [("test", float(k * k), "c" if k else "a") for k in range(4)]
    found = {r.feature: r for r in drift.train_test_drift(spark.createDataFrame(rows, "part string, x double, level string"), ["x"], ["level"]).collect()}
    x = found["x"]
    assert (x.n_train, x.n_test, x.train_mean, x.test_mean, x.diff_mean) == (8, 4, 3.5, 3.5, 0.0)
    assert (x.diff_q25, x.diff_q50, x.diff_q75) == (0.75 - 1.75, 2.5 - 3.5, 5.25 - 5.25)
    assert found["level"].share_distance == pytest.approx((0.5 + 0.25 + 0.75) / 2) and found["level"].diff_mean is None


def test_drift_keeps_the_mean_of_the_whole_table(spark, sf0001):
    clean = preparation.stored_clean_table(spark, sf0001)
    means = clean.agg(*[F.avg(c).alias(c) for c in NUM]).first()
    found = sampling.train_test_drift(spark, sf0001).collect()
    assert len(found) == 11
    for r in found:
        if r.feature in NUM:
            assert (r.n_train * r.train_mean + r.n_test * r.test_mean) / clean.count() == pytest.approx(means[r.feature])
        else:
            assert 0 <= r.share_distance < 0.5


def test_summary_starts_with_repeated_rows(spark):
    rows = [trip(), trip(), trip(), trip(fare_amount=0.0), trip(fare_amount=0.0), trip(trip_distance=500.0), trip(payment_type=4), trip(VendorID=1)]
    r = profiling.preprocessing_summary(spark.createDataFrame(rows, RAW_SCHEMA)).first()
    assert (r.input_rows, r.output_rows, r.removed_row_count, r.retention_ratio, r.removed_column_count) == (8, 2, 6, 0.25, 10)
    assert [(f.before_rows, f.after_rows, f.removed_rows) for f in r.funnel] == [
        (8, 5, 3), (5, 4, 1), (4, 4, 0), (4, 3, 1), (3, 3, 0), (3, 2, 1), (2, 2, 0), (2, 2, 0)]
    assert r.funnel[0].rule == "distinct rows"
    assert profiling.preprocessing_summary(spark.createDataFrame([], RAW_SCHEMA)).first().retention_ratio == 0


def test_equal_zone_rates_share_one_bin(spark):
    rows = spark.createDataFrame([(zone, 2 if k < 1 else 1) for zone in (3, 4) for k in range(4)], "PULocationID int, payment_type long")
    found = distributions.zone_rate_histogram(rows, min_n=4).orderBy("bin").collect()
    assert [r.n_zones for r in found] == [0] * 20 + [2] + [0] * 19
    assert found[0].lo == 24.5 and found[20].lo == 25 and found[39].hi == 25.5
    assert all(a.hi == pytest.approx(b.lo) for a, b in zip(found, found[1:]))


def test_funnel_is_written_with_the_clean_trips(spark, sf0001, tmp_path, caplog):
    preparation.prepare_clean_trips(spark, sf0001, f"{tmp_path}/clean")
    funnel = spark.read.parquet(f"{tmp_path}/clean-funnel")
    assert sorted(funnel.collect()) == sorted(preparation.filter_funnel(spark, sf0001).collect())
    assert cleaning.unreviewed_columns(spark.createDataFrame([(1, 2)], "VendorID int, surprise int")) == ["surprise"]
    assert "surprise" in caplog.text


def test_scoring_jobs_fit_the_tuned_model(spark, sf0001, monkeypatch):
    fits, fit = [], training.TR.fit_chain
    monkeypatch.setattr(training.TR, "fit_chain", lambda train, *how: fits.append(how) or fit(train, *how))
    scored = training.batch_predict(spark, sf0001)
    assert scored.count() == preparation.stored_clean_table(spark, sf0001).count()
    assert scored.filter("abs(p_flex + p_card + p_cash - 1) > 1e-6").count() == 0
    assert training.model_roundtrip(spark, sf0001).first()["ok"]
    assert fits == [(training.TUNED_FAMILY, training.TUNED_PARAMS)] * 2


def test_trials_share_the_folds(spark, sf0001):
    found = training.tune_models(spark, sf0001, trials=2, families=["logistic"]).collect()
    assert [r.trial for r in found] == [0, 1] and sum(r.is_best for r in found) == 1
    best = max(found, key=lambda r: r.cv_macro_f1)
    assert best.is_best or best.cv_macro_f1 == found[0].cv_macro_f1
    alone = training.cross_validate(spark, sf0001, "logistic", json.loads(best.params)).filter("fold = -1").first()
    assert alone.macro_f1 == pytest.approx(best.cv_macro_f1, abs=1e-6)
