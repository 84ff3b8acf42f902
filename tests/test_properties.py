"""Properties of sampling, encoding, screening, training, streaming and audits."""

import json
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.operators import encoding, sampling, screening, stats, training
from paylens.operators.cleaning import binary_target, clean_trips, label_codes
from paylens.plans import preparation
from paylens.sources import read_trips
from paylens.streaming import jobs as streaming


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return preparation.stored_clean_table(spark, sf001)


def test_exact_sample_size_repeatable_and_subset(spark, clean):
    a = sampling.sample_exact(clean, 1000, 42)
    b = sampling.sample_exact(clean, 1000, 42)
    c = sampling.sample_exact(clean, 1000, 7)
    assert a.count() == 1000
    assert a.exceptAll(b).count() == 0
    assert a.exceptAll(c).count() > 0
    assert a.exceptAll(clean).count() == 0


def test_bucketed_rank_is_a_permutation(spark, clean):
    ranked = sampling.hash_rank(clean, 42, strata=["payment_label"], rows_per_bucket=500)
    per = ranked.groupBy("payment_label").agg(F.count(F.lit(1)).alias("n"), F.min("_rank").alias("lo"),
                                               F.max("_rank").alias("hi"),
                                               F.count_distinct("_rank").alias("d")).collect()
    for r in per:
        assert r["lo"] == 1 and r["hi"] == r["n"] == r["d"]


def test_split_is_disjoint_complete_and_stratified(spark, clean):
    split = sampling.stratified_split(clean, 0.2, 42).cache()
    n = clean.count()
    assert split.count() == n
    test = split.filter("part = 'test'")
    assert test.count() == int(np.ceil(0.2 * n - 1e-9))
    back = split.drop("part")
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
    counts = {r[0]: r[1] for r in clean.groupBy("payment_label").count().collect()}
    tests = {r[0]: r[1] for r in test.groupBy("payment_label").count().collect()}
    quotas = sampling.largest_remainder(counts, test.count())
    assert tests == quotas


def test_folds_balanced(spark, clean):
    k = sampling.kfold_assign(binary_target(clean), 5, 42)
    sizes = sorted((r[0], r[1]) for r in k.groupBy("fold").count().collect())
    n = sum(s for _, s in sizes)
    assert [s for _, s in sizes] == [n // 5 + (1 if i < n % 5 else 0) for i in range(5)]
    sk = sampling.stratified_kfold(clean, 3, 42)
    per = sk.groupBy("payment_label", "fold").count().groupBy("payment_label").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r["spread"] <= 1 for r in per)


def test_out_of_fold_encoding_ignores_own_label(spark):
    rows = [(z, d, y, f) for z, d, y, f in [(1, 2, 1, 0), (1, 2, 0, 1), (1, 3, 1, 2), (2, 2, 0, 0), (2, 3, 1, 1),
                                            (1, 2, 0, 2), (2, 2, 1, 0), (1, 3, 0, 1)]]
    schema = "PULocationID int, DOLocationID int, is_cash int, fold int"
    base = encoding.target_encode_oof(spark.createDataFrame(rows, schema), m=1.0).orderBy(
        "fold", "PULocationID", "DOLocationID", "is_cash").collect()
    flipped = [(z, d, 1 - y if i == 0 else y, f) for i, (z, d, y, f) in enumerate(rows)]
    other = encoding.target_encode_oof(spark.createDataFrame(flipped, schema), m=1.0)
    first = other.filter("fold = 0 AND PULocationID = 1 AND DOLocationID = 2").first()
    own = [r for r in base if r["fold"] == 0 and r["PULocationID"] == 1 and r["DOLocationID"] == 2][0]
    for c in ("pu_te", "do_te", "route_te"):
        assert first[c] == pytest.approx(own[c])
        assert 0.0 <= own[c] <= 1.0


def test_logit_matches_newton_solution(spark):
    rng = np.random.RandomState(0)
    x = rng.normal(size=(400, 2))
    p = 1 / (1 + np.exp(-(0.3 + 1.2 * x[:, 0] - 0.7 * x[:, 1])))
    y = (rng.uniform(size=400) < p).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, is_cash double")
    fit = screening.fit_logit(df, ["a", "b"])
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    xm = np.column_stack([z, np.ones(len(z))])
    beta = np.zeros(3)
    for _ in range(50):
        mu = 1 / (1 + np.exp(-xm @ beta))
        beta += np.linalg.solve(xm.T @ (xm * (mu * (1 - mu))[:, None]), xm.T @ (y - mu))
    assert fit["coef"] == pytest.approx(list(beta[:2]), rel=1e-5)
    assert fit["intercept"] == pytest.approx(beta[2], rel=1e-5)
    ll = float(np.sum(y * (xm @ beta) - np.log1p(np.exp(xm @ beta))))
    assert fit["ll"] == pytest.approx(ll, rel=1e-6)
    n1 = y.sum()
    assert fit["ll0"] == pytest.approx(n1 * np.log(n1 / 400) + (400 - n1) * np.log(1 - n1 / 400), rel=1e-9)


def test_vif_matches_least_squares(spark):
    rng = np.random.RandomState(1)
    a = rng.normal(size=300)
    b = a * 0.8 + rng.normal(size=300) * 0.5
    c = rng.normal(size=300)
    df = spark.createDataFrame([(float(i), float(j), float(k)) for i, j, k in zip(a, b, c)], "a double, b double, c double")
    vifs = screening.vif_values(df, ["a", "b", "c"])
    xm = np.column_stack([b, c, np.ones(300)])
    resid = a - xm @ np.linalg.lstsq(xm, a, rcond=None)[0]
    r2 = 1 - resid.var() / a.var()
    assert vifs["a"] == pytest.approx(1 / (1 - r2), rel=1e-6)
    shifted = df.select((F.col("a") * 3 + 5).alias("a"), "b", "c")
    assert screening.vif_values(shifted, ["a", "b", "c"])["a"] == pytest.approx(vifs["a"], rel=1e-6)


def test_mann_whitney_against_direct_ranks(spark):
    vals = [("신용카드", v) for v in [1, 2, 2, 3, 5, 8]] + [("현금", v) for v in [2, 4, 4, 9]]
    df = spark.createDataFrame([(g, float(v)) for g, v in vals], "payment_label string, fare_amount double")
    out = stats.mann_whitney(df, ["fare_amount"]).first()
    allv = np.array([v for _, v in vals], dtype=float)
    order = allv.argsort(kind="mergesort")
    ranks = np.empty(len(allv))
    ranks[order] = np.arange(1, len(allv) + 1)
    for v in np.unique(allv):
        ranks[allv == v] = ranks[allv == v].mean()
    ra = ranks[:6].sum()
    assert out["u"] == pytest.approx(ra - 6 * 7 / 2)
    ranked = stats.midranks(spark.createDataFrame([("f", float(v), int((allv == v).sum())) for v in np.unique(allv)],
                                                  "feature string, v double, t bigint"), rows_per_bucket=2)
    got = {r["v"]: r["midrank"] for r in ranked.collect()}
    for v in np.unique(allv):
        assert got[float(v)] == pytest.approx(ranks[allv == v][0])


def test_unknown_label_fails(spark):
    df = spark.createDataFrame([("현금",), ("cash",)], "payment_label string")
    with pytest.raises(Exception):
        df.select(label_codes()).collect()


def test_chain_reload_predicts_the_same(spark, clean, tmp_path):
    data = clean.withColumn("label", label_codes())
    model = training.fit_chain(data, "logistic", {"C": 1.0})
    path = str(tmp_path / "chain")
    model.write().overwrite().save(path)
    from pyspark.ml import PipelineModel
    a = model.transform(data).select("predicted", "p_flex", "p_card", "p_cash")
    b = PipelineModel.load(path).transform(data).select("predicted", "p_flex", "p_card", "p_cash")
    assert a.exceptAll(b).count() == 0
    sums = a.select((F.col("p_flex") + F.col("p_card") + F.col("p_cash")).alias("s")).agg(
        F.min("s"), F.max("s")).first()
    assert abs(sums[0] - 1) < 1e-6 and abs(sums[1] - 1) < 1e-6


def test_streaming_dedup_across_batches(spark, sf0001):
    raw = read_trips(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="paylens-stream-")
    src = os.path.join(folder, "in")
    # Three input files; the third repeats rows of the first, so dedup must span batches.
    raw.limit(1000).write.parquet(os.path.join(src, "a"))
    raw.subtract(raw.limit(1000)).write.mode("overwrite").parquet(os.path.join(src, "b"))
    raw.limit(300).write.mode("overwrite").parquet(os.path.join(src, "c"))
    files = [os.path.join(dp, f) for dp, _, fs in os.walk(src) for f in fs if f.endswith(".parquet")]
    flat = os.path.join(folder, "flat")
    os.makedirs(flat)
    for i, f in enumerate(sorted(files)):
        os.link(f, os.path.join(flat, f"part-{i:03d}.parquet"))
    out = streaming.clean_stream(spark, flat, os.path.join(folder, "out"), os.path.join(folder, "ckpt"), max_files=1)
    expected = clean_trips(raw)
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def _record(run, stage, body, ts="2026-08-01 00:00:00"):
    import datetime as dt
    return (run, f"{stage}.json", dt.datetime.fromisoformat(ts), body)


def test_out_of_fold_encoding_matches_brute_force(spark):
    rng = np.random.RandomState(3)
    rows = [(int(rng.randint(1, 4)), int(rng.randint(1, 3)) if i % 9 else None, int(rng.randint(0, 2)),
             int(rng.randint(0, 3))) for i in range(120)]
    schema = "PULocationID int, DOLocationID int, is_cash int, fold int"
    got = encoding.target_encode_oof(spark.createDataFrame(rows, schema), m=2.0).collect()
    assert len(got) == len(rows)

    def expected(row, kind):
        key = {"pu": lambda r: r[0], "do": lambda r: r[1],
               "route": lambda r: None if r[0] is None or r[1] is None else f"{r[0]}_{r[1]}"}[kind]
        others = [r for r in rows if r[3] != row[3]]
        prior = sum(r[2] for r in others) / len(others)
        k = key(row)
        same = [r for r in others if k is not None and key(r) == k]
        if not same:
            return prior
        return (sum(r[2] for r in same) + 2.0 * prior) / (len(same) + 2.0)

    want = sorted((r[0] or 0, r[1] or 0, r[2], r[3], expected(r, "pu"), expected(r, "do"), expected(r, "route"))
                  for r in rows)
    have = sorted((r["PULocationID"] or 0, r["DOLocationID"] or 0, r["is_cash"], r["fold"], r["pu_te"], r["do_te"],
                   r["route_te"]) for r in got)
    for w, h in zip(want, have):
        assert w[:4] == h[:4]
        assert h[4:] == pytest.approx(w[4:])


def test_near_constant_columns_match_pandas(spark, odd):
    from paylens.operators.profiling import near_constant_columns
    raw = read_trips(spark, odd)
    got = {r["column_name"]: r for r in near_constant_columns(raw).collect()}
    pdf = raw.toPandas()
    assert list(got) == list(pdf.columns)
    for c in pdf.columns:
        s = pdf[c].dropna()
        if s.empty:
            assert got[c]["n_distinct"] == 0 and got[c]["top_share"] is None
            continue
        counts = s.value_counts()
        best = counts.max()
        top = min(v for v, n in counts.items() if n == best)
        assert got[c]["n_distinct"] == len(counts)
        assert got[c]["top_share"] == pytest.approx(best / len(s))
        if np.issubdtype(pdf[c].dtype, np.datetime64):
            assert got[c]["top_value"] == str(top)[:19]
        elif isinstance(top, str):
            assert got[c]["top_value"] == top
        else:
            assert float(got[c]["top_value"]) == pytest.approx(float(top))


def test_stored_clean_table_is_written_once_per_folder(spark, sf0001):
    first = preparation.stored_clean_table(spark, sf0001)
    again = preparation.stored_clean_table(spark, sf0001)
    assert sorted(first.inputFiles()) == sorted(again.inputFiles())
    fresh = preparation.prepare_clean_trips(spark, sf0001)
    assert sorted(fresh.inputFiles()) != sorted(first.inputFiles())
    assert sorted(preparation.stored_clean_table(spark, sf0001).inputFiles()) == sorted(fresh.inputFiles())
    assert fresh.count() == again.count()


def test_feature_table_follows_the_stored_clean_table(spark, sf0001):
    from paylens.plans import sampling as plan_sampling
    first = plan_sampling.encoded_features(spark, sf0001)
    again = plan_sampling.encoded_features(spark, sf0001)
    assert sorted(first.inputFiles()) == sorted(again.inputFiles())
    preparation.prepare_clean_trips(spark, sf0001)
    fresh = plan_sampling.encoded_features(spark, sf0001)
    assert sorted(fresh.inputFiles()) != sorted(first.inputFiles())
    assert fresh.count() == first.count()
