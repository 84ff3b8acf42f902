"""Training, scoring, validation and tuning jobs of the payment classifier."""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.operators import encoding as E
from paylens.operators import sampling as S
from paylens.operators import training as TR
from paylens.operators.cleaning import label_codes
from paylens.operators.metrics import label_scores
from paylens.plans.evaluation import append_run_log_row
from paylens.plans.sampling import split_table
from paylens.session import scratch_path
from paylens.sources import read_run_log, write_parquet
from paylens.trips import CASH, CLASS_NAMES, CLEAN_COLUMNS, LABEL, NUM, SEED, TEST_SHARE, TUNING_ROWS

TRIALS = 20
# The best of 20 logistic trials of tune_models on May trips; scoring jobs fit this model.
TUNED_FAMILY, TUNED_PARAMS = "logistic", {"C": 0.0748}
FAMILIES = ["stochastic_boosting", "boosted_trees", "logistic"]


def labelled_split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Train and test parts of the stratified split with the integer ``label``."""
    split = split_table(spark, folder).withColumn("label", label_codes())
    return split.filter(F.col("part") == "train").drop("part"), split.filter(F.col("part") == "test").drop("part")


def _evaluate(spark: SparkSession, folder: str, family: str, params: dict | None = None) -> DataFrame:
    train, test = labelled_split(spark, folder)
    model = TR.fit_chain(train, family, params)
    return TR.class_scores(model.transform(test))


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    return _evaluate(spark, folder, "logistic", {"C": 1.0})


def two_stage_comparison(spark: SparkSession, folder: str, family: str = "logistic", params: dict | None = None) -> DataFrame:
    """One three-class model against two models in a row, on the same test rows.

    The first of the two tells flex fares from all others, the second card from cash. Each is fitted
    on the rows it is about, with zone encodings of its own target.
    """
    train, test = labelled_split(spark, folder)
    single = TR.fit_chain(train, family, params)
    paid = train.withColumn("label", (F.col("label") > 0).cast("int"))
    flex_or_paid = TR.fit_chain(paid, family, params)
    card_or_cash = TR.fit_chain(train.filter("label > 0").withColumn("label", F.col("label") - 1), family, params)

    scored = single.transform(test).select(*test.columns, F.col("predicted").alias("single"))
    scored = flex_or_paid.transform(scored).select(*test.columns, "single", F.col("predicted").alias("is_paid"))
    scored = card_or_cash.transform(scored).withColumn("two_stage", F.when(F.col("is_paid") == 0, 0).otherwise(F.col("predicted") + 1))
    cells = scored.groupBy("label", "single", "two_stage").agg(F.count(F.lit(1)).alias("n"))
    cells = cells.select(F.col("label").alias("actual"), "n", F.inline(F.array(*[
        F.struct(F.lit(a).alias("approach"), F.col(a).alias("predicted")) for a in ("single", "two_stage")])))
    scores = label_scores(cells, ["approach"])
    return scores.withColumn("macro_f1", F.avg("f1").over(Window.partitionBy("approach")))


def class_weight_tradeoff(spark: SparkSession, folder: str, family: str = "logistic", params: dict | None = None) -> DataFrame:
    """Scores per class of the payment model with plain, balanced and undersampled training rows.

    Undersampling keeps the smallest class whole and as many random rows of every other class.
    """
    train, test = labelled_split(spark, folder)
    smallest = min(S.class_counts(train).values(), default=0)
    prepared = TR.fit_preparation(train)
    models = {"none": TR.fit_prepared(*prepared, family, params, balanced=False),
              "balanced": TR.fit_prepared(*prepared, family, params),
              "undersampled": TR.fit_chain(S.sample_per_class(train, smallest, SEED), family, params, balanced=False)}
    scored, done = test, []
    for weighting, model in models.items():
        scored = model.transform(scored).select(*test.columns, *done, F.col("predicted").alias(weighting))
        done.append(weighting)
    cells = scored.groupBy("label", *models).agg(F.count(F.lit(1)).alias("n")).select(
        F.col("label").alias("actual"), "n", F.inline(F.array(*[
            F.struct(F.lit(w).alias("weighting"), F.col(w).alias("predicted")) for w in models])))
    return with_overall_scores(label_scores(cells, ["weighting"]), "weighting")


def with_overall_scores(scores: DataFrame, by: str) -> DataFrame:
    """Accuracy and macro F1 of each group, on every row of its per-class scores."""
    group = Window.partitionBy(by)
    return scores.withColumn("accuracy", F.sum("n_correct").over(group) / F.sum("support").over(group)).withColumn(
        "macro_f1", F.avg("f1").over(group))


def feature_ablation(spark: SparkSession, folder: str, family: str = "logistic", params: dict | None = None) -> DataFrame:
    """What the payment model loses on the test rows without each of its inputs.

    The two zones and the route go together, as each is nearly known from the others.
    """
    train, test = labelled_split(spark, folder)
    removed = {"none": [], "zones": E.KINDS, **{c: [c] for c in TR.PLAIN_INPUTS}}
    scores = with_overall_scores(label_scores(TR.ablated_cells(train, test, removed, family, params), ["removed"]), "removed")
    cash = F.col("label") == CASH
    found = scores.groupBy("removed").agg(
        F.sum("support").alias("n_test"), F.max("accuracy").alias("accuracy"), F.max("macro_f1").alias("macro_f1"),
        F.max(F.when(cash & (F.col("support") > 0), F.col("recall"))).alias("cash_recall"))
    whole = F.max(F.when(F.col("removed") == "none", F.col("macro_f1"))).over(Window.partitionBy(F.lit(1)))
    return found.withColumn("loss", whole - F.col("macro_f1"))


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _evaluate(spark, folder, "random_forest")


def train_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    return _evaluate(spark, folder, "boosted_trees")


def train_stochastic_boosting(spark: SparkSession, folder: str) -> DataFrame:
    return _evaluate(spark, folder, "stochastic_boosting")


def balanced_weights(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = labelled_split(spark, folder)
    return TR.balanced_weights(train, LABEL).select(LABEL, "n_rows", "weight")


def median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Medians of the numeric features learned on train, filling the test rows."""
    train, test = labelled_split(spark, folder)
    model = TR.MedianImputer(inputCols=NUM).fit(train)
    return model.transform(test.select(*NUM))


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population SD learned on train, applied to the test rows."""
    train, test = labelled_split(spark, folder)
    model = TR.PopulationScaler(inputCols=NUM).fit(train)
    return model.transform(test.select(*NUM))


def fit_scoring_chain(spark: SparkSession, folder: str, family: str = "logistic", params: dict | None = None,
                      model_path: str | None = None) -> DataFrame:
    """Fit the chain on the training rows, save it as one model, and score the test rows."""
    train, test = labelled_split(spark, folder)
    model = TR.fit_chain(train, family, params)
    path = model_path or scratch_path(spark, "scoring_chain")
    model.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(test)
    return scored.select(*CLEAN_COLUMNS, "predicted", "p_flex", "p_card", "p_cash")


def batch_predict(spark: SparkSession, folder: str, family: str = TUNED_FAMILY, params: dict | None = None) -> DataFrame:
    """Score every clean row with the chain fitted on the training split."""
    params = TUNED_PARAMS if params is None and family == TUNED_FAMILY else params
    train, test = labelled_split(spark, folder)
    model = TR.fit_chain(train, family, params)
    everything = train.unionByName(test)
    names = F.create_map(*[x for k, v in CLASS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    scored = model.transform(everything)
    return scored.select("fare_amount", "trip_distance", "PULocationID", LABEL,
                         F.try_element_at(names, F.col("predicted")).alias("predicted_label"),
                         "p_flex", "p_card", "p_cash",
                         *[c for c in CLEAN_COLUMNS if c not in ("fare_amount", "trip_distance", "PULocationID",
                                                                  LABEL)])


def roundtrip_check(spark: SparkSession, model: PipelineModel, test: DataFrame, path: str, n_check: int = 10_000,
                    seed: int = SEED) -> DataFrame:
    """Save, reload and compare predictions on the first ``n_check`` test rows (seeded order)."""
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    ranked = S.hash_rank(test, seed, salt="roundtrip").filter(F.col(S.RANK) <= n_check)
    ranked = ranked.withColumn("_row", F.col(S.RANK)).drop(S.RANK)
    a = model.transform(ranked).select("_row", F.col("predicted").alias("a"))
    b = loaded.transform(ranked).select("_row", F.col("predicted").alias("b"))
    cmp = a.join(b, "_row").agg(F.count(F.lit(1)).alias("n_checked"),
                                F.count_if(F.col("a") != F.col("b")).alias("n_mismatch"))
    checked = cmp.select(F.col("n_checked").cast("bigint"), F.col("n_mismatch").cast("bigint"),
                         (F.col("n_mismatch") == 0).alias("ok"))
    return checked.select("n_checked", F.when(F.col("ok"), F.col("n_mismatch")).otherwise(
        F.raise_error(F.lit("reloaded model predicts differently")).cast("bigint")).alias("n_mismatch"), "ok")


def model_roundtrip(spark: SparkSession, folder: str, family: str = TUNED_FAMILY, params: dict | None = None) -> DataFrame:
    """Save and reload the fitted chain and compare predictions."""
    params = TUNED_PARAMS if params is None and family == TUNED_FAMILY else params
    train, test = labelled_split(spark, folder)
    model = TR.fit_chain(train, family, params)
    return roundtrip_check(spark, model, test, scratch_path(spark, "roundtrip_model"))


def tuning_rows(spark: SparkSession, folder: str) -> DataFrame:
    train, _ = labelled_split(spark, folder)
    rows = S.stratified_kfold(S.stratified_subsample(train, TUNING_ROWS, SEED), 3, SEED)
    path = scratch_path(spark, "tuning_rows")
    write_parquet(rows, path)
    return spark.read.parquet(path).cache()


def cross_validate(spark: SparkSession, folder: str, family: str = "logistic", params: dict | None = None) -> DataFrame:
    return TR.cross_validate(tuning_rows(spark, folder), family, params or {"C": 1.0})


def tune_models(spark: SparkSession, folder: str, trials: int = TRIALS, space: dict | None = None,
                families: list[str] = FAMILIES) -> DataFrame:
    return TR.tune(tuning_rows(spark, folder), families, trials, SEED, 3, space or TR.SEARCH_SPACE).drop("cv_std")


def fit_and_evaluate(spark: SparkSession, folder: str, trials: int = TRIALS, space: dict | None = None,
                     log_path: str | None = None, model_path: str | None = None, families: list[str] = FAMILIES) -> dict:
    """Tune, refit the best on all training rows, evaluate, save, verify the reload, log the run.

    Returns the class report, the confusion cells of the test rows, the chosen family and
    parameters, the CV score and its spread, the seconds of the last fit, and the paths written.
    """
    train, test = labelled_split(spark, folder)
    rows = S.stratified_kfold(S.stratified_subsample(train, TUNING_ROWS, SEED), 3, SEED).cache()
    trials_df = TR.tune(rows, families, trials, SEED, 3, space or TR.SEARCH_SPACE).cache()
    best = trials_df.filter("is_best").first()
    params = json.loads(best["params"])
    started = time.monotonic()
    model = TR.fit_chain(train, best["family"], params)
    seconds = time.monotonic() - started
    scored = model.transform(test).cache()
    report = TR.class_scores(scored).cache()
    cells = TR.confusion_cells(scored, actual="label", predicted="predicted", by=[]).withColumnRenamed(
        "label", "actual").cache()
    mpath = model_path or scratch_path(spark, "payment_model")
    check = roundtrip_check(spark, model, test, mpath).first()
    if not check["ok"]:
        raise RuntimeError("reloaded payment model predicts differently")
    acc = scored.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    f1 = report.agg(F.avg("f1")).first()[0]
    n_train = train.count()
    row = {"run_at": dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S"), "data_file": folder, "n_rows": n_train,
           "n_features": 11, "best_model": best["family"], "best_params": json.dumps(params, sort_keys=True),
           "n_trials": trials * len(families), "cv_folds": 3, "seed": SEED, "test_size": TEST_SHARE,
           "class_weight": True, "scale": True, "cv_macro_f1": float(best["cv_macro_f1"]),
           "test_accuracy": float(acc), "test_macro_f1": float(f1), "model_path": mpath}
    if log_path is None:
        log_path = scratch_path(spark, "run_log")
        write_parquet(read_run_log(spark, folder), log_path, mode="append")
    append_run_log_row(spark, log_path, row)
    return {"report": report, "cells": cells, "family": best["family"], "params": params,
            "cv_macro_f1": float(best["cv_macro_f1"]), "cv_std": best["cv_std"], "seconds": round(seconds, 1), "accuracy": float(acc), "model_path": mpath,
            "n_train": n_train, "log_path": log_path}


def train_payment_model(spark: SparkSession, folder: str, trials: int = TRIALS, space: dict | None = None,
                        log_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """Per-class test scores of the tuned, refitted, saved and logged payment model."""
    return fit_and_evaluate(spark, folder, trials, space, log_path, model_path)["report"]
