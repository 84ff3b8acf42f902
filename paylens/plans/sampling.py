"""Sampling, splitting, fold and encoding jobs over the clean trip table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import cash_rates
from paylens.operators import encoding as E
from paylens.operators import features as FE
from paylens.operators import sampling as S
from paylens.operators.cleaning import binary_target, label_codes
from paylens.operators.drift import train_test_drift as train_test_drift_of
from paylens.operators.profiling import pearson
from paylens.plans.preparation import stored_card_cash_table, stored_clean_path, stored_clean_table
from paylens.session import scratch_path
from paylens.sources import write_parquet
from paylens.trips import (
    ENCODING_FOLDS,
    INTERPRETABLE_EXPORT,
    LABEL,
    PERFORMANCE_EXPORT,
    SEED,
    TEST_SHARE,
    TUNING_ROWS,
)

FEATURES_PREFIX = "paylens.preparedFeatures."
FOLD_VIEW = ["trip_distance", "fare_amount", "trip_duration", "PULocationID", "DOLocationID", LABEL, "fold"]


def sample_exact(spark: SparkSession, folder: str) -> DataFrame:
    return S.sample_exact(stored_clean_table(spark, folder), n=40_000, seed=SEED)


def sample_per_class(spark: SparkSession, folder: str) -> DataFrame:
    return S.sample_per_class(stored_clean_table(spark, folder), n=5_000, seed=SEED)


def split_table(spark: SparkSession, folder: str) -> DataFrame:
    """C with part 'train' / 'test', stored so that later steps see one fixed split."""
    split = S.stratified_split(stored_clean_table(spark, folder), TEST_SHARE, SEED)
    path = scratch_path(spark, "split")
    write_parquet(split, path)
    return spark.read.parquet(path)


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    return split_table(spark, folder)


def train_test_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the training and the test rows of the stratified split, per model feature."""
    return train_test_drift_of(split_table(spark, folder))


def train_rows(spark: SparkSession, folder: str) -> DataFrame:
    return split_table(spark, folder).filter(F.col("part") == "train").drop("part")


def stratified_subsample(spark: SparkSession, folder: str) -> DataFrame:
    return S.stratified_subsample(train_rows(spark, folder), TUNING_ROWS, SEED)


def kfold_assign(spark: SparkSession, folder: str) -> DataFrame:
    return S.kfold_assign(stored_card_cash_table(spark, folder), ENCODING_FOLDS, SEED).select(*FOLD_VIEW)


def stratified_kfold(spark: SparkSession, folder: str) -> DataFrame:
    tuning = S.stratified_subsample(train_rows(spark, folder), TUNING_ROWS, SEED)
    return S.stratified_kfold(tuning, 3, SEED).select(*FOLD_VIEW)


def target_encode(spark: SparkSession, folder: str) -> DataFrame:
    return E.target_encode(stored_card_cash_table(spark, folder))


def target_encode_multiclass(spark: SparkSession, folder: str) -> DataFrame:
    c = stored_clean_table(spark, folder)
    return E.multiclass_rates(c.withColumn("label", label_codes()), "label")


def encoded_features(spark: SparkSession, folder: str, card_cash: DataFrame | None = None) -> DataFrame:
    """F: trip_features of K with folds and out-of-fold encodings.

    Written once as the diagnostic feature file (every feature and the encodings), so
    that later steps read one fixed fold assignment. ``card_cash`` is a stored K to
    start from; by default K comes from the stored clean table of ``folder``, and the
    session reuses the F it wrote for that clean table (a newly prepared clean table
    gets a new F).
    """
    key = None
    if card_cash is None:
        clean_path = stored_clean_path(spark, folder)
        key = _features_key(clean_path)
        done = spark.conf.get(key, None)
        if done:
            return spark.read.parquet(done)
        card_cash = binary_target(spark.read.parquet(clean_path))
    path = scratch_path(spark, "features_diagnostic")
    write_parquet(features_to_read_once(spark, card_cash), path)
    if key is not None:
        spark.conf.set(key, path)
    return spark.read.parquet(path)


def _features_key(clean_path: str) -> str:
    """Session setting that names the F written for a stored clean table."""
    return FEATURES_PREFIX + hashlib.sha1(clean_path.encode("utf-8")).hexdigest()[:16]


def has_stored_features(spark: SparkSession, folder: str) -> bool:
    return spark.conf.get(_features_key(stored_clean_path(spark, folder)), None) is not None


def features_to_read_once(spark: SparkSession, card_cash: DataFrame) -> DataFrame:
    """The rows of F, of which only the trips with their folds are stored.

    F is several times as wide as the trips. Jobs that keep a few of its rows needn't write it.
    """
    folded = scratch_path(spark, "folded_trips")  # read twice, and dealing folds shuffles every row
    write_parquet(S.kfold_assign(card_cash, ENCODING_FOLDS, SEED), folded)
    return E.target_encode_oof(FE.trip_features(spark.read.parquet(folded)))


def target_encode_oof(spark: SparkSession, folder: str) -> DataFrame:
    """Every card and cash trip with its columns, its fold and its three encodings."""
    own = stored_card_cash_table(spark, folder).columns
    feats = encoded_features(spark, folder)
    return feats.select(*[c for c in own if c in feats.columns], "fold", "pu_te", "do_te", "route_te")


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every screening feature of every card and cash trip, with the encodings."""
    return encoded_features(spark, folder).drop("fold")


def export_feature_sets(spark: SparkSession, folder: str, output_root: str | None = None,
                        feats: DataFrame | None = None) -> DataFrame:
    """One snappy Parquet file per named set (no encodings) and a manifest of them.

    ``feats`` is a stored feature table F to export from; by default it is built.
    """
    root = output_root or scratch_path(spark, "feature_sets")
    feats = feats if feats is not None else encoded_features(spark, folder)
    ids = ["PULocationID", "DOLocationID", LABEL, "is_cash"]
    sets = {"performance": PERFORMANCE_EXPORT, "interpretable": INTERPRETABLE_EXPORT}
    manifest = []
    for name, cols in sets.items():
        path = f"{root}/{name}"
        write_parquet(feats.select(*cols, *ids), path)
        stored = spark.read.parquet(path)
        manifest.append(stored.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("set_name"), "n_rows", F.lit(len(stored.columns)).alias("n_columns")))
    out = manifest[0]
    for m in manifest[1:]:
        out = out.unionByName(m)
    return out


def zone_cash_excess(spark: SparkSession, folder: str) -> DataFrame:
    """Zones where more or fewer trips are paid in cash than their kind of trips explains."""
    return cash_rates.zone_cash_excess(stored_card_cash_table(spark, folder))


def encoding_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of the out-of-fold encodings over the folds, per zone and route."""
    return cash_rates.encoding_stability(encoded_features(spark, folder))


def encoding_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    return encoding_summary(encoded_features(spark, folder))


def encoding_summary(feats: DataFrame) -> DataFrame:
    """Spread of each encoding, the base cash rate and corr(pu_te, do_te)."""
    agg = feats.agg(
        F.avg(F.col("is_cash").cast("double")).alias("base_rate"),
        pearson("pu_te", "do_te")[0].alias("r_pu_do"),
        *[f(c).alias(f"{n}_{c}") for c in ("pu_te", "do_te", "route_te")
          for n, f in (("mean", F.avg), ("sd", F.stddev_samp), ("min", F.min), ("max", F.max))],
    )
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("encoding"), F.col(f"mean_{c}").alias("mean"), F.col(f"sd_{c}").alias("sd"),
                 F.col(f"min_{c}").alias("min"), F.col(f"max_{c}").alias("max"), F.col("base_rate").alias("base_rate"),
                 F.col("r_pu_do").alias("r_pu_do"),
                 F.coalesce(F.abs(F.col("r_pu_do")) >= 0.5, F.lit(False)).alias("redundant"))
        for c in ("pu_te", "do_te", "route_te")])))
