"""Jobs that learn from earlier trips only and apply what they learnt to later ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import cash_rates
from paylens.operators import encoding as E
from paylens.operators import training as TR
from paylens.operators.cleaning import binary_target, label_codes
from paylens.operators.metrics import label_scores
from paylens.plans.preparation import timed_clean_table
from paylens.trips import CLEAN_COLUMNS

CUTOFF = "2026-05-25 00:00:00"


def is_past(cutoff: str) -> Column:
    return F.col("pickup_time") < F.lit(cutoff).cast("timestamp_ntz")


def past_and_new(spark: SparkSession, folder: str, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Clean trips picked up before the cutoff, and all others, each with its ``pickup_time``."""
    clean = timed_clean_table(spark, folder)
    return clean.filter(is_past(cutoff)), clean.filter(~is_past(cutoff))


def encode_new_trips(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Newer trips with the smoothed cash rates that past trips give their zones and routes."""
    past, new = past_and_new(spark, folder, cutoff)
    encoded = E.apply_target_encoding(new.select(*CLEAN_COLUMNS), E.target_encode(binary_target(past)))
    return encoded.select(*[c for c in CLEAN_COLUMNS if c in encoded.columns], *[f"{kind}_te" for kind in E.KINDS])


def route_smoothing_comparison(spark: SparkSession, folder: str, cutoff: str = CUTOFF) -> DataFrame:
    """Which smoothing and fallback let past cash rates of routes predict later trips best."""
    return cash_rates.route_smoothing_comparison(binary_target(timed_clean_table(spark, folder)), is_past(cutoff))


def time_split_evaluation(spark: SparkSession, folder: str, cutoff: str = CUTOFF, family: str = "logistic",
                          params: dict | None = None) -> DataFrame:
    """Scores per later day and class of the payment model fitted on the trips before the cutoff."""
    past, new = past_and_new(spark, folder, cutoff)
    model = TR.fit_chain(past.select(*CLEAN_COLUMNS, label_codes().alias("label")), family, params)
    scored = model.transform(new.withColumn("label", label_codes()))
    cells = scored.groupBy(F.to_date("pickup_time").alias("pickup_date"), F.col("label").alias("actual"), "predicted").agg(
        F.count(F.lit(1)).alias("n"))
    return label_scores(cells, ["pickup_date"])
