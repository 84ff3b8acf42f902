"""Distribution and feature jobs over the study's trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import distributions as D
from paylens.operators import features as FE
from paylens.plans.preparation import card_cash_table, clean_table
from paylens.sources import read_trips
from paylens.trips import NUM


def histogram_views(spark: SparkSession, folder: str) -> DataFrame:
    return D.histogram_views(read_trips(spark, folder))


def zone_rate_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return D.zone_rate_histogram(read_trips(spark, folder))


def class_density(spark: SparkSession, folder: str) -> DataFrame:
    return D.class_density(clean_table(spark, folder))


def class_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return D.class_histogram(clean_table(spark, folder))


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    return D.box_summary(read_trips(spark, folder))


def missing_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return D.missing_patterns(read_trips(spark, folder))


def kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    return D.kernel_density(clean_table(spark, folder))


def quantile_bins(spark: SparkSession, folder: str) -> DataFrame:
    return D.quantile_bins(card_cash_table(spark, folder).cache())


def interaction_curve(spark: SparkSession, folder: str) -> DataFrame:
    return D.interaction_curve(card_cash_table(spark, folder).cache())


def winsorize(spark: SparkSession, folder: str) -> DataFrame:
    k = card_cash_table(spark, folder).cache()
    return D.winsorize(k.select(*NUM, "payment_label"), NUM)


def fixed_bins(spark: SparkSession, folder: str) -> DataFrame:
    return D.fixed_bins(card_cash_table(spark, folder))


def trip_features(spark: SparkSession, folder: str) -> DataFrame:
    return FE.trip_features(card_cash_table(spark, folder))


def one_hot_hour(spark: SparkSession, folder: str) -> DataFrame:
    k = card_cash_table(spark, folder).cache()
    return FE.one_hot(k, "hour")


def feature_shape_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Shape-dependent summary of every screening feature of F."""
    from paylens.plans.sampling import encoded_features
    from paylens.trips import PERFORMANCE
    return D.feature_shape_summary(encoded_features(spark, folder), PERFORMANCE)
