"""Profiling, breakdown and data-quality jobs over the study's trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import profiling as P
from paylens.plans.preparation import clean_table
from paylens.session import scratch_path
from paylens.sources import read_csv_as, read_trips, write_csv


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    return P.table_shape(read_trips(spark, folder), clean_table(spark, folder))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return P.class_distribution(clean_table(spark, folder))


def missing_by_column(spark: SparkSession, folder: str) -> DataFrame:
    return P.missing_by_column(read_trips(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.column_profile(read_trips(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return P.describe_numeric(clean_table(spark, folder))


def skewness_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.skewness_profile(clean_table(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return P.correlation_matrix(read_trips(spark, folder))


def correlation_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return P.correlation_ranking(read_trips(spark, folder))


def high_correlation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return P.high_correlation_pairs(read_trips(spark, folder))


def group_medians(spark: SparkSession, folder: str) -> DataFrame:
    return P.group_medians(clean_table(spark, folder))


def crosstab_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.crosstab_counts(clean_table(spark, folder))


def vendor_class_mix(spark: SparkSession, folder: str) -> DataFrame:
    return P.vendor_class_mix(read_trips(spark, folder))


def zone_class_share(spark: SparkSession, folder: str) -> DataFrame:
    return P.zone_class_share(clean_table(spark, folder))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    return P.top_categories(clean_table(spark, folder))


def route_rates(spark: SparkSession, folder: str) -> DataFrame:
    return P.route_rates(clean_table(spark, folder))


def route_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    return P.route_dispersion(P.route_rates(clean_table(spark, folder)))


def rate_by_flag(spark: SparkSession, folder: str) -> DataFrame:
    return P.rate_by_flag(clean_table(spark, folder))


def rate_by_bin(spark: SparkSession, folder: str) -> DataFrame:
    return P.rate_by_bin(clean_table(spark, folder))


def class_mix_by_bin(spark: SparkSession, folder: str) -> DataFrame:
    return P.class_mix_by_bin(clean_table(spark, folder))


def class_mix_by_time(spark: SparkSession, folder: str) -> DataFrame:
    return P.class_mix_by_time(clean_table(spark, folder))


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.quality_summary(read_trips(spark, folder))


def preprocessing_summary(spark: SparkSession, folder: str) -> DataFrame:
    return P.preprocessing_summary(read_trips(spark, folder))


def missingness_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return P.missingness_by_class(read_trips(spark, folder))


def zero_share_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return P.zero_share_by_class(read_trips(spark, folder))


def near_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    return P.near_constant_columns(read_trips(spark, folder))


def sentinel_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.sentinel_counts(read_trips(spark, folder))


def category_tail(spark: SparkSession, folder: str) -> DataFrame:
    return P.category_tail(clean_table(spark, folder))


def trim_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return P.trim_sensitivity(read_trips(spark, folder))


def projection_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return P.projection_duplicates(read_trips(spark, folder))


def total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return P.total_reconciliation(read_trips(spark, folder))


def approx_fare_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_fare_quantiles(clean_table(spark, folder))


def approx_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_route_counts(clean_table(spark, folder))


def write_result_csv(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the class distribution of C as one headered CSV file and read it back."""
    result = P.class_distribution(clean_table(spark, folder))
    out = path or scratch_path(spark, "class_distribution_csv")
    write_csv(result, out, single_file=True)
    return read_csv_as(spark, out, result.schema)
