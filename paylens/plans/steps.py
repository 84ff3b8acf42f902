"""Single-step jobs: one operator of the cleaning and feature recipe over a whole table.

The full jobs (the clean table, the feature build, training) chain these operators in
one plan. Running a step on its own shows what it does to every row, for instance how
many raw rows repeat, which payment codes have no class, or what the ratio features
look like before a model sees them. Each job takes a session and the folder holding the
tables and returns a DataFrame; none of them shuffles except the deduplication steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.features import airport_flag, day_of_week, duration_minutes, pickup_hour, route_key
from paylens.operators import cleaning
from paylens.operators import features as FE
from paylens.operators.cleaning import CARD_CASH_SQL, CLEAN_TRIPS_SQL
from paylens.operators.features import TRIP_FEATURES_SQL
from paylens.plans.preparation import card_cash_table, clean_table
from paylens.plans.sampling import encoded_features
from paylens.sources import read_trips
from paylens.trips import (
    DROPPED_COLUMNS,
    ENCODINGS,
    INTERPRETABLE_EXPORT,
    LABEL,
    PERFORMANCE_EXPORT,
    RAW_COLUMNS,
)

# ---------------------------------------------------------------- scans and row steps


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The raw trips with their declared column types (NaN read as null)."""
    return read_trips(spark, folder)


def dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips with repeated rows removed (rows equal in all raw columns)."""
    return cleaning.dedup_rows(read_trips(spark, folder, RAW_COLUMNS))


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated raw trips without the ten leaky or near-constant columns."""
    return cleaning.drop_columns(cleaning.dedup_rows(read_trips(spark, folder, RAW_COLUMNS)))


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table: deduplication, dropped columns, seven keep rules, derived columns."""
    return clean_table(spark, folder)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven reviewed features and the label of the clean rows, without nulls."""
    return cleaning.feature_table(clean_table(spark, folder))


def binary_target(spark: SparkSession, folder: str) -> DataFrame:
    """Card and cash rows of the clean table with ``is_cash`` (1 for cash)."""
    return card_cash_table(spark, folder)


def map_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw payment code with its class name (null when unmapped) and row count."""
    counts = read_trips(spark, folder, ["payment_type"]).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_rows"))
    return counts.select("payment_type", cleaning.label_names("payment_type").alias(LABEL), "n_rows")


# ---------------------------------------------------------------- derived columns


def trip_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup, drop-off and the trip length in fractional minutes, for every raw trip."""
    raw = read_trips(spark, folder, ["tpep_pickup_datetime", "tpep_dropoff_datetime"])
    return raw.select("tpep_pickup_datetime", "tpep_dropoff_datetime",
                      duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("trip_duration"))


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup hour (0-23) and weekday (Monday = 0) of every raw trip."""
    raw = read_trips(spark, folder, ["tpep_pickup_datetime"])
    return raw.select("tpep_pickup_datetime", pickup_hour("tpep_pickup_datetime").alias("hour"),
                      day_of_week("tpep_pickup_datetime").alias("day_of_week"))


def airport_flag_step(spark: SparkSession, folder: str) -> DataFrame:
    """Both zones of every raw trip and whether either end is an airport zone."""
    raw = read_trips(spark, folder, ["PULocationID", "DOLocationID"])
    return raw.select("PULocationID", "DOLocationID", airport_flag("PULocationID", "DOLocationID").alias("is_airport"))


def route_key_step(spark: SparkSession, folder: str) -> DataFrame:
    """The directed route key '<pickup>_<drop-off>' of every clean trip."""
    clean = clean_table(spark, folder)
    return clean.select("PULocationID", "DOLocationID", route_key("PULocationID", "DOLocationID").alias("route"))


def _feature_view(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return FE.trip_features(card_cash_table(spark, folder)).select(*columns)


LOG_FEATURES = ["trip_distance", "fare_amount", "trip_duration", "log_dist", "log_fare", "log_dur", "tolls", "cbd"]
RATIO_FEATURES = ["trip_distance", "fare_amount", "trip_duration", "fare_per_mile", "fare_per_min", "speed"]
FLAG_FEATURES = ["fare_amount", "tolls_amount", "hour", "day_of_week", "is_flat70", "has_tolls", "is_night",
                 "is_weekend"]
CYCLIC_FEATURES = ["hour", "hour_sin", "hour_cos"]
INTERACTION_FEATURES = ["is_airport", "cbd_congestion_fee", "log_fare", "log_dist", "log_dur", "is_flat70",
                        "air_x_fare", "air_x_dist", "flat70_x_dist", "cbd0_x_dur"]


def log_features(spark: SparkSession, folder: str) -> DataFrame:
    """ln(1 + x) of distance, fare and duration, and tolls and fee as doubles (card and cash rows)."""
    return _feature_view(spark, folder, LOG_FEATURES)


def ratio_features(spark: SparkSession, folder: str) -> DataFrame:
    """Fare per mile, fare per minute and speed, each clipped to its plausible range."""
    return _feature_view(spark, folder, RATIO_FEATURES)


def flag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Flat-fare, tolls, night and weekend indicators."""
    return _feature_view(spark, folder, FLAG_FEATURES)


def cyclic_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Sine and cosine of the pickup hour on the 24-hour circle."""
    return _feature_view(spark, folder, CYCLIC_FEATURES)


def interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Products of the airport, flat-fare and no-fee indicators with the log features."""
    return _feature_view(spark, folder, INTERACTION_FEATURES)


FEATURE_SETS = {"performance": PERFORMANCE_EXPORT, "interpretable": INTERPRETABLE_EXPORT}


def select_feature_set(spark: SparkSession, folder: str, name: str = "interpretable",
                       encoded: bool = True) -> DataFrame:
    """A named feature set with the three out-of-fold zone encodings, or with the two zone ids."""
    if name not in FEATURE_SETS:
        raise ValueError(f"feature set must be one of {sorted(FEATURE_SETS)}")
    extra = ENCODINGS if encoded else ["PULocationID", "DOLocationID"]
    return encoded_features(spark, folder).select(*FEATURE_SETS[name], *extra, LABEL, "is_cash")


# ---------------------------------------------------------------- reference SQL (DuckDB, views named after tables)

SCAN_PARQUET_SQL = "SELECT * FROM trips"

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM trips"

DROP_COLUMNS_SQL = f"SELECT * EXCLUDE ({', '.join(DROPPED_COLUMNS)}) FROM (SELECT DISTINCT * FROM trips)"

MAP_LABELS_SQL = """
SELECT payment_type,
       CASE payment_type WHEN 0 THEN 'Flex Fare' WHEN 1 THEN '신용카드' WHEN 2 THEN '현금' END AS payment_label,
       count(*) AS n_rows
FROM trips GROUP BY payment_type
"""

TRIP_DURATION_SQL = """
SELECT tpep_pickup_datetime, tpep_dropoff_datetime,
       date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 6e7 AS trip_duration
FROM trips
"""

CALENDAR_PARTS_SQL = """
SELECT tpep_pickup_datetime, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
       CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS day_of_week
FROM trips
"""

AIRPORT_FLAG_SQL = """
SELECT PULocationID, DOLocationID,
       CAST((PULocationID IN (132, 138, 1) OR DOLocationID IN (132, 138, 1)) AS INTEGER) AS is_airport
FROM trips
"""


ROUTE_KEY_SQL = f"""
SELECT PULocationID, DOLocationID, CAST(PULocationID AS VARCHAR) || '_' || CAST(DOLocationID AS VARCHAR) AS route
FROM ({CLEAN_TRIPS_SQL}) c
"""


def _view_sql(columns: list[str]) -> str:
    return f"SELECT {', '.join(columns)} FROM ({TRIP_FEATURES_SQL}) f"


LOG_FEATURES_SQL = _view_sql(LOG_FEATURES)
RATIO_FEATURES_SQL = _view_sql(RATIO_FEATURES)
FLAG_FEATURES_SQL = _view_sql(FLAG_FEATURES)
CYCLIC_HOUR_SQL = _view_sql(CYCLIC_FEATURES)
INTERACTIONS_SQL = _view_sql(INTERACTION_FEATURES)
BINARY_TARGET_SQL = CARD_CASH_SQL
