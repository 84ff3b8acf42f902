"""The taxi-payment recipe: column roles, labels and thresholds of the study.

Operators elsewhere take column names and thresholds as parameters; this module holds the
values that the trip study uses, in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 columns of the raw trip feed, in file order, with their Spark types.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Columns dropped before cleaning: five are null exactly on flex rows, three reveal the
# label through their values, two are near-constant.
NULL_ON_FLEX = ["passenger_count", "RatecodeID", "store_and_fwd_flag", "congestion_surcharge", "Airport_fee"]
LEAKY_VALUES = ["tip_amount", "total_amount", "extra"]
NEAR_CONSTANT = ["mta_tax", "improvement_surcharge"]
DROPPED_COLUMNS = NULL_ON_FLEX + LEAKY_VALUES + NEAR_CONSTANT

# Feature roles of the clean table.
NUM = ["trip_distance", "fare_amount", "trip_duration", "cbd_congestion_fee", "tolls_amount"]
CAT = ["PULocationID", "DOLocationID", "hour", "day_of_week", "VendorID", "is_airport"]
LABEL = "payment_label"
CLEAN_COLUMNS = NUM + CAT + [LABEL]

# Payment codes and class names: 0 flex fare, 1 card, 2 cash.
FLEX, CARD, CASH = "Flex Fare", "신용카드", "현금"
CLASS_NAMES = {0: FLEX, 1: CARD, 2: CASH}
CLASS_CODES = {FLEX: 0, CARD: 1, CASH: 2}
PROBABILITY_COLUMNS = {0: "p_flex", 1: "p_card", 2: "p_cash"}

# Airport zones (JFK, LaGuardia, Newark) and night hours.
JFK, LGA, EWR = 132, 138, 1
AIRPORT_ZONES = [JFK, LGA, EWR]
NIGHT_HOURS = [22, 23, 0, 1, 2, 3, 4, 5]

# Observation window of the study: pickups in May 2026.
WINDOW_START = "2026-05-01 00:00:00"
WINDOW_END = "2026-06-01 00:00:00"

# Seed, test share, tuning limits, smoothing and encoding folds of the study.
SEED = 42
TEST_SHARE = 0.2
TUNING_ROWS = 500_000
CV_FOLDS = 3
SMOOTHING_M = 100.0
ENCODING_FOLDS = 5
SCREENING_ROWS = 400_000

# Right-closed distance bands (miles) used for JFK breakdowns.
DISTANCE_EDGES = [0.0, 2.0, 5.0, 10.0, 14.0, 18.0, 25.0, 300.0]

# Feature blocks of the screening analysis.
BLOCKS = {
    "A": ["log_dist", "log_fare", "log_dur", "tolls", "cbd"],
    "B": ["fare_per_mile", "fare_per_min", "speed", "is_flat70", "has_tolls"],
    "C": ["hour_sin", "hour_cos", "is_night", "is_weekend"],
    "D": ["pu_te", "do_te", "route_te", "is_airport"],
    "E": ["air_x_fare", "air_x_dist", "flat70_x_dist", "cbd0_x_dur"],
}

# Named feature sets: the 22-column screening set, and its 19-column export without
# the three encodings; the 6-column interpretable set and its 3-column export.
PERFORMANCE_EXPORT = NUM + BLOCKS["B"] + ["hour", "day_of_week", "is_night", "is_weekend", "is_airport"] + BLOCKS["E"]
PERFORMANCE = PERFORMANCE_EXPORT + ["pu_te", "do_te", "route_te"]
INTERPRETABLE_EXPORT = ["log_fare", "fare_per_mile", "hour_cos"]
INTERPRETABLE = INTERPRETABLE_EXPORT + ["pu_te", "do_te", "route_te"]
RAW_SET = NUM + ["PULocationID", "DOLocationID", "hour", "day_of_week", "is_airport"]
ENCODINGS = ["pu_te", "do_te", "route_te"]
