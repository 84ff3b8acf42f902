"""Derived screening features and indicator encodings of the clean trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.features import trip_feature_columns
from paylens.operators.cleaning import CARD_CASH_SQL
from paylens.trips import CLEAN_COLUMNS


def trip_features(card_cash: DataFrame) -> DataFrame:
    """Card and cash rows with the log, ratio, flag, cyclic and interaction features.

    Column order: the clean-table columns, the 19 derived features, then ``is_cash``.
    """
    base = [c for c in card_cash.columns if c != "is_cash"]
    return card_cash.select(*trip_feature_columns(base), F.col("is_cash").cast("int").alias("is_cash"))


def observed_levels(df: DataFrame, column: str, limit: int = 10_000) -> list:
    """Sorted distinct non-null levels of a low-cardinality column (bounded collect)."""
    rows = df.select(column).filter(F.col(column).isNotNull()).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{column} has more than {limit} levels; use pyspark.ml.feature.OneHotEncoder")
    return sorted(r[0] for r in rows)


def one_hot(df: DataFrame, column: str, drop_first: bool = True, levels: list | None = None,
            keep: list[str] | None = None) -> DataFrame:
    """Indicator columns ``<column>_<level>`` (1.0 / 0.0) per observed level, in order.

    The smallest level is dropped when ``drop_first``. Levels not seen get no column.
    """
    levels = levels if levels is not None else observed_levels(df, column)
    used = levels[1:] if drop_first else levels
    keep = keep if keep is not None else [column]
    return df.select(*[F.col(c) for c in keep],
                     *[(F.col(column) == F.lit(v)).cast("double").alias(f"{column}_{v}") for v in used])


TRIP_FEATURES_SQL = f"""
WITH k AS ({CARD_CASH_SQL})
SELECT {", ".join(c for c in CLEAN_COLUMNS)},
       ln(1 + trip_distance) AS log_dist, ln(1 + fare_amount) AS log_fare, ln(1 + trip_duration) AS log_dur,
       tolls_amount::DOUBLE AS tolls, cbd_congestion_fee::DOUBLE AS cbd,
       least(greatest(fare_amount / trip_distance, 0), 100) AS fare_per_mile,
       least(greatest(fare_amount / trip_duration, 0), 50) AS fare_per_min,
       least(greatest(trip_distance / (trip_duration / 60.0), 0), 80) AS speed,
       CASE WHEN fare_amount BETWEEN 68 AND 72 THEN 1.0 ELSE 0.0 END AS is_flat70,
       CASE WHEN tolls_amount > 0 THEN 1.0 ELSE 0.0 END AS has_tolls,
       CASE WHEN hour IN (22, 23, 0, 1, 2, 3, 4, 5) THEN 1.0 ELSE 0.0 END AS is_night,
       CASE WHEN day_of_week IN (5, 6) THEN 1.0 ELSE 0.0 END AS is_weekend,
       sin(2 * pi() * hour / 24.0) AS hour_sin, cos(2 * pi() * hour / 24.0) AS hour_cos,
       is_airport * ln(1 + fare_amount) AS air_x_fare, is_airport * ln(1 + trip_distance) AS air_x_dist,
       CASE WHEN fare_amount BETWEEN 68 AND 72 THEN 1.0 ELSE 0.0 END * ln(1 + trip_distance) AS flat70_x_dist,
       CASE WHEN cbd_congestion_fee = 0 THEN 1.0 ELSE 0.0 END * ln(1 + trip_duration) AS cbd0_x_dur,
       is_cash
FROM k
"""

ONE_HOT_HOUR_SQL = f"""
WITH k AS ({CARD_CASH_SQL})
SELECT hour, {", ".join(f"CASE WHEN hour = {h} THEN 1.0 ELSE 0.0 END AS hour_{h}" for h in range(1, 24))}
FROM k
"""
