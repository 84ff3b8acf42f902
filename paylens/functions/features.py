"""Column expressions for derived trip features.

All are built-in Spark SQL expressions, so they stay inside whole-stage codegen. Two
Spark defaults differ from what the study needs and are handled here: weekday numbering
(Monday = 0 is ``weekday``, not ``dayofweek``), and null-preserving clipping
(``least(greatest(NULL, lo), hi)`` would give ``lo``).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.trips import AIRPORT_ZONES, NIGHT_HOURS


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """End minus start in fractional minutes (microsecond difference / 6e7)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(6e7)


def pickup_hour(ts: str | Column) -> Column:
    return F.hour(col(ts)).cast("int")


def day_of_week(ts: str | Column) -> Column:
    """Weekday with Monday = 0 ... Sunday = 6."""
    return F.weekday(col(ts)).cast("int")


def airport_flag(pu: str | Column, do: str | Column, zones: list[int] = AIRPORT_ZONES) -> Column:
    """1 when either end of the trip is an airport zone, else 0."""
    return (col(pu).isin(zones) | col(do).isin(zones)).cast("int")


def clip(x: Column, lo: float | None, hi: float | None) -> Column:
    """Clip to [lo, hi]; NULL stays NULL."""
    out = x
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(out)


def clipped_ratio(num: Column, den: Column, lo: float, hi: float) -> Column:
    """num / den clipped to [lo, hi], with IEEE semantics for a zero denominator.

    x / 0 is +inf or -inf (clipped to hi or lo) and 0 / 0 is missing; ANSI division
    would raise instead.
    """
    ratio = F.when(
        den == 0,
        F.when(num > 0, F.lit(hi)).when(num < 0, F.lit(lo)).otherwise(F.lit(None).cast("double")),
    ).otherwise(clip(F.try_divide(num.cast("double"), den.cast("double")), lo, hi))
    return ratio


def flag(cond: Column) -> Column:
    """Boolean as double 0/1 (null stays null)."""
    return cond.cast("double")


def route_key(pu: str | Column, do: str | Column) -> Column:
    """Directed route key 'PU_DO' in decimal text; null if either end is null."""
    return F.concat(col(pu).cast("string"), F.lit("_"), col(do).cast("string"))


def trip_feature_columns(df_cols: list[str]) -> list[Column]:
    """Expressions adding the log, ratio, flag, cyclic and interaction features.

    Input columns: the clean-table columns (distance, fare, duration, tolls, cbd fee,
    hour, day_of_week, is_airport).
    """
    d, f, t = F.col("trip_distance"), F.col("fare_amount"), F.col("trip_duration")
    log_dist, log_fare, log_dur = F.log1p(d), F.log1p(f), F.log1p(t)
    is_flat70 = flag(f.between(68, 72))
    angle = F.lit(2 * math.pi) * F.col("hour") / F.lit(24.0)
    return [F.col(c) for c in df_cols] + [
        log_dist.alias("log_dist"),
        log_fare.alias("log_fare"),
        log_dur.alias("log_dur"),
        F.col("tolls_amount").cast("double").alias("tolls"),
        F.col("cbd_congestion_fee").cast("double").alias("cbd"),
        clipped_ratio(f, d, 0.0, 100.0).alias("fare_per_mile"),
        clipped_ratio(f, t, 0.0, 50.0).alias("fare_per_min"),
        clipped_ratio(d, t / F.lit(60.0), 0.0, 80.0).alias("speed"),
        is_flat70.alias("is_flat70"),
        flag(F.col("tolls_amount") > 0).alias("has_tolls"),
        flag(F.col("hour").isin(NIGHT_HOURS)).alias("is_night"),
        flag(F.col("day_of_week").isin(5, 6)).alias("is_weekend"),
        F.sin(angle).alias("hour_sin"),
        F.cos(angle).alias("hour_cos"),
        (F.col("is_airport").cast("double") * log_fare).alias("air_x_fare"),
        (F.col("is_airport").cast("double") * log_dist).alias("air_x_dist"),
        (is_flat70 * log_dist).alias("flat70_x_dist"),
        (flag(F.col("cbd_congestion_fee") == 0) * log_dur).alias("cbd0_x_dur"),
    ]


def right_closed_bin(x: Column, edges: list[float]) -> Column:
    """1-based index of the right-closed bin (e_i, e_i+1] holding x; null outside."""
    expr = None
    for i in range(len(edges) - 1):
        cond = (x > F.lit(edges[i])) & (x <= F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(i + 1)) if expr is None else expr.when(cond, F.lit(i + 1))
    return expr.otherwise(F.lit(None).cast("int"))


def bin_label(lo: float, hi: float) -> str:
    """'(lo, hi]' with the shortest decimal form of each edge."""
    def fmt(v: float) -> str:
        return str(int(v)) if float(v).is_integer() else repr(v)
    return f"({fmt(lo)}, {fmt(hi)}]"
