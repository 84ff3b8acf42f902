"""Rule-based cleaning of the raw trip feed, with a row-count audit of every rule.

The clean table ``C`` is one plan over the raw table: a full-row deduplication (the
only shuffle), a projection that drops ten leaky or near-constant columns, a single
filter on the conjunction of seven ordered keep rules, and derived time, airport and
label columns. Catalyst pushes the rule filter below the deduplication, because every
rule reads only grouping columns, so rejected rows never reach the shuffle.

The funnel is a separate single-pass aggregate over the deduplicated rows that counts
the running conjunction of the rules, so each row is charged to the first rule it fails.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions.features import airport_flag, day_of_week, duration_minutes, pickup_hour
from paylens.session import scratch_path
from paylens.trips import (
    CARD,
    CASH,
    CLASS_CODES,
    CLASS_NAMES,
    CLEAN_COLUMNS,
    DROPPED_COLUMNS,
    LABEL,
    RAW_COLUMNS,
    WINDOW_END,
    WINDOW_START,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    step: int
    text: str
    keep: Callable[[], Column]
    negated: bool = False

    def keep_expr(self) -> Column:
        """True when the row is kept. A null comparison fails a plain rule and, as in
        the study's masks, passes a negated one."""
        if self.negated:
            return ~F.coalesce(self.keep(), F.lit(False))
        return F.coalesce(self.keep(), F.lit(False))

    def filter_expr(self) -> Column:
        """The keep condition as a filter predicate. A filter drops null rows like false
        ones, so only a negated rule needs its null case spelled out; plain comparisons
        on undecorated columns (payment code, pickup window) then reach the Parquet scan
        as pushed filters and skip row groups outside the study window."""
        return self.keep_expr() if self.negated else self.keep()


def _in_window() -> Column:
    ts = F.col("tpep_pickup_datetime")
    return (ts >= F.expr(f"TIMESTAMP_NTZ '{WINDOW_START}'")) & (ts < F.expr(f"TIMESTAMP_NTZ '{WINDOW_END}'"))


# The seven ordered keep rules of the cleaning step. Rule 4 is stored as the condition
# that removes a row and is negated when applied.
RULES: list[Rule] = [
    Rule(1, "fare_amount > 0", lambda: F.col("fare_amount") > 0),
    Rule(2, "trip_distance > 0", lambda: F.col("trip_distance") > 0),
    Rule(3, "trip_distance < 200", lambda: F.col("trip_distance") < 200),
    Rule(4, "NOT (fare_amount >= 100 AND trip_distance < 1)",
         lambda: (F.col("fare_amount") >= 100) & (F.col("trip_distance") < 1), negated=True),
    Rule(5, "payment_type in (0, 1, 2)", lambda: F.col("payment_type").isin(0, 1, 2)),
    Rule(6, f"pickup in [{WINDOW_START}, {WINDOW_END})", _in_window),
    Rule(7, "0 < trip_duration < 180", lambda: (F.col("trip_duration") > 0) & (F.col("trip_duration") < 180)),
]
PAYMENT_STEP = 5


def unreviewed_columns(df: DataFrame, reviewed: list[str] = RAW_COLUMNS) -> list[str]:
    """Columns present in ``df`` that the recipe has not reviewed; logged as a warning."""
    extra = [c for c in df.columns if c not in set(reviewed)]
    if extra:
        log.warning("columns not reviewed by the cleaning recipe: %s", extra)
    return extra


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal in all columns (nulls compare equal); one copy stays.

    Copies are rare, so rows are dealt out before they are compared: a task then remembers the rows
    of its share, not those of all the files that it reads.
    """
    return df.repartition(*df.columns).dropDuplicates()


def distinct_rows(df: DataFrame, most_repeated: int = 1_000_000) -> DataFrame:
    """The rows of :func:`dedup_rows` from a stored table, without a shuffle of whole rows.

    Equal rows have equal hashes, so hashes are counted first, and only rows whose hash repeats are
    compared. With more than ``most_repeated`` such hashes, all rows are compared, as in a table of
    so few parts that its rows must be dealt out anyway.
    """
    spark, key = df.sparkSession, F.xxhash64(*df.columns)
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return dedup_rows(df)
    path = scratch_path(spark, "repeated_rows")
    df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_key").write.parquet(path)
    repeated = spark.read.schema("_key bigint").parquet(path)
    if repeated.count() > most_repeated:
        return dedup_rows(df)
    keyed = df.withColumn("_key", key)
    once = keyed.join(F.broadcast(repeated), "_key", "left_anti").select(*df.columns)
    copies = keyed.join(F.broadcast(repeated), "_key", "left_semi").select(*df.columns)
    return once.union(copies.dropDuplicates().coalesce(cores))


def drop_columns(df: DataFrame, columns: list[str] = DROPPED_COLUMNS) -> DataFrame:
    return df.drop(*columns)


def with_duration(df: DataFrame) -> DataFrame:
    return df.withColumn("trip_duration", duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime"))


def all_rules(rules: list[Rule] = RULES) -> Column:
    cond = None
    for r in rules:
        cond = r.filter_expr() if cond is None else cond & r.filter_expr()
    return cond if cond is not None else F.lit(True)


def label_names(code: str | Column = "payment_type") -> Column:
    """Payment code to class name; unmapped codes become null."""
    pairs = []
    for k, v in CLASS_NAMES.items():
        pairs += [F.lit(k).cast("bigint"), F.lit(v)]
    c = F.col(code) if isinstance(code, str) else code
    return F.try_element_at(F.create_map(*pairs), c.cast("bigint"))


def clean_features() -> list[Column]:
    """The eleven feature columns of the clean table, from rows with their ``trip_duration``."""
    return [
        F.col("trip_distance"),
        F.col("fare_amount"),
        F.col("trip_duration"),
        F.col("cbd_congestion_fee"),
        F.col("tolls_amount"),
        F.col("PULocationID"),
        F.col("DOLocationID"),
        pickup_hour("tpep_pickup_datetime").alias("hour"),
        day_of_week("tpep_pickup_datetime").alias("day_of_week"),
        F.col("VendorID"),
        airport_flag("PULocationID", "DOLocationID").alias("is_airport"),
    ]


def clean_deduplicated(d: DataFrame, keep_id: bool = False, keep_pickup: bool = False) -> DataFrame:
    """Rules, derived columns and labels applied to rows already unique in all raw columns."""
    if keep_id:
        d = d.withColumn("trip_id", F.xxhash64(*RAW_COLUMNS))
    p = with_duration(drop_columns(d))
    kept = p.filter(all_rules())
    cols = [*clean_features(), label_names("payment_type").alias(LABEL)]
    if keep_id:
        cols.append(F.col("trip_id"))
    if keep_pickup:
        cols.append(F.col("tpep_pickup_datetime").alias("pickup_time"))
    return kept.select(*cols).dropna(subset=CLEAN_COLUMNS)


def clean_trips(raw: DataFrame, keep_id: bool = False, keep_pickup: bool = False) -> DataFrame:
    """The clean feature table C (12 columns, no nulls) from the raw trips.

    With ``keep_id`` a ``trip_id`` column is kept: a 64-bit hash of all raw columns,
    computed after deduplication, which identifies a raw trip in later joins. With
    ``keep_pickup`` the pickup time stays, as ``pickup_time``.
    """
    unreviewed_columns(raw)
    return clean_deduplicated(dedup_rows(raw.select(*RAW_COLUMNS)), keep_id, keep_pickup)


def unpaid_trips(deduplicated: DataFrame) -> DataFrame:
    """Clean trips whose payment isn't known yet: every rule but the one on the payment code.

    Pickup time, the eleven features, and ``payment_type`` as delivered.
    """
    rules = [r for r in RULES if r.step != PAYMENT_STEP]
    kept = with_duration(deduplicated).filter(all_rules(rules))
    features = [c for c in CLEAN_COLUMNS if c != LABEL]
    return kept.select("tpep_pickup_datetime", *clean_features(), "payment_type").dropna(subset=features)


def rejected_trips(raw: DataFrame, copies_per_task: int = 100_000) -> DataFrame:
    """Every raw trip that is not in the clean table, unchanged, with the reason in ``step``.

    0: a surplus copy of a row equal in all raw columns; 1 to 7: the first rule that the
    remaining copy fails; 8: it passes all rules, but lacks a value that the clean table needs.
    ``is_refund`` marks fares below 0.

    Equal rows are counted, and only the rejected ones are written out again, in parts, so that
    a row repeated very often fills neither one group nor one task.
    """
    counted = with_duration(raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")))
    needed = [c.isNull() for c in clean_features()]
    step = F.coalesce(*[F.when(~r.keep_expr(), r.step) for r in RULES],
                      F.when(reduce(or_, needed), len(RULES) + 1))
    surplus = F.col("_copies") - 1
    parts = F.transform(F.sequence(F.lit(0).cast("bigint"), F.floor(surplus / copies_per_task)), lambda i: F.struct(
        F.lit(0).alias("step"), F.least(surplus - i * copies_per_task, F.lit(copies_per_task)).alias("_times"), i.alias("_part")))
    last = F.struct(F.col("_step").alias("step"), F.lit(1).cast("bigint").alias("_times"), F.lit(-1).cast("bigint").alias("_part"))
    reasons = counted.withColumn("_step", step).filter((surplus > 0) | F.col("_step").isNotNull()).select(
        *RAW_COLUMNS, F.inline(F.concat(parts, F.array(last)))).filter("step IS NOT NULL AND _times > 0")
    rows = reasons.repartition(*RAW_COLUMNS, "_part").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_times")))
    return rows.select(*RAW_COLUMNS, "step", F.coalesce(F.col("fare_amount") < 0, F.lit(False)).alias("is_refund"))


def rule_counts(rules: list[Rule] = RULES) -> list[Column]:
    """Aggregates over deduplicated rows with their duration: n0 = rows, n<i> = rows passing rules 1..i."""
    running = F.lit(True)
    counts = [F.count(F.lit(1)).alias("n0")]
    for r in rules:
        running = running & r.keep_expr()
        counts.append(F.count_if(running).alias(f"n{r.step}"))
    return counts


def funnel_counts(deduplicated: DataFrame, rules: list[Rule] = RULES, extra: list[Column] | None = None) -> DataFrame:
    """One row with :func:`rule_counts` and any ``extra`` aggregates (one pass)."""
    return with_duration(deduplicated).agg(*rule_counts(rules), *(extra or []))


def funnel_rows(counts: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The funnel rows (step, rule, before, after, removed) from :func:`funnel_counts`."""
    rows = [
        F.struct(
            F.lit(r.step).cast("int").alias("step"),
            F.lit(r.text).alias("rule"),
            F.col(f"n{r.step - 1}").cast("bigint").alias("before_rows"),
            F.col(f"n{r.step}").cast("bigint").alias("after_rows"),
        )
        for r in rules
    ]
    out = counts.select(F.inline(F.array(*rows)))
    return out.withColumn("removed_rows", F.col("before_rows") - F.col("after_rows"))


def filter_funnel(raw: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """Rows before, after and removed per rule, in rule order, in one aggregate pass."""
    return funnel_rows(funnel_counts(dedup_rows(raw.select(*RAW_COLUMNS)), rules), rules)


def encode_labels(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Distinct labels with their fixed integer codes and row counts.

    Matching is exact; any other label, null included, fails the job when it runs. An
    integer target passes through as its own code.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    dtype = df.schema[label].dataType
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        code = F.col(label).cast("int")
    else:
        code = None
        for name, value in CLASS_CODES.items():
            cond = F.col(label) == F.lit(name)
            code = F.when(cond, F.lit(value)) if code is None else code.when(cond, F.lit(value))
        code = code.otherwise(
            F.raise_error(F.concat(F.lit("unknown class label: "), F.coalesce(F.col(label), F.lit("NULL"))))
        ).cast("int")
    return counts.select(F.col(label), code.alias("label"), F.col("n"))


def label_codes(label: str = LABEL) -> Column:
    """Row-level class code of a label column, failing on unknown labels."""
    code = None
    for name, value in CLASS_CODES.items():
        cond = F.col(label) == F.lit(name)
        code = F.when(cond, F.lit(value)) if code is None else code.when(cond, F.lit(value))
    return code.otherwise(
        F.raise_error(F.concat(F.lit("unknown class label: "), F.coalesce(F.col(label), F.lit("NULL"))))
    ).cast("int")


def feature_table(df: DataFrame, columns: list[str] = CLEAN_COLUMNS) -> DataFrame:
    """Keep the reviewed features and label; drop rows with any null."""
    unreviewed_columns(df, columns)
    return df.select(*columns).dropna()


def binary_target(clean: DataFrame, label: str = LABEL) -> DataFrame:
    """Card and cash rows (K) with ``is_cash`` = 1 for cash."""
    return clean.filter(F.col(label).isin(CARD, CASH)).withColumn(
        "is_cash", (F.col(label) == F.lit(CASH)).cast("int")
    )


def range_trim(df: DataFrame, mode: str = "joint", distance_cap: float = 30.0, fare_cap: float = 150.0) -> DataFrame:
    """Keep rows with 0 < distance <= cap and/or 0 < fare <= cap; nulls never pass."""
    dist = (F.col("trip_distance") > 0) & (F.col("trip_distance") <= distance_cap)
    fare = (F.col("fare_amount") > 0) & (F.col("fare_amount") <= fare_cap)
    conds = {"joint": dist & fare, "distance": dist, "fare": fare}
    if mode not in conds:
        raise ValueError(f"mode must be one of {sorted(conds)}")
    return df.filter(F.coalesce(conds[mode], F.lit(False)))


# Reference SQL (DuckDB) of the clean table C over a view named trips.
CLEAN_TRIPS_SQL = """
WITH d AS (SELECT DISTINCT * FROM trips),
r AS (
  SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 6e7 AS trip_duration FROM d
),
k AS (
  SELECT * FROM r
  WHERE coalesce(fare_amount > 0, false)
    AND coalesce(trip_distance > 0, false)
    AND coalesce(trip_distance < 200, false)
    AND NOT coalesce(fare_amount >= 100 AND trip_distance < 1, false)
    AND coalesce(payment_type IN (0, 1, 2), false)
    AND coalesce(tpep_pickup_datetime >= TIMESTAMP '2026-05-01 00:00:00'
                 AND tpep_pickup_datetime < TIMESTAMP '2026-06-01 00:00:00', false)
    AND coalesce(trip_duration > 0 AND trip_duration < 180, false)
),
o AS (
  SELECT trip_distance, fare_amount, trip_duration, cbd_congestion_fee, tolls_amount,
         PULocationID, DOLocationID,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour,
         CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS day_of_week,
         VendorID,
         CAST(CASE WHEN PULocationID IN (132, 138, 1) OR DOLocationID IN (132, 138, 1) THEN 1 ELSE 0 END AS INTEGER)
           AS is_airport,
         CASE payment_type WHEN 0 THEN 'Flex Fare' WHEN 1 THEN '신용카드' WHEN 2 THEN '현금' END AS payment_label
  FROM k
)
SELECT * FROM o
WHERE trip_distance IS NOT NULL AND fare_amount IS NOT NULL AND trip_duration IS NOT NULL
  AND cbd_congestion_fee IS NOT NULL AND tolls_amount IS NOT NULL AND PULocationID IS NOT NULL
  AND DOLocationID IS NOT NULL AND hour IS NOT NULL AND day_of_week IS NOT NULL AND VendorID IS NOT NULL
  AND is_airport IS NOT NULL AND payment_label IS NOT NULL
"""

# Reference SQL of K: card and cash rows of C with is_cash.
CARD_CASH_SQL = f"""
SELECT *, CAST(payment_label = '현금' AS INTEGER) AS is_cash
FROM ({CLEAN_TRIPS_SQL}) c
WHERE payment_label IN ('신용카드', '현금')
"""

# Reference SQL of the rule funnel.
FILTER_FUNNEL_SQL = """
WITH d AS (
  SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 6e7 AS trip_duration
  FROM (SELECT DISTINCT * FROM trips)
),
f AS (
  SELECT coalesce(fare_amount > 0, false) AS k1,
         coalesce(trip_distance > 0, false) AS k2,
         coalesce(trip_distance < 200, false) AS k3,
         NOT coalesce(fare_amount >= 100 AND trip_distance < 1, false) AS k4,
         coalesce(payment_type IN (0, 1, 2), false) AS k5,
         coalesce(tpep_pickup_datetime >= TIMESTAMP '2026-05-01 00:00:00'
                  AND tpep_pickup_datetime < TIMESTAMP '2026-06-01 00:00:00', false) AS k6,
         coalesce(trip_duration > 0 AND trip_duration < 180, false) AS k7
  FROM d
),
a AS (
  SELECT count(*) AS n0,
         count(*) FILTER (WHERE k1) AS n1,
         count(*) FILTER (WHERE k1 AND k2) AS n2,
         count(*) FILTER (WHERE k1 AND k2 AND k3) AS n3,
         count(*) FILTER (WHERE k1 AND k2 AND k3 AND k4) AS n4,
         count(*) FILTER (WHERE k1 AND k2 AND k3 AND k4 AND k5) AS n5,
         count(*) FILTER (WHERE k1 AND k2 AND k3 AND k4 AND k5 AND k6) AS n6,
         count(*) FILTER (WHERE k1 AND k2 AND k3 AND k4 AND k5 AND k6 AND k7) AS n7
  FROM f
),
s AS (
  SELECT 1 AS step, 'fare_amount > 0' AS rule, n0 AS b, n1 AS a FROM a
  UNION ALL SELECT 2, 'trip_distance > 0', n1, n2 FROM a
  UNION ALL SELECT 3, 'trip_distance < 200', n2, n3 FROM a
  UNION ALL SELECT 4, 'NOT (fare_amount >= 100 AND trip_distance < 1)', n3, n4 FROM a
  UNION ALL SELECT 5, 'payment_type in (0, 1, 2)', n4, n5 FROM a
  UNION ALL SELECT 6, 'pickup in [2026-05-01 00:00:00, 2026-06-01 00:00:00)', n5, n6 FROM a
  UNION ALL SELECT 7, '0 < trip_duration < 180', n6, n7 FROM a
)
SELECT CAST(step AS INTEGER) AS step, rule, CAST(b AS BIGINT) AS before_rows, CAST(a AS BIGINT) AS after_rows,
       CAST(b - a AS BIGINT) AS removed_rows
FROM s
"""

REJECTED_TRIPS_SQL = """
WITH c AS (SELECT *, row_number() OVER (PARTITION BY ALL_COLUMNS) AS copy,
                  date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 6e7 AS trip_duration FROM trips),
s AS (
  SELECT *, CASE WHEN copy > 1 THEN 0
                 WHEN NOT coalesce(fare_amount > 0, false) THEN 1
                 WHEN NOT coalesce(trip_distance > 0, false) THEN 2
                 WHEN NOT coalesce(trip_distance < 200, false) THEN 3
                 WHEN coalesce(fare_amount >= 100 AND trip_distance < 1, false) THEN 4
                 WHEN NOT coalesce(payment_type IN (0, 1, 2), false) THEN 5
                 WHEN NOT coalesce(tpep_pickup_datetime >= TIMESTAMP '2026-05-01 00:00:00'
                                   AND tpep_pickup_datetime < TIMESTAMP '2026-06-01 00:00:00', false) THEN 6
                 WHEN NOT coalesce(trip_duration > 0 AND trip_duration < 180, false) THEN 7
                 WHEN cbd_congestion_fee IS NULL OR tolls_amount IS NULL OR PULocationID IS NULL
                      OR DOLocationID IS NULL OR VendorID IS NULL THEN 8 END AS step
  FROM c
)
SELECT * EXCLUDE (copy, trip_duration, step), step, coalesce(fare_amount < 0, false) AS is_refund
FROM s WHERE step IS NOT NULL
""".replace("ALL_COLUMNS", ", ".join(RAW_COLUMNS))

ENCODE_LABELS_SQL = f"""
SELECT payment_label,
       CAST(CASE payment_label WHEN 'Flex Fare' THEN 0 WHEN '신용카드' THEN 1 WHEN '현금' THEN 2 END AS INTEGER) AS label,
       CAST(count(*) AS BIGINT) AS n
FROM ({CLEAN_TRIPS_SQL}) c GROUP BY payment_label
"""

RANGE_TRIM_JOINT_SQL = f"""
SELECT * FROM ({CLEAN_TRIPS_SQL}) c
WHERE trip_distance > 0 AND trip_distance <= 30 AND fare_amount > 0 AND fare_amount <= 150
"""
