"""How far cash rates of zones and routes can be trusted.

Zones differ in their mix of hours, vendors and airport trips, small zones are noisy, and past
rates must be smoothed before they predict later trips. Each question is answered from counts
per zone or route, so trips are aggregated once and never joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.operators.cleaning import CARD_CASH_SQL
from paylens.operators.encoding import KINDS, key_column, smoothed
from paylens.trips import ENCODING_FOLDS, SMOOTHING_M

ALIKE = ["hour", "day_of_week", "VendorID", "is_airport"]
ZONES = {"pu": "PULocationID", "do": "DOLocationID"}
STRENGTHS = [1, 10, 30, 100, 300, 1000]


def zone_cash_excess(card_cash: DataFrame, least: int = 200, spreads: float = 3.0) -> DataFrame:
    """Cash trips per zone against the number that alike trips all over the city suggest.

    Trips are alike if they share hour, weekday, vendor and the airport flag. A zone is unusual
    with at least ``least`` trips and a gap of more than ``spreads`` standard deviations.
    """
    zones = card_cash.select(*ALIKE, "is_cash", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(c).alias("zone")) for kind, c in ZONES.items()])))
    cells = zones.groupBy("kind", *ALIKE, "zone").agg(F.count(F.lit(1)).alias("n"), F.sum("is_cash").alias("cash"))
    alike = Window.partitionBy("kind", *ALIKE)
    q, n = F.col("q"), F.col("n")
    found = cells.withColumn("q", F.sum("cash").over(alike) / F.sum("n").over(alike)).groupBy("kind", "zone").agg(
        F.sum("n").alias("n"), F.sum("cash").alias("cash"), F.sum(n * q).alias("expected_cash"),
        F.sqrt(F.sum(n * q * (1 - q))).alias("spread"))
    gap = F.abs(F.col("cash") - F.col("expected_cash"))
    return found.select("kind", "zone", "n", "cash", "expected_cash",
                        F.try_divide(F.col("cash"), F.col("expected_cash")).alias("ratio"), "spread",
                        ((n >= least) & (gap > spreads * F.col("spread"))).alias("unusual"))


def encoding_stability(folded: DataFrame, m: float = SMOOTHING_M, folds: int = ENCODING_FOLDS) -> DataFrame:
    """Spread over the folds of the out-of-fold encoding that each zone and route gets.

    ``folded`` holds card and cash trips with their ``fold``. The encoding of a fold is defined
    for every key, also where the key has no trip in the fold or none outside it.
    """
    cash, fold = F.col("is_cash").cast("long"), F.col("fold")
    in_fold = {r["fold"]: r for r in folded.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum(cash).alias("cash")).collect()}
    total, total_cash = (sum(r[c] for r in in_fold.values()) for c in ("n", "cash"))
    keys = folded.select("fold", cash.alias("is_cash"), F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), key_column(kind).alias("key")) for kind in KINDS])))
    counts = keys.groupBy("kind", "key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_cash").alias("cash"),
        *[F.count_if(fold != f).alias(f"n_{f}") for f in range(folds)],
        *[F.sum(F.when(fold != f, F.col("is_cash")).otherwise(0)).alias(f"cash_{f}") for f in range(folds)])

    def encoding(f: int) -> Column:
        own = in_fold.get(f, {"n": 0, "cash": 0})
        outside = total - own["n"]
        prior = F.lit((total_cash - own["cash"]) / outside if outside else None).cast("double")
        return smoothed(F.col(f"cash_{f}"), F.col(f"n_{f}"), prior, m)

    found = counts.select("kind", "key", "n", "cash", F.array_compact(F.array(*map(encoding, range(folds)))).alias("te"))
    least, most, size = F.array_min("te"), F.array_max("te"), F.size("te")

    def total_of(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    # Rounding must not carry the mean of equal values past them.
    mean = F.least(F.greatest(F.try_divide(total_of(F.col("te")), size), least), most)
    found = found.withColumn("te_mean", mean)
    squares = total_of(F.transform("te", lambda x: (x - F.col("te_mean")) * (x - F.col("te_mean"))))
    return found.select("kind", "key", "n", "cash", least.alias("te_min"), most.alias("te_max"), "te_mean",
                        F.sqrt(F.try_divide(squares, size - 1)).alias("te_sd"))


def route_smoothing_comparison(card_cash: DataFrame, is_past: Column, strengths: list[int] = STRENGTHS) -> DataFrame:
    """Log loss on later trips of past route rates, by smoothing strength and fallback.

    A route's past rate is pulled towards the overall past rate, or towards the (equally smoothed)
    rate of its pickup zone. Without past trips of both classes, or without later trips, there is
    no loss and no best choice.
    """
    cash, past = F.col("is_cash") == 1, is_past
    counts = [F.count_if(past).alias("n"), F.count_if(past & cash).alias("s"),
              F.count_if(~past & cash).alias("new_cash"), F.count_if(~past & ~cash).alias("new_card")]
    total = card_cash.agg(*counts).first()
    n_new = total["new_cash"] + total["new_card"]
    share = F.lit(total["s"] / total["n"] if 0 < total["s"] < total["n"] else None).cast("double")
    zone = Window.partitionBy("PULocationID")
    routes = card_cash.groupBy("PULocationID", "DOLocationID").agg(*counts).select(
        "*", F.sum("n").over(zone).alias("zone_n"), F.sum("s").over(zone).alias("zone_s"))

    def loss(fallback: str, m: int) -> Column:
        base = share if fallback == "overall" else smoothed(F.col("zone_s"), F.col("zone_n"), share, m)
        p = smoothed(F.col("s"), F.col("n"), base, m)
        return -F.sum(F.col("new_cash") * F.ln(p) + F.col("new_card") * F.ln(1 - p))

    choices = [(fallback, m) for fallback in ("overall", "pickup") for m in strengths]
    losses = routes.agg(*[loss(*choice).alias(f"loss_{i}") for i, choice in enumerate(choices)])
    rows = losses.select(F.inline(F.array(*[
        F.struct(F.lit(fallback).alias("fallback"), F.lit(m).alias("m"), F.lit(n_new).cast("bigint").alias("n_trips"),
                 F.try_divide(F.col(f"loss_{i}"), F.lit(n_new)).alias("log_loss")) for i, (fallback, m) in enumerate(choices)])))
    order = Window.partitionBy("n_trips").orderBy(F.col("log_loss").asc_nulls_last(), F.col("m").desc(), "fallback")
    return rows.withColumn("best", F.col("log_loss").isNotNull() & (F.row_number().over(order) == 1))


# ---------------------------------------------------------------- reference SQL (DuckDB)

ZONE_CASH_EXCESS_SQL = f"""
WITH k AS ({CARD_CASH_SQL}),
q AS (SELECT *, avg(is_cash) OVER (PARTITION BY hour, day_of_week, VendorID, is_airport) AS q FROM k),
z AS (SELECT 'pu' AS kind, PULocationID AS zone, is_cash, q FROM q UNION ALL SELECT 'do', DOLocationID, is_cash, q FROM q),
a AS (SELECT kind, zone, count(*) AS n, sum(is_cash) AS cash, sum(q) AS expected_cash, sqrt(sum(q * (1 - q))) AS spread
      FROM z GROUP BY ALL)
SELECT kind, zone, n, CAST(cash AS BIGINT) AS cash, expected_cash,
       CASE WHEN expected_cash > 0 THEN cash / expected_cash END AS ratio, spread,
       n >= 200 AND abs(cash - expected_cash) > 3 * spread AS unusual
FROM a
"""
