"""Histograms, densities, box summaries, quantile bins and clipping.

These are the tables behind the study's distribution charts. Two-level aggregations
are used throughout: a per-group summary (min, max, quantiles; one row per group, so
bounded by the query's group set) is broadcast back to the rows, and rows are then
counted per bin. Empty bins are generated from ``sequence`` over the small group table.
Kernel densities sum over value counts rather than rows, so their cost grows with the
number of distinct values, not with the table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.features import bin_label, clip, right_closed_bin
from paylens.operators.cleaning import CARD_CASH_SQL, CLEAN_TRIPS_SQL
from paylens.trips import CASH, DISTANCE_EDGES, JFK, LABEL, NUM, RAW_COLUMNS


def equal_width_histogram(long: DataFrame, value: str, n_bins: int, group_cols: list[str],
                          widen: bool = False) -> DataFrame:
    """n_bins equal-width bins from each group's min to max: [lo, hi), the last closed.

    When a group's values are all equal, bin 1 is [v - 0.5, v + 0.5] and holds them; with
    ``widen``, all bins share that range instead and the middle one, from v on, holds them.
    Returns group columns, bin, lo, hi, n (zeros included).
    """
    v = F.col(value)
    vals = long.filter(v.isNotNull())
    stats = vals.groupBy(*group_cols).agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(n_bins))
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(n_bins // 2 + 1 if widen else 1)).otherwise(
        F.least(F.floor((v - F.col("_lo")) / width) + 1, F.lit(n_bins))
    ).cast("int")
    counts = vals.join(F.broadcast(stats), group_cols).groupBy(*group_cols, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = stats.select(*group_cols, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    same = F.col("_hi") == F.col("_lo")
    single_lo = F.when(F.col("bin") == 1, F.col("_lo") - 0.5).otherwise(F.col("_lo") + 0.5)
    single_hi = F.col("_lo") + 0.5
    if widen:
        single_lo, single_hi = (F.col("_lo") + (F.col("bin") - k - n_bins // 2) / F.lit(float(n_bins)) for k in (1, 0))
    lo = F.when(same, single_lo).otherwise(F.col("_lo") + (F.col("bin") - 1) * width)
    hi = F.when(same, single_hi).when(F.col("bin") == n_bins, F.col("_hi")).otherwise(
        F.col("_lo") + F.col("bin") * width)
    out = grid.join(counts, group_cols + ["bin"], "left")
    return out.select(*group_cols, "bin", lo.alias("lo"), hi.alias("hi"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def histogram_views(raw: DataFrame, caps: dict[str, float] | None = None, n_bins: int = 60) -> DataFrame:
    """Raw, trimmed (0 < x <= cap) and log1p-of-trimmed histograms per column."""
    caps = caps or {"trip_distance": 20.0, "fare_amount": 100.0}
    structs = []
    for c, cap in caps.items():
        x = F.col(c).cast("double")
        trimmed = F.when((x > 0) & (x <= cap), x)
        structs += [
            F.struct(F.lit(c).alias("column"), F.lit("raw").alias("view"), x.alias("v")),
            F.struct(F.lit(c).alias("column"), F.lit("trimmed").alias("view"), trimmed.alias("v")),
            F.struct(F.lit(c).alias("column"), F.lit("log").alias("view"), F.log1p(trimmed).alias("v")),
        ]
    long = raw.select(F.inline(F.array(*structs)))
    return equal_width_histogram(long, "v", n_bins, ["column", "view"])


def zone_rate_histogram(raw: DataFrame, min_n: int = 200, n_bins: int = 40) -> DataFrame:
    """Histogram of cash percent over pickup zones with at least ``min_n`` raw rows.

    When all zones have the same percentage, the bins share one point around it."""
    zones = raw.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(100.0) * F.avg((F.col("payment_type") == 2).cast("double"))).alias("cash_pct"),
    ).filter(F.col("n") >= min_n)
    h = equal_width_histogram(zones.withColumn("_g", F.lit(1)), "cash_pct", n_bins, ["_g"], widen=True)
    return h.select("bin", "lo", "hi", F.col("n").alias("n_zones"))


def class_density(clean: DataFrame, features: tuple = ("trip_distance", "fare_amount", "trip_duration"),
                  n_bins: int = 70, label: str = LABEL) -> DataFrame:
    """Per-class density of ln(1 + max(x, 0)) on bins shared by all classes."""
    long = clean.select(F.col(label), F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias("v"))
        for c in features])))
    v = F.col("v")
    vals = long.filter(v.isNotNull())
    stats = vals.groupBy("feature").agg(F.min(v).alias("_lo"), F.max(v).alias("_hi"))
    sizes = vals.groupBy("feature", label).agg(F.count(F.lit(1)).alias("_size"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(n_bins))
    b = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.floor((v - F.col("_lo")) / width) + 1, F.lit(n_bins))).cast("int")
    counts = vals.join(F.broadcast(stats), "feature").groupBy("feature", label, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = sizes.join(F.broadcast(stats), "feature").select(
        "feature", label, "_size", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    same = F.col("_hi") == F.col("_lo")
    lo = F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo") + (F.col("bin") - 1) * width)
    hi = F.when(same, F.col("_lo") + 0.5).when(F.col("bin") == n_bins, F.col("_hi")).otherwise(
        F.col("_lo") + F.col("bin") * width)
    w = F.when(same, F.lit(1.0)).otherwise(width)
    out = grid.join(counts, ["feature", label, "bin"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    return out.select("feature", label, "bin", lo.alias("lo"), hi.alias("hi"), F.col("n").cast("bigint").alias("n"),
                      (F.col("n") / (F.col("_size") * w)).alias("density"))


def class_histogram(clean: DataFrame, step: float = 2.0, top: float = 120.0, label: str = LABEL) -> DataFrame:
    """JFK pickup fare counts per class on [lo, lo + step) bins up to ``top`` (closed)."""
    n_bins = int(round(top / step))
    jfk = clean.filter(F.col("PULocationID") == JFK)
    f = F.col("fare_amount")
    b = F.when((f >= 0) & (f <= top), F.least(F.floor(f / step) + 1, F.lit(n_bins))).cast("int")
    counts = jfk.select(F.col(label), b.alias("bin")).filter(F.col("bin").isNotNull()).groupBy(label, "bin").agg(
        F.count(F.lit(1)).alias("n"))
    labels = jfk.select(label).distinct()
    grid = labels.select(label, F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    out = grid.join(counts, [label, "bin"], "left")
    return out.select(label, "bin", ((F.col("bin") - 1) * step).cast("double").alias("lo"),
                      (F.col("bin") * step).cast("double").alias("hi"),
                      F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def box_summary(raw: DataFrame) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per trimmed column and per class."""
    structs = []
    for c in ("trip_distance", "fare_amount", "tip_amount"):
        x = F.col(c).cast("double")
        structs.append(F.struct(F.lit("column").alias("kind"), F.lit(c).alias("column"),
                                F.lit(None).cast("bigint").alias("payment_type"),
                                F.when((x > 0) & (x <= 100), x).alias("v")))
    for c, cap in (("fare_amount", 60.0), ("trip_distance", 12.0)):
        x = F.col(c).cast("double")
        structs.append(F.struct(F.lit("class").alias("kind"), F.lit(c).alias("column"),
                                F.col("payment_type").cast("bigint").alias("payment_type"),
                                F.when((x > 0) & (x <= cap) & F.col("payment_type").isin(0, 1, 2), x).alias("v")))
    long = raw.select(F.inline(F.array(*structs))).filter(F.col("v").isNotNull())
    keys = ["kind", "column", "payment_type"]
    q = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.percentile("v", [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select(*keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fence_lo, fence_hi = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    inside = (F.col("v") >= fence_lo) & (F.col("v") <= fence_hi)
    la, qa = long.alias("l"), F.broadcast(q.alias("q"))
    j = la.join(qa, [F.col(f"l.{k}").eqNullSafe(F.col(f"q.{k}")) for k in keys]).select(
        *[F.col(f"q.{k}").alias(k) for k in keys], "n", "q1", "median", "q3", "v")
    return j.groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("v"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("v"))).alias("whisker_hi"),
        F.count_if(~inside).cast("bigint").alias("n_outliers"),
    ).select(*keys, F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


def missing_patterns(raw: DataFrame, time_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Rows per (pickup day, pattern of null column names in table order)."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in raw.columns])
    pattern = F.array_join(F.filter(names, lambda x: x.isNotNull()), ",")
    return raw.groupBy(F.to_date(F.col(time_col)).alias("day"), pattern.alias("pattern")).agg(
        F.count(F.lit(1)).alias("n"))


def kernel_density(clean: DataFrame, features: list[str] = NUM, points: int = 200, label: str = LABEL,
                   cells_per_bandwidth: int | None = None) -> DataFrame:
    """Gaussian KDE per (feature, class): Scott bandwidth s * n^(-1/5), 200 grid points
    from min - 3h to max + 3h; groups with under 2 rows or zero spread are left out.

    With ``cells_per_bandwidth``, values are first binned that finely and the kernel smooths the
    bins' means: the cost no longer depends on the number of distinct values, and with 10 cells
    the curve stays within 1 % of the exact one."""
    long = clean.select(F.col(label), F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in features])))
    vals = long.filter(F.col("v").isNotNull())
    keys = ["feature", label]
    counts = vals.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c"))
    stats = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("v").alias("_s"),
                                    F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    stats = stats.filter((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn(
        "h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    if cells_per_bandwidth:
        cell = F.floor((F.col("v") - F.col("_lo")) / F.col("h") * cells_per_bandwidth)
        counts = vals.join(F.broadcast(stats.select(*keys, "_lo", "h")), keys).groupBy(*keys, cell.alias("_cell")).agg(
            F.avg("v").alias("v"), F.count(F.lit(1)).alias("c"))
    start = F.col("_lo") - 3 * F.col("h")
    step = (F.col("_hi") - F.col("_lo") + 6 * F.col("h")) / F.lit(float(points - 1))
    grid = stats.select(*keys, "_n", "h", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"),
                        start.alias("_start"), step.alias("_step"))
    grid = grid.withColumn("x", F.when(F.col("point") == points, F.col("_start") + F.col("_step") * (points - 1))
                           .otherwise(F.col("_start") + (F.col("point") - 1) * F.col("_step")))
    terms = counts.join(F.broadcast(grid.select(*keys, "point", "x", "h", "_n")), keys)
    z = (F.col("x") - F.col("v")) / F.col("h")
    dens = terms.groupBy(*keys, "point", "x", "h", "_n").agg(F.sum(F.col("c") * F.exp(-0.5 * z * z)).alias("_k"))
    return dens.select(*keys, "point", "x",
                       (F.col("_k") / (F.col("_n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
                       "h")


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> list[float]:
    """Exact interpolated quantiles of a column (a bounded summary brought to the driver)."""
    row = df.agg(F.percentile(F.col(column).cast("double"), probs).alias("q")).first()
    return list(row["q"]) if row and row["q"] is not None else []


def _count_below(x: Column, edges: list[float]) -> Column:
    """Index of the right-closed bin of x among merged edges; the first bin holds the minimum."""
    idx = F.lit(0)
    for e in edges[1:-1]:
        idx = idx + (x > F.lit(e)).cast("int")
    return idx


def quantile_bins(card_cash: DataFrame, feature: str = "fare_amount", n_bins: int = 12) -> DataFrame:
    """Cash rate within equal-frequency, right-closed bins of ``feature`` (index from 0)."""
    probs = [i / n_bins for i in range(n_bins + 1)]
    edges = sorted(set(exact_quantiles(card_cash, feature, probs)))
    x = F.col(feature).cast("double")
    rows = card_cash.filter(x.isNotNull())
    if not edges:
        return rows.select(F.lit(0).alias("bin"), F.lit(0.0).alias("lo"), F.lit(0.0).alias("hi"),
                           F.lit(0).cast("bigint").alias("n_rows"), F.lit(0.0).alias("cash_rate")).limit(0)
    b = _count_below(x, edges) if len(edges) > 1 else F.lit(0)
    agg = rows.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.avg(F.col("is_cash").cast("double")).alias("cash_rate"))
    lo_arr = F.array(*[F.lit(float(e)) for e in edges])
    hi_arr = F.array(*[F.lit(float(e)) for e in (edges[1:] if len(edges) > 1 else edges)])
    return agg.select("bin", F.element_at(lo_arr, F.col("bin") + 1).alias("lo"),
                      F.element_at(hi_arr, F.col("bin") + 1).alias("hi"),
                      F.col("n_rows").cast("bigint"), "cash_rate")


def interaction_curve(card_cash: DataFrame, n_bins: int = 12, label: str = LABEL) -> DataFrame:
    """Per airport flag and pooled log-fare quantile bin: typical fare and cash percent."""
    df = card_cash.withColumn("log_fare", F.log1p(F.col("fare_amount")))
    probs = [i / n_bins for i in range(n_bins + 1)]
    edges = sorted(set(exact_quantiles(df, "log_fare", probs)))
    b = (_count_below(F.col("log_fare"), edges) + 1) if len(edges) > 1 else F.lit(1)
    return df.filter(F.col("log_fare").isNotNull()).groupBy("is_airport", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        (F.exp(F.avg("log_fare")) - 1).alias("fare"),
        (F.lit(100.0) * F.avg((F.col(label) == CASH).cast("double"))).alias("cash_pct"),
    ).select(F.col("is_airport").cast("int"), F.col("bin").cast("int"), "n", "fare", "cash_pct")


def winsorize(df: DataFrame, columns: list[str] = NUM, lower: float = 0.01, upper: float = 0.99) -> DataFrame:
    """Clip each column to its pooled exact [lower, upper] quantiles; nulls stay null."""
    row = df.agg(*[F.percentile(F.col(c).cast("double"), [lower, upper]).alias(f"q{i}")
                   for i, c in enumerate(columns)]).first()
    out = []
    for c in df.columns:
        if c in columns:
            q = row[f"q{columns.index(c)}"]
            out.append(clip(F.col(c).cast("double"), q[0], q[1]).alias(c) if q is not None else F.col(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def fixed_bins(card_cash: DataFrame, edges: list[float] = DISTANCE_EDGES, column: str = "trip_distance") -> DataFrame:
    """Rows, cash rows and cash rate per right-closed bin; every bin listed, plus the rest."""
    b = right_closed_bin(F.col(column), edges)
    aggs = []
    for i in range(len(edges) - 1):
        aggs += [F.count_if(b == i + 1).alias(f"n{i}"), F.count_if((b == i + 1) & (F.col("is_cash") == 1)).alias(f"c{i}")]
    aggs += [F.count_if(b.isNull()).alias("nx"), F.count_if(b.isNull() & (F.col("is_cash") == 1)).alias("cx")]
    agg = card_cash.agg(*aggs)
    structs = [F.struct(F.lit(bin_label(edges[i], edges[i + 1])).alias("bin"), F.col(f"n{i}").alias("n_rows"),
                        F.col(f"c{i}").alias("n_cash")) for i in range(len(edges) - 1)]
    structs.append(F.struct(F.lit(None).cast("string").alias("bin"), F.col("nx").alias("n_rows"),
                            F.col("cx").alias("n_cash")))
    rows = agg.select(F.inline(F.array(*structs)))
    return rows.select("bin", F.col("n_rows").cast("bigint"), F.col("n_cash").cast("bigint"),
                       F.try_divide(F.col("n_cash").cast("double"), F.col("n_rows")).alias("cash_rate"))


def feature_shape_summary(features: DataFrame, columns: list[str], label: str = LABEL,
                          points: int = 200) -> DataFrame:
    """Per screening feature, the summary that fits its shape.

    binary (at most 2 distinct values): cash rate per value; sparse (over 30% zeros):
    cash rate of zero and non-zero rows; otherwise the pooled 1-99% clipped values' KDE
    per class. Output rows: feature, shape, segment, point, x, n, cash_rate, density.
    """
    prof = features.agg(*[f(F.col(c)).alias(f"{name}{i}") for i, c in enumerate(columns) for name, f in (("lo", F.min), ("hi", F.max))],
                        *[F.avg((F.col(c) == 0).cast("double")).alias(f"z{i}") for i, c in enumerate(columns)]).first()
    between = features.agg(*[F.count_if((F.col(c) > prof[f"lo{i}"]) & (F.col(c) < prof[f"hi{i}"])).alias(f"n{i}")
                             for i, c in enumerate(columns)]).first()
    binary = [c for i, c in enumerate(columns) if not between[f"n{i}"]]
    sparse = [c for i, c in enumerate(columns) if c not in binary and (prof[f"z{i}"] or 0) > 0.3]
    cont = [c for c in columns if c not in binary and c not in sparse]
    y = F.col("is_cash").cast("double")
    parts = []
    if binary or sparse:
        segs = [F.struct(F.lit(c).alias("feature"), F.lit("binary").alias("shape"),
                         F.col(c).cast("string").alias("segment")) for c in binary]
        segs += [F.struct(F.lit(c).alias("feature"), F.lit("sparse").alias("shape"),
                          F.when(F.col(c) == 0, F.lit("zero")).otherwise(F.lit("nonzero")).alias("segment"))
                 for c in sparse]
        long = features.select(y.alias("y"), F.inline(F.array(*segs))).filter(F.col("segment").isNotNull())
        parts.append(long.groupBy("feature", "shape", "segment").agg(
            F.count(F.lit(1)).alias("n"), F.avg("y").alias("cash_rate")).select(
            "feature", "shape", "segment", F.lit(None).cast("int").alias("point"), F.lit(None).cast("double").alias("x"),
            "n", "cash_rate", F.lit(None).cast("double").alias("density")))
    if cont:
        clipped = winsorize(features.select(label, *cont), cont)
        kde = kernel_density(clipped, cont, points, label, cells_per_bandwidth=10)
        parts.append(kde.select("feature", F.lit("continuous").alias("shape"), F.col(label).alias("segment"),
                                "point", "x", F.lit(None).cast("bigint").alias("n"),
                                F.lit(None).cast("double").alias("cash_rate"), "density"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reference SQL (DuckDB)

_C = f"WITH c AS ({CLEAN_TRIPS_SQL})"


def _hist_sql(long_sql: str, groups: list[str], n_bins: int, value: str = "v", count_name: str = "n",
              widen: bool = False) -> str:
    single, lo_, hi_ = 1, "CASE WHEN g.bin = 1 THEN lo_ - 0.5 ELSE lo_ + 0.5 END", "lo_ + 0.5"
    if widen:
        single = n_bins // 2 + 1
        lo_, hi_ = (f"lo_ + (g.bin - {k}) / {float(n_bins)}" for k in (single, single - 1))
    g = ", ".join(groups)
    on = " AND ".join(f"s.{x} = l.{x}" for x in groups)
    on2 = " AND ".join(f"g.{x} = k.{x}" for x in groups)
    return f"""
l AS ({long_sql}),
s AS (SELECT {g}, min({value}) AS lo_, max({value}) AS hi_ FROM l WHERE {value} IS NOT NULL GROUP BY {g}),
k AS (SELECT {", ".join("l." + x for x in groups)},
             CAST(CASE WHEN hi_ = lo_ THEN {single} ELSE least(floor((l.{value} - lo_) / ((hi_ - lo_) / {float(n_bins)})) + 1,
                  {n_bins}) END AS INTEGER) AS bin, count(*) AS n
      FROM l JOIN s ON {on} WHERE l.{value} IS NOT NULL GROUP BY ALL),
g AS (SELECT {g}, lo_, hi_, CAST(b AS INTEGER) AS bin FROM s, generate_series(1, {n_bins}) t(b))
SELECT {", ".join("g." + x for x in groups)}, g.bin,
       CASE WHEN hi_ = lo_ THEN {lo_}
            ELSE lo_ + (g.bin - 1) * ((hi_ - lo_) / {float(n_bins)}) END AS lo,
       CASE WHEN hi_ = lo_ THEN {hi_} WHEN g.bin = {n_bins} THEN hi_
            ELSE lo_ + g.bin * ((hi_ - lo_) / {float(n_bins)}) END AS hi,
       CAST(coalesce(k.n, 0) AS BIGINT) AS {count_name}
FROM g LEFT JOIN k ON {on2} AND g.bin = k.bin
"""


HISTOGRAM_VIEWS_SQL = "WITH " + _hist_sql(
    " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", 'raw' AS view, {c}::DOUBLE AS v FROM trips UNION ALL "
        f"SELECT '{c}', 'trimmed', CASE WHEN {c} > 0 AND {c} <= {cap} THEN {c}::DOUBLE END FROM trips UNION ALL "
        f"SELECT '{c}', 'log', CASE WHEN {c} > 0 AND {c} <= {cap} THEN ln(1 + {c}::DOUBLE) END FROM trips"
        for c, cap in (("trip_distance", 20.0), ("fare_amount", 100.0))),
    ['"column"', "view"], 60)

ZONE_RATE_HISTOGRAM_SQL = "WITH " + _hist_sql(
    "SELECT 1 AS g_, 100.0 * avg(CASE WHEN payment_type = 2 THEN 1.0 ELSE 0.0 END) AS v FROM trips "
    "GROUP BY PULocationID HAVING count(*) >= 200", ["g_"], 40, count_name="n_zones", widen=True).replace(
    "SELECT g.g_, g.bin", "SELECT g.bin")

CLASS_HISTOGRAM_SQL = f"""{_C},
j AS (SELECT payment_label, fare_amount FROM c WHERE PULocationID = 132),
k AS (SELECT payment_label, CAST(least(floor(fare_amount / 2.0) + 1, 60) AS INTEGER) AS bin, count(*) AS n
      FROM j WHERE fare_amount >= 0 AND fare_amount <= 120 GROUP BY ALL),
g AS (SELECT DISTINCT payment_label, CAST(b AS INTEGER) AS bin FROM j, generate_series(1, 60) t(b))
SELECT g.payment_label, g.bin, (g.bin - 1) * 2.0 AS lo, g.bin * 2.0 AS hi, CAST(coalesce(k.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN k ON g.payment_label = k.payment_label AND g.bin = k.bin
"""

CLASS_DENSITY_SQL = f"""{_C},
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, payment_label, ln(1 + greatest({c}::DOUBLE, 0)) AS v FROM c"
                          for c in ("trip_distance", "fare_amount", "trip_duration"))}),
s AS (SELECT feature, min(v) AS lo_, max(v) AS hi_ FROM l GROUP BY feature),
z AS (SELECT feature, payment_label, count(*) AS size_ FROM l GROUP BY ALL),
k AS (SELECT l.feature, l.payment_label,
             CAST(CASE WHEN hi_ = lo_ THEN 1 ELSE least(floor((v - lo_) / ((hi_ - lo_) / 70.0)) + 1, 70) END AS INTEGER)
               AS bin, count(*) AS n
      FROM l JOIN s ON s.feature = l.feature GROUP BY ALL),
g AS (SELECT z.feature, z.payment_label, size_, lo_, hi_, CAST(b AS INTEGER) AS bin
      FROM z JOIN s ON s.feature = z.feature, generate_series(1, 70) t(b))
SELECT g.feature, g.payment_label, g.bin,
       CASE WHEN hi_ = lo_ THEN lo_ - 0.5 ELSE lo_ + (g.bin - 1) * ((hi_ - lo_) / 70.0) END AS lo,
       CASE WHEN hi_ = lo_ THEN lo_ + 0.5 WHEN g.bin = 70 THEN hi_ ELSE lo_ + g.bin * ((hi_ - lo_) / 70.0) END AS hi,
       CAST(coalesce(k.n, 0) AS BIGINT) AS n,
       coalesce(k.n, 0) / (size_ * CASE WHEN hi_ = lo_ THEN 1.0 ELSE (hi_ - lo_) / 70.0 END) AS density
FROM g LEFT JOIN k ON g.feature = k.feature AND g.payment_label = k.payment_label AND g.bin = k.bin
"""

BOX_SUMMARY_SQL = """
WITH l AS (
  SELECT 'column' AS kind, 'trip_distance' AS "column", NULL::BIGINT AS payment_type, trip_distance AS v FROM trips
    WHERE trip_distance > 0 AND trip_distance <= 100
  UNION ALL SELECT 'column', 'fare_amount', NULL, fare_amount FROM trips WHERE fare_amount > 0 AND fare_amount <= 100
  UNION ALL SELECT 'column', 'tip_amount', NULL, tip_amount FROM trips WHERE tip_amount > 0 AND tip_amount <= 100
  UNION ALL SELECT 'class', 'fare_amount', payment_type, fare_amount FROM trips
    WHERE fare_amount > 0 AND fare_amount <= 60 AND payment_type IN (0, 1, 2)
  UNION ALL SELECT 'class', 'trip_distance', payment_type, trip_distance FROM trips
    WHERE trip_distance > 0 AND trip_distance <= 12 AND payment_type IN (0, 1, 2)
),
q AS (SELECT kind, "column", payment_type, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM l GROUP BY ALL)
SELECT q.kind, q."column", q.payment_type, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_lo,
       max(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       CAST(count(*) FILTER (WHERE NOT (v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1))) AS BIGINT)
         AS n_outliers
FROM q JOIN l ON l.kind = q.kind AND l."column" = q."column" AND l.payment_type IS NOT DISTINCT FROM q.payment_type
GROUP BY q.kind, q."column", q.payment_type, q.n, q.q1, q.median, q.q3
"""

MISSING_PATTERNS_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS day,
       concat_ws(',', {", ".join(f"CASE WHEN \"{c}\" IS NULL THEN '{c}' END" for c in RAW_COLUMNS)}) AS pattern,
       CAST(count(*) AS BIGINT) AS n
FROM trips GROUP BY ALL
"""

KERNEL_DENSITY_SQL = f"""{_C},
l AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, payment_label, {c}::DOUBLE AS v FROM c" for c in NUM)}),
cnt AS (SELECT feature, payment_label, v, count(*) AS cn FROM l GROUP BY ALL),
s AS (SELECT feature, payment_label, count(*) AS n_, stddev_samp(v) AS s_, min(v) AS lo_, max(v) AS hi_
      FROM l GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(v) > 0),
h AS (SELECT *, s_ * power(n_::DOUBLE, -0.2) AS h FROM s),
g AS (SELECT feature, payment_label, n_, h, CAST(p AS INTEGER) AS point,
             CASE WHEN p = 200 THEN (lo_ - 3 * h) + ((hi_ - lo_ + 6 * h) / 199.0) * 199
                  ELSE (lo_ - 3 * h) + (p - 1) * ((hi_ - lo_ + 6 * h) / 199.0) END AS x
      FROM h, generate_series(1, 200) t(p))
SELECT g.feature, g.payment_label, g.point, g.x,
       sum(cn * exp(-0.5 * ((g.x - v) / g.h) * ((g.x - v) / g.h))) / (g.n_ * g.h * sqrt(2 * pi())) AS density, g.h
FROM g JOIN cnt ON cnt.feature = g.feature AND cnt.payment_label = g.payment_label
GROUP BY g.feature, g.payment_label, g.point, g.x, g.h, g.n_
"""

QUANTILE_BINS_SQL = f"""
WITH k AS ({CARD_CASH_SQL}),
e AS (SELECT list_sort(list_distinct(quantile_cont(fare_amount, [{", ".join(repr(i / 12) for i in range(13))}])))
        AS edges FROM k),
b AS (SELECT k.fare_amount, k.is_cash, e.edges,
             len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < k.fare_amount)) AS bin
      FROM k, e WHERE k.fare_amount IS NOT NULL)
SELECT CAST(bin AS INTEGER) AS bin, any_value(edges[bin + 1]) AS lo,
       any_value(edges[CASE WHEN len(edges) > 1 THEN bin + 2 ELSE 1 END]) AS hi,
       CAST(count(*) AS BIGINT) AS n_rows, avg(is_cash::DOUBLE) AS cash_rate
FROM b GROUP BY bin
"""

INTERACTION_CURVE_SQL = f"""
WITH k AS (SELECT *, ln(1 + fare_amount) AS log_fare FROM ({CARD_CASH_SQL})),
e AS (SELECT list_sort(list_distinct(quantile_cont(log_fare, [{", ".join(repr(i / 12) for i in range(13))}])))
        AS edges FROM k),
b AS (SELECT k.*, len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < k.log_fare)) + 1 AS bin FROM k, e)
SELECT CAST(is_airport AS INTEGER) AS is_airport, CAST(bin AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS n,
       exp(avg(log_fare)) - 1 AS fare, 100.0 * avg(CASE WHEN payment_label = '현금' THEN 1.0 ELSE 0.0 END) AS cash_pct
FROM b GROUP BY ALL
"""

WINSORIZE_SQL = f"""
WITH k AS ({CARD_CASH_SQL}),
q AS (SELECT {", ".join(f"quantile_cont({c}, 0.01) AS lo_{c}, quantile_cont({c}, 0.99) AS hi_{c}" for c in NUM)} FROM k)
SELECT {", ".join(f"least(greatest({c}::DOUBLE, lo_{c}), hi_{c}) AS {c}" for c in NUM)}, payment_label FROM k, q
"""

FIXED_BINS_SQL = f"""
WITH k AS ({CARD_CASH_SQL}),
lab AS (SELECT * FROM (VALUES {", ".join(f"({i + 1}, '{bin_label(DISTANCE_EDGES[i], DISTANCE_EDGES[i + 1])}')"
                                          for i in range(len(DISTANCE_EDGES) - 1))}) t(b, bin)),
kb AS (SELECT CASE {" ".join(
    f"WHEN trip_distance > {DISTANCE_EDGES[i]} AND trip_distance <= {DISTANCE_EDGES[i + 1]} THEN {i + 1}"
    for i in range(len(DISTANCE_EDGES) - 1))} END AS b, is_cash FROM k)
SELECT lab.bin, CAST(count(kb.b) AS BIGINT) AS n_rows, CAST(coalesce(sum(kb.is_cash), 0) AS BIGINT) AS n_cash,
       CASE WHEN count(kb.b) > 0 THEN coalesce(sum(kb.is_cash), 0) / count(kb.b) END AS cash_rate
FROM lab LEFT JOIN kb ON kb.b = lab.b GROUP BY lab.bin
UNION ALL
SELECT NULL, CAST(count(*) AS BIGINT), CAST(coalesce(sum(is_cash), 0) AS BIGINT),
       CASE WHEN count(*) > 0 THEN coalesce(sum(is_cash), 0) / count(*) END FROM kb WHERE b IS NULL
"""
