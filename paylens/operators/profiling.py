"""Profiles, breakdowns and data-quality counts of trip tables.

Patterns used throughout, so that each job is a single pass over its input:

* many statistics of many columns are computed as one wide ``agg`` and then turned
  into rows with ``inline`` (no per-column scans of the same shuffled input);
* shares of a total use a window over the already aggregated rows, never a second
  pass over the data;
* zero-filled breakdowns use conditional counts over a known, small set of classes
  rather than joining levels with classes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions.features import right_closed_bin, route_key
from paylens.operators.correlation import pairwise_pearson
from paylens.operators.cleaning import (
    CLEAN_TRIPS_SQL,
    FILTER_FUNNEL_SQL,
    RULES,
    dedup_rows,
    filter_funnel,
    funnel_counts,
    with_duration,
)
from paylens.trips import CARD, CASH, CAT, CLASS_NAMES, CLEAN_COLUMNS, DROPPED_COLUMNS, FLEX, JFK, LABEL, NUM, RAW_COLUMNS

CLASS_ORDER = [CLASS_NAMES[k] for k in sorted(CLASS_NAMES)]

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def rows_from(agg: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row wide aggregate into rows, one per struct."""
    return agg.select(F.inline(F.array(*structs)))


def _rank(order: list[Column], partition: list[str] | None = None) -> Column:
    w = Window.orderBy(*order) if not partition else Window.partitionBy(*partition).orderBy(*order)
    return F.row_number().over(w).cast("int")


def pearson(a: str | Column, b: str | Column) -> tuple[Column, Column]:
    """Pearson r on pairwise-complete rows and the row count used.

    Null when fewer than 2 rows or either side has zero variance there.
    """
    ca = F.col(a) if isinstance(a, str) else a
    cb = F.col(b) if isinstance(b, str) else b
    ca, cb = ca.cast("double"), cb.cast("double")
    n = F.regr_count(cb, ca)
    sxx, syy, sxy = F.regr_sxx(cb, ca), F.regr_syy(cb, ca), F.regr_sxy(cb, ca)
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return r, n


# ---------------------------------------------------------------- shapes and classes

def table_shape(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Row and column counts by type for the raw and the clean table, with retention."""
    def type_counts(df: DataFrame) -> dict[str, int]:
        kinds = {"double": 0, "integer": 0, "string": 0, "timestamp": 0}
        for f in df.schema.fields:
            t = f.dataType
            if isinstance(t, (T.DoubleType, T.FloatType)):
                kinds["double"] += 1
            elif isinstance(t, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
                kinds["integer"] += 1
            elif isinstance(t, T.StringType):
                kinds["string"] += 1
            elif isinstance(t, (T.TimestampType, T.TimestampNTZType)):
                kinds["timestamp"] += 1
        return kinds

    def shape_row(df: DataFrame, name: str) -> DataFrame:
        k = type_counts(df)
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"),
            F.col("n_rows"),
            F.lit(len(df.columns)).alias("n_columns"),
            F.lit(k["double"]).alias("n_double"),
            F.lit(k["integer"]).alias("n_integer"),
            F.lit(k["string"]).alias("n_string"),
            F.lit(k["timestamp"]).alias("n_timestamp"),
        )

    both = shape_row(raw, "raw").unionByName(shape_row(clean, "clean"))
    raw_n = F.max(F.when(F.col("table") == "raw", F.col("n_rows"))).over(Window.partitionBy(F.lit(1)))
    return both.withColumn("retention", F.try_divide(F.col("n_rows").cast("double"), raw_n))


def class_distribution(clean: DataFrame, label: str = LABEL) -> DataFrame:
    """Count and share per class, rank 1 for the largest (ties by label)."""
    counts = clean.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        F.col(label),
        F.col("n"),
        (F.col("n") / total).alias("share"),
        _rank([F.col("n").desc(), F.col(label).asc()]).alias("rank"),
    )


def missing_by_column(df: DataFrame) -> DataFrame:
    """Null count and share of each column with any nulls, largest first."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)],
    )
    rows = rows_from(
        agg,
        [F.struct(F.lit(c).alias("column"), F.col(f"_null_{i}").alias("n_null"), F.col("_n").alias("_n"))
         for i, c in enumerate(df.columns)],
    ).filter(F.col("n_null") > 0)
    return rows.select(
        "column",
        F.col("n_null").cast("bigint").alias("n_null"),
        (F.col("n_null") / F.col("_n")).alias("share"),
        _rank([F.col("n_null").desc(), F.col("column").asc()]).alias("rank"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Type name, nulls and exact distinct count of every column.

    Each column is read and grouped on its own: several distinct counts in one aggregate would
    copy every row once per column.
    """
    value, n = F.col("value"), F.col("n")
    n_null = F.coalesce(F.sum(F.when(value.isNull(), n)), F.lit(0).cast("bigint"))
    parts = [df.groupBy(F.col(f.name).alias("value")).agg(F.count(F.lit(1)).alias("n")).agg(
        F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"), n_null.alias("n_null"),
        F.try_divide(100.0 * n_null, F.sum(n)).alias("null_pct"), F.count(value).alias("n_distinct")) for f in df.schema.fields]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- numeric summaries

def describe_numeric(df: DataFrame, features: list[str] = NUM) -> DataFrame:
    """Count, mean, sample SD, min, interpolated quartiles and max per feature."""
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"),
            F.percentile(x, [0.25, 0.5, 0.75]).alias(f"q{i}"),
            F.max(x).alias(f"hi{i}"),
        ]
    agg = df.agg(*aggs)
    return rows_from(
        agg,
        [
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"n{i}").cast("bigint").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("std"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"q{i}")[0].alias("q25"),
                F.col(f"q{i}")[1].alias("q50"),
                F.col(f"q{i}")[2].alias("q75"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(features)
        ],
    )


def _g1(n: Column, g: Column, v: Column) -> Column:
    n = n.cast("double")
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(v == 0, F.lit(0.0))
        .otherwise(g * F.sqrt(n * (n - 1)) / (n - 2))
    )


def skewness_profile(df: DataFrame, features: list[str] = NUM) -> DataFrame:
    """G1 = sqrt(n(n-1))/(n-2) * m3/m2^1.5 of x and of ln(1 + max(x, 0))."""
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        lx = F.log1p(F.greatest(x, F.lit(0.0)))
        lx = F.when(x.isNotNull(), lx)
        aggs += [F.count(x).alias(f"n{i}"), F.skewness(x).alias(f"g{i}"), F.var_pop(x).alias(f"v{i}"),
                 F.count(lx).alias(f"ln{i}"), F.skewness(lx).alias(f"lg{i}"), F.var_pop(lx).alias(f"lv{i}")]
    agg = df.agg(*aggs)
    return rows_from(
        agg,
        [
            F.struct(
                F.lit(c).alias("feature"),
                _g1(F.col(f"n{i}"), F.col(f"g{i}"), F.col(f"v{i}")).alias("skew"),
                _g1(F.col(f"ln{i}"), F.col(f"lg{i}"), F.col(f"lv{i}")).alias("log_skew"),
            )
            for i, c in enumerate(features)
        ],
    )


CORRELATION_COLUMNS = ["trip_distance", "fare_amount", "extra", "tip_amount", "tolls_amount",
                       "congestion_surcharge", "Airport_fee", "total_amount"]


def correlation_matrix(df: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """All ordered pairs (diagonal included) of pairwise-complete Pearson r, one pass."""
    return pairwise_pearson(df, columns)


def correlation_ranking(df: DataFrame, target: str = "total_amount") -> DataFrame:
    """Every other numeric column ranked by signed Pearson r with ``target``."""
    cols = numeric_columns(df)
    pairs = pairwise_pearson(df, cols).filter((F.col("col_b") == target) & (F.col("col_a") != target))
    rows = pairs.select(F.col("col_a").alias("column_name"), "r")
    return rows.withColumn("rank", _rank([F.col("r").desc_nulls_last(), F.col("column_name").asc()]))


def high_correlation_pairs(df: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Unordered pairs of distinct numeric columns with abs(r) >= threshold."""
    pairs = pairwise_pearson(df, sorted(numeric_columns(df)))
    rows = pairs.filter((F.col("col_a") < F.col("col_b")) & (F.abs(F.col("r")) >= threshold))
    return rows.select(F.col("col_a").alias("column_a"), F.col("col_b").alias("column_b"), "r").orderBy(
        F.abs(F.col("r")).desc(), "column_a", "column_b")


def group_medians(clean: DataFrame, features: list[str] = NUM, label: str = LABEL) -> DataFrame:
    """Exact medians per (scope, class, feature); scope 'jfk' is card/cash JFK pickups."""
    jfk = (F.col("PULocationID") == JFK) & (F.col(label) != F.lit(FLEX))
    scoped = clean.select(
        F.explode(F.when(jfk, F.array(F.lit("all"), F.lit("jfk"))).otherwise(F.array(F.lit("all")))).alias("scope"),
        F.col(label), *[F.col(c).cast("double").alias(c) for c in features],
    )
    agg = scoped.groupBy("scope", label).agg(
        *[F.count(c).alias(f"n{i}") for i, c in enumerate(features)],
        *[F.median(c).alias(f"m{i}") for i, c in enumerate(features)],
    )
    out = agg.select(
        "scope", label,
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"n{i}").cast("bigint").alias("n"),
                                    F.col(f"m{i}").alias("median")) for i, c in enumerate(features)])),
    )
    return out.filter(F.col("n") > 0)


MAX_CLASSES = 1000


def observed_labels(df: DataFrame, label: str = LABEL) -> list[str]:
    """The distinct class labels present (a handful of values, bounded by the class set).

    The labels become columns of the breakdowns, so a label column with more than
    ``MAX_CLASSES`` values is refused rather than brought to the driver.
    """
    rows = df.select(label).distinct().limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} distinct values; it is not a class label")
    return sorted(r[0] for r in rows if r[0] is not None)


def crosstab_counts(clean: DataFrame, features: list[str] = CAT, label: str = LABEL,
                    classes: list[str] | None = None) -> DataFrame:
    """Level x class counts for each categorical feature, with zero cells."""
    classes = classes if classes is not None else observed_labels(clean, label)
    long = clean.select(
        F.col(label),
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level"))
                           for c in features])),
    )
    wide = long.groupBy("feature", "level").agg(
        *[F.count_if(F.col(label) == F.lit(k)).alias(f"c{i}") for i, k in enumerate(classes)]
    )
    return wide.select(
        "feature", "level",
        F.inline(F.array(*[F.struct(F.lit(k).alias(label), F.col(f"c{i}").cast("bigint").alias("n"))
                           for i, k in enumerate(classes)])),
    )


def vendor_class_mix(raw: DataFrame) -> DataFrame:
    """Percent card, cash and flex per vendor, over rows with payment codes 0-4."""
    rows = raw.filter(F.col("payment_type").between(0, 4))
    return rows.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("n"),
        (F.lit(100.0) * F.avg((F.col("payment_type") == 1).cast("double"))).alias("card_pct"),
        (F.lit(100.0) * F.avg((F.col("payment_type") == 2).cast("double"))).alias("cash_pct"),
        (F.lit(100.0) * F.avg((F.col("payment_type") == 0).cast("double"))).alias("flex_pct"),
    )


def zone_class_share(clean: DataFrame, min_n: int = 500, label: str = LABEL) -> DataFrame:
    """Class shares and size of pickup zones with at least ``min_n`` rows."""
    out = clean.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(label) == FLEX).cast("double")).alias("flex_share"),
        F.avg((F.col(label) == CARD).cast("double")).alias("card_share"),
        F.avg((F.col(label) == CASH).cast("double")).alias("cash_share"),
    )
    return out.filter(F.col("n") >= min_n)


def top_categories(clean: DataFrame, column: str = "PULocationID", k: int = 12) -> DataFrame:
    """The k most frequent levels (ties to the smaller level) with share and rank."""
    counts = clean.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.select(
        F.col(column), F.col("n"),
        (F.col("n") / F.sum("n").over(Window.partitionBy(F.lit(1)))).alias("share"),
        _rank([F.col("n").desc(), F.col(column).asc()]).alias("rank"),
    )
    return ranked.filter(F.col("rank") <= k)


def route_rates(clean: DataFrame, k: int = 12, min_n: int = 200, label: str = LABEL) -> DataFrame:
    """Size, cash and flex share of frequent routes starting at the k busiest pickups.

    Trips are counted by route once; zone totals and their order follow from those counts, whose
    number is bounded by the pairs of zones.
    """
    routes = clean.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(label) == CASH).cast("double")).alias("cash_share"),
        F.avg((F.col(label) == FLEX).cast("double")).alias("flex_share"),
    ).withColumn("_zone", F.sum("n").over(Window.partitionBy("PULocationID")))
    place = F.dense_rank().over(Window.orderBy(F.col("_zone").desc(), "PULocationID"))
    return routes.withColumn("_place", place).filter((F.col("_place") <= k) & (F.col("n") >= min_n)).drop("_zone", "_place")


def route_dispersion(routes: DataFrame) -> DataFrame:
    """Spread of route cash shares per pickup zone, ranked by sample SD."""
    agg = routes.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n_routes"),
        F.stddev_samp("cash_share").alias("sd"),
        F.min("cash_share").alias("min"),
        F.percentile("cash_share", [0.25, 0.5, 0.75]).alias("_q"),
        F.max("cash_share").alias("max"),
    )
    return agg.select(
        "PULocationID", "n_routes",
        F.when(F.col("n_routes") >= 2, F.col("sd")).alias("sd"),
        "min",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        "max",
        _rank([F.col("sd").desc_nulls_last(), F.col("PULocationID").asc()]).alias("rank"),
    )


def _jfk_card_cash(clean: DataFrame, label: str = LABEL) -> DataFrame:
    return clean.filter((F.col("PULocationID") == JFK) & F.col(label).isin(CARD, CASH))


def rate_by_flag(clean: DataFrame, label: str = LABEL) -> DataFrame:
    """Size and cash rate of card/cash JFK pickups in and out of the 68-72 fare band."""
    return _jfk_card_cash(clean, label).groupBy(F.col("fare_amount").between(68, 72).alias("flat70")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(label) == CASH).cast("double")).alias("cash_rate"),
    )


def _edges_lookup(edges: list[float], idx: Column) -> tuple[Column, Column]:
    lo = F.element_at(F.array(*[F.lit(float(e)) for e in edges[:-1]]), idx)
    hi = F.element_at(F.array(*[F.lit(float(e)) for e in edges[1:]]), idx)
    return lo, hi


def rate_by_bin(clean: DataFrame, edges: list[float] | None = None, label: str = LABEL) -> DataFrame:
    """Size and cash rate of card/cash JFK pickups per right-closed distance band."""
    from paylens.trips import DISTANCE_EDGES
    edges = edges or DISTANCE_EDGES
    b = right_closed_bin(F.col("trip_distance"), edges)
    agg = _jfk_card_cash(clean, label).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(label) == CASH).cast("double")).alias("cash_rate"),
    ).filter(F.col("bin").isNotNull())
    lo, hi = _edges_lookup(edges, F.col("bin"))
    return agg.select("bin", lo.alias("lo"), hi.alias("hi"), "n", "cash_rate")


def class_mix_by_bin(clean: DataFrame, edges: list[float] | None = None, label: str = LABEL) -> DataFrame:
    """Three-class shares of JFK pickups per right-closed distance band up to 25 miles."""
    edges = edges or [0.0, 2.0, 5.0, 10.0, 14.0, 18.0, 25.0]
    b = right_closed_bin(F.col("trip_distance"), edges)
    agg = clean.filter(F.col("PULocationID") == JFK).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col(label) == FLEX).cast("double")).alias("flex_share"),
        F.avg((F.col(label) == CARD).cast("double")).alias("card_share"),
        F.avg((F.col(label) == CASH).cast("double")).alias("cash_share"),
    ).filter(F.col("bin").isNotNull())
    lo, hi = _edges_lookup(edges, F.col("bin"))
    return agg.select("bin", lo.alias("lo"), hi.alias("hi"), "n", "flex_share", "card_share", "cash_share")


def class_mix_by_time(clean: DataFrame, label: str = LABEL) -> DataFrame:
    """Class shares by pickup hour and by weekday, in one grouped pass."""
    long = clean.select(
        F.col(label),
        F.inline(F.array(F.struct(F.lit("hour").alias("grouping"), F.col("hour").alias("level")),
                         F.struct(F.lit("day_of_week").alias("grouping"), F.col("day_of_week").alias("level")))),
    )
    counts = long.groupBy("grouping", "level", label).agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("grouping", "level"))
    return counts.select("grouping", F.col("level").cast("int").alias("level"), label, "n", share.alias("share"))


# ---------------------------------------------------------------- data quality

def quality_summary(raw: DataFrame) -> DataFrame:
    """Column kinds, missing cells, duplicate rows and rows removed by outlier rules 3-4."""
    numeric = numeric_columns(raw)
    raw_agg = raw.agg(
        F.count(F.lit(1)).alias("n_rows"),
        sum((F.count_if(F.col(c).isNull()) for c in raw.columns), F.lit(0)).cast("bigint").alias("missing_cells"),
    )
    funnel = filter_funnel(raw).groupBy().agg(
        F.max(F.when(F.col("step") == 1, F.col("before_rows"))).alias("distinct_rows"),
        F.max(F.when(F.col("step") == 2, F.col("after_rows"))).alias("n2"),
        F.max(F.when(F.col("step") == 4, F.col("after_rows"))).alias("n4"),
    )
    joined = raw_agg.withColumn("_k", F.lit(1)).join(funnel.withColumn("_k", F.lit(1)), "_k")
    return joined.select(
        "n_rows",
        F.lit(len(numeric)).alias("n_numeric_columns"),
        F.lit(len(raw.columns) - len(numeric)).alias("n_categorical_columns"),
        "missing_cells",
        (F.col("n_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        (F.col("n2") - F.col("n4")).alias("removed_by_outlier_rules"),
    )


def preprocessing_summary(raw: DataFrame) -> DataFrame:
    """The preprocessing record computed from the data in one pass: shapes, removals and the funnel,
    which starts with the removal of repeated rows."""
    distinct = raw.select(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    counts = funnel_counts(distinct, extra=[F.coalesce(F.sum("_copies"), F.lit(0)).alias("input_rows")])
    last = F.col(f"n{RULES[-1].step}")
    steps = [("distinct rows", F.col("input_rows"), F.col("n0"))]
    steps += [(r.text, F.col(f"n{r.step - 1}"), F.col(f"n{r.step}")) for r in RULES]
    funnel = F.array(*[F.struct(F.lit(rule).alias("rule"), before.alias("before_rows"), after.alias("after_rows"),
                                (before - after).alias("removed_rows")) for rule, before, after in steps])
    return counts.select(
        "input_rows", F.lit(len(RAW_COLUMNS)).alias("input_columns"),
        last.alias("output_rows"), F.lit(len(CLEAN_COLUMNS)).alias("output_columns"),
        (F.col("input_rows") - last).alias("removed_row_count"),
        F.coalesce(F.round(F.try_divide(last, "input_rows"), 4), F.lit(0.0)).alias("retention_ratio"),
        F.lit(len(DROPPED_COLUMNS)).alias("removed_column_count"), funnel.alias("funnel"))


def missingness_by_class(raw: DataFrame, code: str = "payment_type") -> DataFrame:
    """Null share per column and payment code, flagging columns null exactly on code 0."""
    cols = [c for c in raw.columns]
    agg = raw.groupBy(code).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)],
    )
    long = agg.select(
        F.col(code).alias("payment_type"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_n").alias("n_rows"),
                                    F.col(f"_z{i}").alias("n_null")) for i, c in enumerate(cols)])),
    )
    w = Window.partitionBy("column_name")
    is0 = F.coalesce(F.col("payment_type") == 0, F.lit(False))
    bad = F.sum(F.when(is0, F.col("n_rows") - F.col("n_null")).otherwise(F.col("n_null"))).over(w)
    flex_rows = F.sum(F.when(is0, F.col("n_rows")).otherwise(0)).over(w)
    return long.select(
        "column_name", "payment_type",
        F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"),
        (F.col("n_null") / F.col("n_rows")).alias("null_share"),
        ((bad == 0) & (flex_rows > 0)).alias("exactly_flex"),
    )


def zero_share_by_class(raw: DataFrame, code: str = "payment_type") -> DataFrame:
    """Share of exact zeros per numeric column and payment code."""
    cols = [c for c in numeric_columns(raw) if c != code]
    agg = raw.groupBy(code).agg(
        *[F.count(F.col(c)).alias(f"_v{i}") for i, c in enumerate(cols)],
        *[F.count_if(F.col(c) == 0).alias(f"_z{i}") for i, c in enumerate(cols)],
    )
    long = agg.select(
        F.col(code).alias("payment_type"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_v{i}").cast("bigint").alias("n_nonnull"),
                                    F.col(f"_z{i}").cast("bigint").alias("n_zero")) for i, c in enumerate(cols)])),
    )
    return long.select("column_name", "payment_type", "n_nonnull", "n_zero",
                       F.try_divide(F.col("n_zero").cast("double"), F.col("n_nonnull")).alias("zero_share"))


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text: shortest decimal form for numbers, 'yyyy-MM-dd HH:mm:ss' for times."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def _typed_value(c: Column, dtype: T.DataType) -> list[Column]:
    """A value as (integer, double, timestamp, text) fields, exactly one of them set."""
    none_int, none_num = F.lit(None).cast("bigint"), F.lit(None).cast("double")
    none_ts, none_txt = F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("string")
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return [c.cast("bigint"), none_num, none_ts, none_txt]
    if isinstance(dtype, T.NumericType):
        return [none_int, c.cast("double"), none_ts, none_txt]
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return [none_int, none_num, c.cast("timestamp_ntz"), none_txt]
    return [none_int, none_num, none_ts, c.cast("string")]


def near_constant_columns(raw: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Most common value of each column, its share and the distinct count.

    One aggregate for all columns: every row becomes one (column, value) entry per
    column, values kept exact in a field of their own kind, and the counts per
    (column, value) are summarised per column. Map-side partial aggregation keeps the
    shuffle to the distinct values of each task. Ties go to the smallest value in the
    column's own order.
    """
    fields = ["v_int", "v_num", "v_ts", "v_txt"]
    long = raw.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 *[v.alias(n) for v, n in zip(_typed_value(F.col(f.name), f.dataType), fields)])
        for f in raw.schema.fields
    ])))
    long = long.filter(F.col("v_int").isNotNull() | F.col("v_num").isNotNull() | F.col("v_ts").isNotNull()
                       | F.col("v_txt").isNotNull())
    counts = long.groupBy("column_name", *fields).agg(F.count(F.lit(1)).alias("c"))
    top = counts.groupBy("column_name").agg(
        F.min_by(F.struct(*fields), F.struct((-F.col("c")).alias("nc"), *fields)).alias("top"),
        F.max("c").alias("top_c"),
        F.sum("c").alias("nn"),
        F.count(F.lit(1)).alias("nd"),
    )
    text = F.coalesce(F.col("top.v_int").cast("string"), F.col("top.v_num").cast("string"),
                      F.date_format(F.col("top.v_ts"), "yyyy-MM-dd HH:mm:ss"), F.col("top.v_txt"))
    summary = top.select(
        "column_name",
        text.alias("top_value"),
        F.try_divide(F.col("top_c").cast("double"), F.col("nn")).alias("top_share"),
        F.col("nd").cast("bigint").alias("n_distinct"),
    )
    # Every column gets a row, also one holding nulls only; rows follow the table's column order.
    names = F.inline(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("_pos"))
                               for i, f in enumerate(raw.schema.fields)]))
    spine = raw.sparkSession.range(1).select(names)
    out = spine.join(summary, "column_name", "left").orderBy("_pos").select(
        "column_name", "top_value", "top_share", F.coalesce(F.col("n_distinct"), F.lit(0).cast("bigint")).alias("n_distinct"))
    return out.withColumn("near_constant", F.coalesce(F.col("top_share") >= threshold, F.lit(False)))


SENTINELS = [
    ("distance_zero", lambda: F.col("trip_distance") == 0),
    ("passengers_zero", lambda: F.col("passenger_count") == 0),
    ("ratecode_99", lambda: F.col("RatecodeID") == 99),
    ("negative_fare", lambda: F.col("fare_amount") < 0),
    ("negative_total", lambda: F.col("total_amount") < 0),
]


def sentinel_counts(raw: DataFrame) -> DataFrame:
    """Counts and shares of disguised nulls and refunds."""
    agg = raw.agg(F.count(F.lit(1)).alias("_n"),
                  *[F.count_if(F.coalesce(cond(), F.lit(False))).alias(f"_s{i}") for i, (_, cond) in enumerate(SENTINELS)])
    return rows_from(agg, [F.struct(F.lit(name).alias("check_name"), F.col(f"_s{i}").cast("bigint").alias("n"),
                                    F.try_divide(F.col(f"_s{i}").cast("double"), F.col("_n")).alias("share"))
                           for i, (name, _) in enumerate(SENTINELS)])


def category_tail(clean: DataFrame, tail: int = 100) -> DataFrame:
    """Level count, top share and the share of the ``tail`` rarest levels per column.

    Levels are bounded by the zone domain, so the per-level table is small.
    """
    levels = [
        ("PULocationID", F.col("PULocationID").cast("bigint"), F.lit(None).cast("string")),
        ("DOLocationID", F.col("DOLocationID").cast("bigint"), F.lit(None).cast("string")),
        ("route", F.lit(None).cast("bigint"), route_key("PULocationID", "DOLocationID")),
        ("hour", F.col("hour").cast("bigint"), F.lit(None).cast("string")),
        ("day_of_week", F.col("day_of_week").cast("bigint"), F.lit(None).cast("string")),
        ("VendorID", F.col("VendorID").cast("bigint"), F.lit(None).cast("string")),
    ]
    long = clean.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("column_name"), num.alias("v_num"), txt.alias("v_txt")) for n, num, txt in levels
    ])))
    counts = long.groupBy("column_name", "v_num", "v_txt").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("column_name")
    ranked = counts.withColumn(
        "r", F.row_number().over(w.orderBy(F.col("c").asc(), F.col("v_num").asc(), F.col("v_txt").asc()))
    ).withColumn("total", F.sum("c").over(w))
    return ranked.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_levels"),
        (F.max("c") / F.max("total")).alias("top_share"),
        (F.sum(F.when(F.col("r") <= tail, F.col("c")).otherwise(0)) / F.max("total")).alias("tail_share"),
    )


def trim_sensitivity(raw: DataFrame, caps: tuple = (50.0, 100.0, 200.0, 500.0, None)) -> DataFrame:
    """For candidate distance caps: rows kept and lost, distance-fare r, z-scored p10-p90.

    All caps are evaluated as conditional aggregates of one pass.
    """
    base = dedup_rows(raw.select(*RAW_COLUMNS)).filter(RULES[0].keep_expr() & RULES[1].keep_expr())
    d, f = F.col("trip_distance"), F.col("fare_amount")
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, cap in enumerate(caps):
        keep = F.lit(True) if cap is None else (d < F.lit(cap))
        dk = F.when(keep, d)
        fk = F.when(keep, f)
        r, _ = pearson(dk, fk)
        aggs += [F.count(dk).alias(f"k{i}"), r.alias(f"r{i}"), F.stddev_samp(dk).alias(f"s{i}"),
                 F.percentile(dk, [0.1, 0.9]).alias(f"q{i}")]
    agg = base.agg(*aggs)
    return rows_from(agg, [
        F.struct(
            F.lit(cap).cast("double").alias("cap"),
            F.col(f"k{i}").cast("bigint").alias("rows_kept"),
            (F.col("_n") - F.col(f"k{i}")).cast("bigint").alias("rows_lost"),
            F.col(f"r{i}").alias("corr"),
            F.try_divide(F.col(f"q{i}")[1] - F.col(f"q{i}")[0], F.col(f"s{i}")).alias("spread"),
        )
        for i, cap in enumerate(caps)
    ])


def projection_duplicates(raw: DataFrame) -> DataFrame:
    """False duplicates that projecting before deduplicating would create."""
    from paylens.operators.cleaning import all_rules, drop_columns, label_names
    from paylens.functions.features import airport_flag, day_of_week, pickup_hour

    distinct = raw.select(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    projection = F.struct(
        "trip_distance", "fare_amount", "trip_duration", "cbd_congestion_fee", "tolls_amount", "PULocationID", "DOLocationID",
        pickup_hour("tpep_pickup_datetime").alias("hour"), day_of_week("tpep_pickup_datetime").alias("day_of_week"),
        "VendorID", airport_flag("PULocationID", "DOLocationID").alias("is_airport"), label_names("payment_type").alias(LABEL))
    # One count over distinct raw rows, and one over their projections, null for rejected rows.
    projected = with_duration(drop_columns(distinct)).select("_copies", F.when(all_rules(), projection).alias("_row"))
    groups = projected.groupBy("_row").agg(F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("rows"))
    kept = F.col("_row").isNotNull()

    def total(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")

    return groups.agg(total(F.col("copies") - F.col("rows")).alias("raw_duplicates"),
                      total(F.when(kept, F.col("copies") - 1)).alias("projected_duplicates"),
                      total(F.when(kept, F.col("rows") - 1)).alias("false_duplicates"))


CHARGE_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
                  "congestion_surcharge", "Airport_fee", "cbd_congestion_fee"]


def total_reconciliation(raw: DataFrame) -> DataFrame:
    """Per payment code: exact median of total minus the null-safe sum of its parts."""
    parts = F.lit(0.0)
    for c in CHARGE_COLUMNS:
        parts = parts + F.coalesce(F.col(c), F.lit(0.0))
    gap = F.coalesce(F.col("total_amount"), F.lit(0.0)) - parts
    return raw.select("payment_type", gap.alias("gap")).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.median("gap").alias("median_gap"),
        F.avg((F.abs(F.col("gap")) <= 0.005).cast("double")).alias("share_zero_gap"),
    )


QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_fare_quantiles(clean: DataFrame, features: tuple = ("trip_distance", "fare_amount", "trip_duration"),
                          qs: list[float] = QUANTILES, accuracy: int = 10000, label: str = LABEL) -> DataFrame:
    """Approximate per-class quantiles (rank error at most n / accuracy), mergeable sketches."""
    agg = clean.groupBy(label).agg(
        *[F.percentile_approx(F.col(c), qs, accuracy).alias(f"q{i}") for i, c in enumerate(features)]
    )
    long = agg.select(label, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"q{i}").alias("vals")) for i, c in enumerate(features)
    ])))
    qarr = F.array(*[F.lit(q) for q in qs])
    return long.select(label, "feature",
                       F.inline(F.arrays_zip(qarr.alias("q"), F.col("vals").alias("value"))))


def approx_route_counts(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and approximate (HyperLogLog++) distinct drop-offs per pickup zone."""
    return clean.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.approx_count_distinct("DOLocationID", rsd).cast("bigint").alias("distinct_dropoffs"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

_C = f"WITH c AS ({CLEAN_TRIPS_SQL})"

CLASS_DISTRIBUTION_SQL = f"""{_C}
SELECT payment_label, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, payment_label) AS INTEGER) AS rank
FROM c GROUP BY payment_label
"""

TABLE_SHAPE_SQL = f"""{_C}
SELECT 'raw' AS "table", CAST((SELECT count(*) FROM trips) AS BIGINT) AS n_rows, 20 AS n_columns, 13 AS n_double,
       4 AS n_integer, 1 AS n_string, 2 AS n_timestamp, 1.0::DOUBLE AS retention
UNION ALL
SELECT 'clean', CAST((SELECT count(*) FROM c) AS BIGINT), 12, 5, 6, 1, 0,
       (SELECT count(*) FROM c) / (SELECT count(*) FROM trips)
"""


MISSING_BY_COLUMN_SQL = (
    "WITH u AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_null, count(*) AS n FROM trips"
        for c in RAW_COLUMNS) + ")\n"
    "SELECT \"column\", CAST(n_null AS BIGINT) AS n_null, n_null / n AS share,\n"
    "CAST(row_number() OVER (ORDER BY n_null DESC, \"column\") AS INTEGER) AS rank FROM u WHERE n_null > 0"
)

_TYPES = {"VendorID": "int", "tpep_pickup_datetime": "timestamp_ntz", "tpep_dropoff_datetime": "timestamp_ntz",
          "store_and_fwd_flag": "string", "PULocationID": "int", "DOLocationID": "int", "payment_type": "bigint"}

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{_TYPES.get(c, 'double')}' AS type, "
    f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS n_null, "
    f"100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS null_pct, "
    f"CAST(count(DISTINCT \"{c}\") AS BIGINT) AS n_distinct FROM trips"
    for c in RAW_COLUMNS
)

DESCRIBE_NUMERIC_SQL = f"{_C}\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    f"max({c})::DOUBLE AS max FROM c"
    for c in NUM
)


def _g1_sql(x: str) -> str:
    return (f"CASE WHEN count({x}) < 3 THEN NULL WHEN var_pop({x}) = 0 THEN 0.0 ELSE skewness({x}) END")


SKEWNESS_PROFILE_SQL = f"{_C}\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {_g1_sql(c + '::DOUBLE')} AS skew, "
    f"{_g1_sql('ln(1 + greatest(' + c + '::DOUBLE, 0))')} AS log_skew FROM c"
    for c in NUM
)


def _pearson_sql(a: str, b: str) -> str:
    return (f"CASE WHEN regr_count(\"{b}\", \"{a}\") >= 2 AND regr_sxx(\"{b}\", \"{a}\") > 0 "
            f"AND regr_syy(\"{b}\", \"{a}\") > 0 THEN regr_sxy(\"{b}\", \"{a}\") / "
            f"sqrt(regr_sxx(\"{b}\", \"{a}\") * regr_syy(\"{b}\", \"{a}\")) END")


CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_pearson_sql(a, b)} AS r, "
    f"CAST(regr_count(\"{b}\", \"{a}\") AS BIGINT) AS n FROM trips"
    for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS
)

_RAW_NUMERIC = [c for c in RAW_COLUMNS if c not in ("tpep_pickup_datetime", "tpep_dropoff_datetime", "store_and_fwd_flag")]

CORRELATION_RANKING_SQL = (
    "WITH u AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {_pearson_sql(c, 'total_amount')} AS r FROM trips"
        for c in _RAW_NUMERIC if c != "total_amount") + ")\n"
    "SELECT column_name, r, CAST(row_number() OVER (ORDER BY r DESC NULLS LAST, column_name) AS INTEGER) AS rank FROM u"
)

HIGH_CORRELATION_PAIRS_SQL = (
    "WITH u AS (" + " UNION ALL ".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, {_pearson_sql(a, b)} AS r FROM trips"
        for i, a in enumerate(sorted(_RAW_NUMERIC)) for b in sorted(_RAW_NUMERIC)[i + 1:]) + ")\n"
    "SELECT column_a, column_b, r FROM u WHERE abs(r) >= 0.8"
)

GROUP_MEDIANS_SQL = f"""{_C},
s AS (SELECT 'all' AS scope, * FROM c UNION ALL
      SELECT 'jfk', * FROM c WHERE PULocationID = 132 AND payment_label <> 'Flex Fare')
""" + " UNION ALL ".join(
    f"SELECT scope, payment_label, '{f}' AS feature, CAST(count({f}) AS BIGINT) AS n, median({f}::DOUBLE) AS median "
    f"FROM s GROUP BY scope, payment_label" for f in NUM
)

CROSSTAB_COUNTS_SQL = f"""{_C},
l AS ({" UNION ALL ".join(f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS level, payment_label FROM c" for f in CAT)}),
lv AS (SELECT DISTINCT feature, level FROM l),
cl AS (SELECT DISTINCT payment_label FROM c)
SELECT lv.feature, lv.level, cl.payment_label,
       CAST(count(l.payment_label) AS BIGINT) AS n
FROM lv CROSS JOIN cl
LEFT JOIN l ON l.feature = lv.feature AND l.level = lv.level AND l.payment_label = cl.payment_label
GROUP BY lv.feature, lv.level, cl.payment_label
"""

VENDOR_CLASS_MIX_SQL = """
SELECT VendorID, CAST(count(*) AS BIGINT) AS n,
       100.0 * avg(CASE WHEN payment_type = 1 THEN 1.0 ELSE 0.0 END) AS card_pct,
       100.0 * avg(CASE WHEN payment_type = 2 THEN 1.0 ELSE 0.0 END) AS cash_pct,
       100.0 * avg(CASE WHEN payment_type = 0 THEN 1.0 ELSE 0.0 END) AS flex_pct
FROM trips WHERE payment_type BETWEEN 0 AND 4 GROUP BY VendorID
"""

ZONE_CLASS_SHARE_SQL = f"""{_C}
SELECT PULocationID, CAST(count(*) AS BIGINT) AS n,
       avg(CASE WHEN payment_label = 'Flex Fare' THEN 1.0 ELSE 0.0 END) AS flex_share,
       avg(CASE WHEN payment_label = '신용카드' THEN 1.0 ELSE 0.0 END) AS card_share,
       avg(CASE WHEN payment_label = '현금' THEN 1.0 ELSE 0.0 END) AS cash_share
FROM c GROUP BY PULocationID HAVING count(*) >= 500
"""

TOP_CATEGORIES_SQL = f"""{_C},
z AS (SELECT PULocationID, count(*) AS n FROM c GROUP BY PULocationID),
r AS (SELECT PULocationID, CAST(n AS BIGINT) AS n, n / sum(n) OVER () AS share,
             CAST(row_number() OVER (ORDER BY n DESC, PULocationID) AS INTEGER) AS rank FROM z)
SELECT * FROM r WHERE rank <= 12
"""

ROUTE_RATES_SQL = f"""{_C},
z AS (SELECT PULocationID, count(*) AS n FROM c GROUP BY PULocationID),
t AS (SELECT PULocationID FROM z ORDER BY n DESC, PULocationID LIMIT 12)
SELECT PULocationID, DOLocationID, CAST(count(*) AS BIGINT) AS n,
       avg(CASE WHEN payment_label = '현금' THEN 1.0 ELSE 0.0 END) AS cash_share,
       avg(CASE WHEN payment_label = 'Flex Fare' THEN 1.0 ELSE 0.0 END) AS flex_share
FROM c WHERE PULocationID IN (SELECT PULocationID FROM t)
GROUP BY PULocationID, DOLocationID HAVING count(*) >= 200
"""


def route_rates_sql(min_n: int = 200) -> str:
    return ROUTE_RATES_SQL.replace(">= 200", f">= {int(min_n)}")


def route_dispersion_sql(min_n: int = 200) -> str:
    return f"""WITH rr AS ({route_rates_sql(min_n)}),
a AS (SELECT PULocationID, CAST(count(*) AS BIGINT) AS n_routes,
             CASE WHEN count(*) >= 2 THEN stddev_samp(cash_share) END AS sd, min(cash_share) AS min,
             quantile_cont(cash_share, 0.25) AS q1, quantile_cont(cash_share, 0.5) AS median,
             quantile_cont(cash_share, 0.75) AS q3, max(cash_share) AS max
      FROM rr GROUP BY PULocationID)
SELECT *, CAST(row_number() OVER (ORDER BY sd DESC NULLS LAST, PULocationID) AS INTEGER) AS rank FROM a
"""


RATE_BY_FLAG_SQL = f"""{_C}
SELECT fare_amount BETWEEN 68 AND 72 AS flat70, CAST(count(*) AS BIGINT) AS n,
       avg(CASE WHEN payment_label = '현금' THEN 1.0 ELSE 0.0 END) AS cash_rate
FROM c WHERE PULocationID = 132 AND payment_label IN ('신용카드', '현금') GROUP BY 1
"""


def _bin_case_sql(x: str, edges: list[float]) -> str:
    parts = " ".join(f"WHEN {x} > {edges[i]} AND {x} <= {edges[i + 1]} THEN {i + 1}" for i in range(len(edges) - 1))
    return f"CAST(CASE {parts} END AS INTEGER)"


def _edge_sql(idx: str, edges: list[float]) -> tuple[str, str]:
    lo = "[" + ", ".join(f"{float(e)}::DOUBLE" for e in edges[:-1]) + f"][{idx}]"
    hi = "[" + ", ".join(f"{float(e)}::DOUBLE" for e in edges[1:]) + f"][{idx}]"
    return lo, hi


_E7 = [0.0, 2.0, 5.0, 10.0, 14.0, 18.0, 25.0, 300.0]
_E6 = [0.0, 2.0, 5.0, 10.0, 14.0, 18.0, 25.0]

RATE_BY_BIN_SQL = f"""{_C},
b AS (SELECT {_bin_case_sql('trip_distance', _E7)} AS bin, payment_label FROM c
      WHERE PULocationID = 132 AND payment_label IN ('신용카드', '현금'))
SELECT bin, {_edge_sql('bin', _E7)[0]} AS lo, {_edge_sql('bin', _E7)[1]} AS hi, CAST(count(*) AS BIGINT) AS n,
       avg(CASE WHEN payment_label = '현금' THEN 1.0 ELSE 0.0 END) AS cash_rate
FROM b WHERE bin IS NOT NULL GROUP BY bin
"""

CLASS_MIX_BY_BIN_SQL = f"""{_C},
b AS (SELECT {_bin_case_sql('trip_distance', _E6)} AS bin, payment_label FROM c WHERE PULocationID = 132)
SELECT bin, {_edge_sql('bin', _E6)[0]} AS lo, {_edge_sql('bin', _E6)[1]} AS hi, CAST(count(*) AS BIGINT) AS n,
       avg(CASE WHEN payment_label = 'Flex Fare' THEN 1.0 ELSE 0.0 END) AS flex_share,
       avg(CASE WHEN payment_label = '신용카드' THEN 1.0 ELSE 0.0 END) AS card_share,
       avg(CASE WHEN payment_label = '현금' THEN 1.0 ELSE 0.0 END) AS cash_share
FROM b WHERE bin IS NOT NULL GROUP BY bin
"""

CLASS_MIX_BY_TIME_SQL = f"""{_C},
l AS (SELECT 'hour' AS grouping, hour AS level, payment_label FROM c
      UNION ALL SELECT 'day_of_week', day_of_week, payment_label FROM c),
g AS (SELECT grouping, level, payment_label, count(*) AS n FROM l GROUP BY ALL)
SELECT grouping, CAST(level AS INTEGER) AS level, payment_label, CAST(n AS BIGINT) AS n,
       n / sum(n) OVER (PARTITION BY grouping, level) AS share FROM g
"""

QUALITY_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM trips),
f AS (SELECT count(*) FILTER (WHERE fare_amount > 0 AND trip_distance > 0) AS n2,
             count(*) FILTER (WHERE fare_amount > 0 AND trip_distance > 0 AND trip_distance < 200
                              AND NOT coalesce(fare_amount >= 100 AND trip_distance < 1, false)) AS n4,
             count(*) AS nd FROM d)
SELECT CAST((SELECT count(*) FROM trips) AS BIGINT) AS n_rows, 17 AS n_numeric_columns, 3 AS n_categorical_columns,
       CAST((SELECT {" + ".join(f'count(*) FILTER (WHERE "{c}" IS NULL)' for c in RAW_COLUMNS)} FROM trips) AS BIGINT)
         AS missing_cells,
       CAST((SELECT count(*) FROM trips) - nd AS BIGINT) AS duplicate_rows,
       CAST(n2 - n4 AS BIGINT) AS removed_by_outlier_rules
FROM f
"""

MISSINGNESS_BY_CLASS_SQL = f"""
WITH l AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, payment_type, count(*) AS n_rows, count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_null "
    f"FROM trips GROUP BY payment_type" for c in RAW_COLUMNS)})
SELECT column_name, payment_type, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null AS BIGINT) AS n_null,
       n_null / n_rows AS null_share,
       (sum(CASE WHEN coalesce(payment_type = 0, false) THEN n_rows - n_null ELSE n_null END)
          OVER (PARTITION BY column_name) = 0)
       AND (sum(CASE WHEN coalesce(payment_type = 0, false) THEN n_rows ELSE 0 END)
          OVER (PARTITION BY column_name) > 0) AS exactly_flex
FROM l
"""

ZERO_SHARE_BY_CLASS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, payment_type, CAST(count(\"{c}\") AS BIGINT) AS n_nonnull, "
    f"CAST(count(*) FILTER (WHERE \"{c}\" = 0) AS BIGINT) AS n_zero, "
    f"CASE WHEN count(\"{c}\") > 0 THEN count(*) FILTER (WHERE \"{c}\" = 0) / count(\"{c}\") END AS zero_share "
    f"FROM trips GROUP BY payment_type"
    for c in _RAW_NUMERIC if c != "payment_type"
)

SENTINEL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS n, "
    f"count(*) FILTER (WHERE {cond}) / count(*) AS share FROM trips"
    for name, cond in [("distance_zero", "trip_distance = 0"), ("passengers_zero", "passenger_count = 0"),
                       ("ratecode_99", "RatecodeID = 99"), ("negative_fare", "fare_amount < 0"),
                       ("negative_total", "total_amount < 0")]
)

CATEGORY_TAIL_SQL = f"""{_C},
l AS (SELECT 'PULocationID' AS column_name, CAST(PULocationID AS BIGINT) AS v_num, NULL::VARCHAR AS v_txt FROM c
      UNION ALL SELECT 'DOLocationID', DOLocationID, NULL FROM c
      UNION ALL SELECT 'route', NULL, CAST(PULocationID AS VARCHAR) || '_' || CAST(DOLocationID AS VARCHAR) FROM c
      UNION ALL SELECT 'hour', hour, NULL FROM c
      UNION ALL SELECT 'day_of_week', day_of_week, NULL FROM c
      UNION ALL SELECT 'VendorID', VendorID, NULL FROM c),
g AS (SELECT column_name, v_num, v_txt, count(*) AS cnt FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt, v_num, v_txt) AS rn,
             sum(cnt) OVER (PARTITION BY column_name) AS total FROM g)
SELECT column_name, CAST(count(*) AS BIGINT) AS n_levels, max(cnt) / max(total) AS top_share,
       sum(CASE WHEN rn <= 100 THEN cnt ELSE 0 END) / max(total) AS tail_share
FROM r GROUP BY column_name
"""

TOTAL_RECONCILIATION_SQL = f"""
WITH g AS (SELECT payment_type, coalesce(total_amount, 0) - ({" + ".join(f"coalesce({c}, 0)" for c in CHARGE_COLUMNS)})
             AS gap FROM trips)
SELECT payment_type, CAST(count(*) AS BIGINT) AS n_rows, median(gap) AS median_gap,
       avg(CASE WHEN abs(gap) <= 0.005 THEN 1.0 ELSE 0.0 END) AS share_zero_gap
FROM g GROUP BY payment_type
"""

TRIM_SENSITIVITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM trips),
b AS (SELECT trip_distance, fare_amount FROM d WHERE fare_amount > 0 AND trip_distance > 0),
caps AS (SELECT * FROM (VALUES (50.0::DOUBLE), (100.0), (200.0), (500.0), (NULL)) t(cap)),
k AS (SELECT caps.cap, b.* FROM caps JOIN b ON caps.cap IS NULL OR b.trip_distance < caps.cap)
SELECT caps.cap,
       CAST(count(k.trip_distance) AS BIGINT) AS rows_kept,
       CAST((SELECT count(*) FROM b) - count(k.trip_distance) AS BIGINT) AS rows_lost,
       CASE WHEN regr_count(k.fare_amount, k.trip_distance) >= 2 AND regr_sxx(k.fare_amount, k.trip_distance) > 0
            AND regr_syy(k.fare_amount, k.trip_distance) > 0
            THEN regr_sxy(k.fare_amount, k.trip_distance) / sqrt(regr_sxx(k.fare_amount, k.trip_distance)
                 * regr_syy(k.fare_amount, k.trip_distance)) END AS corr,
       (quantile_cont(k.trip_distance, 0.9) - quantile_cont(k.trip_distance, 0.1)) / stddev_samp(k.trip_distance)
         AS spread
FROM caps LEFT JOIN k ON k.cap IS NOT DISTINCT FROM caps.cap
GROUP BY caps.cap
"""

PROJECTION_DUPLICATES_SQL = f"""
WITH p AS (
  SELECT trip_distance, fare_amount, trip_duration, cbd_congestion_fee, tolls_amount, PULocationID, DOLocationID,
         CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, CAST(isodow(tpep_pickup_datetime) - 1 AS INTEGER) AS dow,
         VendorID, CASE WHEN PULocationID IN (132, 138, 1) OR DOLocationID IN (132, 138, 1) THEN 1 ELSE 0 END AS ia,
         payment_type
  FROM (SELECT *, date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 6e7 AS trip_duration
        FROM trips)
  WHERE coalesce(fare_amount > 0, false) AND coalesce(trip_distance > 0, false) AND coalesce(trip_distance < 200, false)
    AND NOT coalesce(fare_amount >= 100 AND trip_distance < 1, false) AND coalesce(payment_type IN (0, 1, 2), false)
    AND coalesce(tpep_pickup_datetime >= TIMESTAMP '2026-05-01 00:00:00'
                 AND tpep_pickup_datetime < TIMESTAMP '2026-06-01 00:00:00', false)
    AND coalesce(trip_duration > 0 AND trip_duration < 180, false)
),
c AS ({CLEAN_TRIPS_SQL})
SELECT CAST((SELECT count(*) FROM trips) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips)) AS BIGINT)
         AS raw_duplicates,
       CAST((SELECT count(*) FROM p) - (SELECT count(*) FROM (SELECT DISTINCT * FROM p)) AS BIGINT)
         AS projected_duplicates,
       CAST((SELECT count(*) FROM c) - (SELECT count(*) FROM (SELECT DISTINCT * FROM p)) AS BIGINT)
         AS false_duplicates
"""

PREPROCESSING_SUMMARY_SQL = f"""
WITH c AS ({CLEAN_TRIPS_SQL}), f AS ({FILTER_FUNNEL_SQL})
SELECT CAST((SELECT count(*) FROM trips) AS BIGINT) AS input_rows, 20 AS input_columns,
       CAST((SELECT count(*) FROM c) AS BIGINT) AS output_rows, 12 AS output_columns,
       CAST((SELECT count(*) FROM trips) - (SELECT count(*) FROM c) AS BIGINT) AS removed_row_count,
       CASE WHEN (SELECT count(*) FROM trips) = 0 THEN 0.0
            ELSE round((SELECT count(*) FROM c) / (SELECT count(*) FROM trips), 4) END AS retention_ratio,
       10 AS removed_column_count,
       (SELECT list({{'rule': rule, 'before_rows': before_rows, 'after_rows': after_rows,
                      'removed_rows': removed_rows}} ORDER BY step)
        FROM (SELECT * FROM f UNION ALL
              SELECT 0, 'distinct rows', n, d, n - d
              FROM (SELECT (SELECT count(*) FROM trips) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM trips)) AS d))) AS funnel
"""
