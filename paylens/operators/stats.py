"""Statistical tests and effect sizes of trip features against the payment class.

Each test takes many features at once and returns one row per feature (or per table).
Group moments come from one conditional aggregate; rank tests use exact midranks over
value counts (:func:`midranks`); contingency tests build zero-filled level x class cell
tables from conditional counts over the known classes. P-values are computed from the
few aggregated rows with :mod:`paylens.functions.tails`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.tails import chi2_pvalue, f_pvalue, normal_upper, t_pvalue
from paylens.operators.cleaning import CARD_CASH_SQL, CLEAN_TRIPS_SQL
from paylens.operators.sampling import RANK, hash_rank
from paylens.trips import CARD, CASH, CAT, JFK, LABEL, NIGHT_HOURS, NUM, SEED

MIN_GROUP = 50


def _rank_col(order: list[Column]) -> Column:
    return F.row_number().over(Window.orderBy(*order)).cast("int")


# ---------------------------------------------------------------- two-group moments

def two_group_moments(df: DataFrame, features: list[str], label: str = LABEL, a: str = CARD,
                      b: str = CASH, by: list[str] | None = None) -> DataFrame:
    """Per feature (and ``by`` group): na, nb, mean_a, mean_b, var_a, var_b (sample)."""
    aggs = []
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        xa, xb = F.when(F.col(label) == a, x), F.when(F.col(label) == b, x)
        aggs += [F.count(xa).alias(f"na{i}"), F.count(xb).alias(f"nb{i}"), F.avg(xa).alias(f"ma{i}"),
                 F.avg(xb).alias(f"mb{i}"), F.var_samp(xa).alias(f"va{i}"), F.var_samp(xb).alias(f"vb{i}")]
    agg = df.groupBy(*(by or [])).agg(*aggs)
    structs = [F.struct(F.lit(c).alias("feature"), F.col(f"na{i}").cast("bigint").alias("na"),
                        F.col(f"nb{i}").cast("bigint").alias("nb"), F.col(f"ma{i}").alias("ma"),
                        F.col(f"mb{i}").alias("mb"), F.col(f"va{i}").alias("va"), F.col(f"vb{i}").alias("vb"))
               for i, c in enumerate(features)]
    return agg.select(*(by or []), F.inline(F.array(*structs)))


def cohens_d_expr(na: Column, nb: Column, ma: Column, mb: Column, va: Column, vb: Column,
                  min_group: int = MIN_GROUP) -> Column:
    """(mean_a - mean_b) / pooled sample SD; null under ``min_group`` rows or zero SD."""
    pooled = ((na - 1) * va + (nb - 1) * vb) / (na + nb - 2)
    ok = (na >= min_group) & (nb >= min_group) & (pooled > 0)
    return F.when(ok, (ma - mb) / F.sqrt(pooled))


def cohens_d(card_cash: DataFrame, features: list[str] = NUM, label: str = LABEL) -> DataFrame:
    m = two_group_moments(card_cash, features, label)
    return m.select("feature", F.col("na").alias("n_card"), F.col("nb").alias("n_cash"),
                    cohens_d_expr(F.col("na"), F.col("nb"), F.col("ma"), F.col("mb"), F.col("va"),
                                  F.col("vb")).alias("cohens_d"))


def welch_columns(na: Column, nb: Column, ma: Column, mb: Column, va: Column, vb: Column) -> tuple[Column, Column]:
    sa, sb = va / na, vb / nb
    ok = (na >= 2) & (nb >= 2) & (va > 0) & (vb > 0)
    t = F.when(ok, (ma - mb) / F.sqrt(sa + sb))
    df = F.when(ok, (sa + sb) * (sa + sb) / (sa * sa / (na - 1) + sb * sb / (nb - 1)))
    return t, df


def welch_ttest(card_cash: DataFrame, features: list[str] = NUM, label: str = LABEL) -> DataFrame:
    """Welch t, Welch-Satterthwaite df, two-sided p and Cohen's d, strongest d first."""
    m = two_group_moments(card_cash, features, label)
    na, nb, ma, mb, va, vb = (F.col(c) for c in ("na", "nb", "ma", "mb", "va", "vb"))
    t, df = welch_columns(na, nb, ma, mb, va, vb)
    out = m.select("feature", na.alias("n_card"), nb.alias("n_cash"), ma.alias("mean_card"), mb.alias("mean_cash"),
                   t.alias("t"), df.alias("df"), cohens_d_expr(na, nb, ma, mb, va, vb).alias("cohens_d"))
    out = out.withColumn("p", F.when(F.col("t").isNotNull(), t_pvalue(F.col("t"), F.col("df"))))
    out = out.select("feature", "n_card", "n_cash", "mean_card", "mean_cash", "t", "df", "p", "cohens_d")
    return out.withColumn("rank", _rank_col([F.abs(F.col("cohens_d")).desc_nulls_last(), F.col("feature")]))


# ---------------------------------------------------------------- ranks

def midranks(counts: DataFrame, key: str = "feature", value: str = "v", weight: str = "t",
             rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``midrank`` = rows below + (ties + 1) / 2 to a table of value counts.

    ``counts`` has one row per (key, value) with ``weight`` rows. Values are cut into
    range buckets (approximate quantiles of the distinct values, brought to the driver
    as a bounded edge list), a small table of bucket totals gives each bucket's
    offset, and a running sum inside (key, bucket) finishes the count. No window spans
    all values of a key unless they fit in one bucket.
    """
    n_distinct = counts.count()
    buckets = max(1, math.ceil(n_distinct / rows_per_bucket))
    v = F.col(value)
    if buckets == 1:
        bucket = F.lit(0)
    else:
        probs = [i / buckets for i in range(1, buckets)]
        edges = {r[0]: sorted(set(r[1] or [])) for r in
                 counts.groupBy(key).agg(F.percentile_approx(v, probs, 10_000)).collect()}
        bucket = F.lit(0)
        for k, e in edges.items():
            arr = F.array(*[F.lit(float(x)) for x in e]) if e else F.array().cast("array<double>")
            bucket = F.when(F.col(key) == F.lit(k), F.size(F.filter(arr, lambda b: b < v))).otherwise(bucket)
    b = counts.withColumn("_b", bucket.cast("int"))
    sizes = b.groupBy(key, "_b").agg(F.sum(weight).alias("_bw"))
    offsets = sizes.withColumn("_off", F.sum("_bw").over(Window.partitionBy(key).orderBy("_b")) - F.col("_bw"))
    offsets = offsets.drop("_bw")
    j = b.join(offsets, [key, "_b"])
    run = F.sum(weight).over(Window.partitionBy(key, "_b").orderBy(value)
                             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    below = F.col("_off") + run - F.col(weight)
    return j.withColumn("midrank", below + (F.col(weight) + 1) / 2.0).drop("_b", "_off")


def _value_counts(df: DataFrame, features: list[str], label: str, groups: list[str]) -> DataFrame:
    long = df.select(F.col(label), F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in features])))
    long = long.filter(F.col("v").isNotNull() & F.col(label).isin(*groups))
    return long.groupBy("feature", "v").agg(
        F.count(F.lit(1)).alias("t"),
        *[F.count_if(F.col(label) == g).alias(f"c{i}") for i, g in enumerate(groups)])


def mann_whitney(card_cash: DataFrame, features: list[str] = NUM, label: str = LABEL) -> DataFrame:
    """Rank-sum U of card vs cash with tie-corrected normal z and two-sided p."""
    ranked = midranks(_value_counts(card_cash, features, label, [CARD, CASH]))
    agg = ranked.groupBy("feature").agg(
        F.sum("c0").alias("na"), F.sum("c1").alias("nb"), F.count(F.lit(1)).alias("values"),
        F.sum(F.col("c0") * F.col("midrank")).alias("ra"),
        F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("tie"),
    )
    na, nb = F.col("na").cast("double"), F.col("nb").cast("double")
    n = na + nb
    u = F.col("ra") - na * (na + 1) / 2
    sigma = F.sqrt(na * nb / 12.0 * ((n + 1) - F.col("tie") / (n * (n - 1))))
    z = F.when((F.col("values") > 1) & (sigma > 0), (F.greatest(u, na * nb - u) - na * nb / 2.0 - 0.5) / sigma)
    out = agg.select("feature", F.col("na").cast("bigint").alias("n_card"), F.col("nb").cast("bigint").alias("n_cash"),
                     u.alias("u"), z.alias("z"))
    return out.withColumn("p", F.when(F.col("z").isNotNull(), F.least(F.lit(1.0), 2 * normal_upper(F.col("z")))))


def kruskal_wallis(clean: DataFrame, features: list[str] = NUM, label: str = LABEL,
                   groups: list[str] | None = None) -> DataFrame:
    """Kruskal-Wallis H with tie correction across the classes; chi-square p."""
    from paylens.trips import CLASS_NAMES
    groups = groups or [CLASS_NAMES[k] for k in sorted(CLASS_NAMES)]
    ranked = midranks(_value_counts(clean, features, label, groups))
    agg = ranked.groupBy("feature").agg(
        F.sum("t").alias("n"), F.count(F.lit(1)).alias("values"),
        *[F.sum(f"c{i}").alias(f"n{i}") for i in range(len(groups))],
        *[F.sum(F.col(f"c{i}") * F.col("midrank")).alias(f"r{i}") for i in range(len(groups))],
        F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t")).alias("tie"),
    )
    n = F.col("n").cast("double")
    s = F.lit(0.0)
    k = F.lit(0)
    for i in range(len(groups)):
        ni = F.col(f"n{i}").cast("double")
        s = s + F.when(ni > 0, F.col(f"r{i}") * F.col(f"r{i}") / ni).otherwise(0.0)
        k = k + F.when(ni > 0, 1).otherwise(0)
    h0 = 12.0 / (n * (n + 1)) * s - 3 * (n + 1)
    denom = 1 - F.col("tie") / (n * n * n - n)
    h = F.when((F.col("values") > 1) & (denom > 0), h0 / denom)
    out = agg.select("feature", F.col("n").cast("bigint").alias("n"), h.alias("h"), (k - 1).cast("int").alias("df"))
    return out.withColumn("p", F.when(F.col("h").isNotNull() & (F.col("df") > 0),
                                      chi2_pvalue(F.col("h"), F.col("df"))))


# ---------------------------------------------------------------- variance across classes

def class_moments(clean: DataFrame, features: list[str], label: str = LABEL) -> DataFrame:
    """Per feature: N, k, SSB and SSW from per-class counts, means and variances."""
    agg = clean.groupBy(label).agg(*[f(F.col(c).cast("double")).alias(f"{n}{i}") for i, c in enumerate(features)
                                     for n, f in (("n", F.count), ("m", F.avg), ("v", F.var_samp))])
    long = agg.select(label, F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"n{i}").alias("n"), F.col(f"m{i}").alias("m"),
                 F.col(f"v{i}").alias("v")) for i, c in enumerate(features)]))).filter(F.col("n") > 0)
    w = Window.partitionBy("feature")
    grand = F.sum(F.col("n") * F.col("m")).over(w) / F.sum("n").over(w)
    long = long.withColumn("_g", grand)
    return long.groupBy("feature").agg(
        F.sum("n").alias("N"), F.count(F.lit(1)).alias("k"),
        F.sum(F.col("n") * (F.col("m") - F.col("_g")) * (F.col("m") - F.col("_g"))).alias("ssb"),
        F.sum(F.coalesce((F.col("n") - 1) * F.col("v"), F.lit(0.0))).alias("ssw"),
    )


def anova_oneway(clean: DataFrame, features: list[str] = NUM, label: str = LABEL) -> DataFrame:
    m = class_moments(clean, features, label)
    k, n = F.col("k"), F.col("N")
    f = F.when((F.col("ssw") > 0) & (k > 1), (F.col("ssb") / (k - 1)) / (F.col("ssw") / (n - k)))
    out = m.select("feature", n.cast("bigint").alias("n"), f.alias("f"), (k - 1).cast("int").alias("df_between"),
                   (n - k).cast("bigint").alias("df_within"))
    return out.withColumn("p", F.when(F.col("f").isNotNull(),
                                      f_pvalue(F.col("f"), F.col("df_between"), F.col("df_within"))))


def eta_squared(clean: DataFrame, features: list[str] = NUM, label: str = LABEL) -> DataFrame:
    m = class_moments(clean, features, label)
    sst = F.col("ssb") + F.col("ssw")
    return m.select("feature", F.when(sst > 0, F.col("ssb") / sst).alias("eta_sq"))


# ---------------------------------------------------------------- contingency tables

def contingency_cells(long: DataFrame, keys: list[str], classes: list[str], cls: str = LABEL) -> DataFrame:
    """Zero-filled (keys, level, class, observed) cells from rows (keys, level, cls)."""
    wide = long.groupBy(*keys, "level").agg(*[F.count_if(F.col(cls) == F.lit(c)).alias(f"o{i}")
                                              for i, c in enumerate(classes)])
    return wide.select(*keys, "level", F.inline(F.array(*[
        F.struct(F.lit(c).alias("cls"), F.col(f"o{i}").cast("double").alias("o")) for i, c in enumerate(classes)])))


def chi2_tables(cells: DataFrame, keys: list[str]) -> DataFrame:
    """chi2 (Yates-corrected when df = 1), df, n, r and c per table of ``cells``.

    All totals are windows over the cells, so the rows behind them are counted once.
    """
    table, row = Window.partitionBy(*keys), Window.partitionBy(*keys, "level")
    cells = cells.withColumn("_col", F.sum("o").over(Window.partitionBy(*keys, "cls"))).filter(F.col("_col") > 0)
    cells = cells.withColumn("_row", F.sum("o").over(row)).filter(F.col("_row") > 0)
    # Every level left has one cell per class left, so the table has r * c cells.
    cells = (cells.withColumn("c", F.count(F.lit(1)).over(row)).withColumn("n", F.sum("o").over(table))
             .withColumn("r", (F.count(F.lit(1)).over(table) / F.col("c")).cast("bigint")))
    e = F.col("_row") * F.col("_col") / F.col("n")
    dof = (F.col("r") - 1) * (F.col("c") - 1)
    diff = F.abs(F.col("o") - e)
    term = F.when(dof == 1, F.pow(F.greatest(diff - 0.5, F.lit(0.0)), 2) / e).otherwise(diff * diff / e)
    out = cells.groupBy(*keys, "r", "c", "n").agg(F.sum(term).alias("_chi2"))
    return out.select(*keys, F.col("n").cast("bigint").alias("n"), F.col("r").cast("int").alias("r"),
                      F.col("c").cast("int").alias("c"), dof.cast("int").alias("df"),
                      F.when(dof > 0, F.col("_chi2")).alias("chi2"))


def _cat_long(df: DataFrame, tables: list[tuple[str, str, Column]], label: str, scope: str = "scope") -> DataFrame:
    """(label, scope, feature, level) rows for each (scope, feature, condition) from one scan."""
    structs = [F.struct(F.lit(s).alias(scope), F.lit(c).alias("feature"), F.when(holds, F.col(c).cast("string")).alias("level"))
               for s, c, holds in tables]
    return df.filter(F.col(label).isNotNull()).select(label, F.inline(F.array(*structs))).filter(F.col("level").isNotNull())


def chi_square(clean: DataFrame, features: list[str] = CAT, label: str = LABEL) -> DataFrame:
    """Independence tests over C, and of drop-off zone within card/cash JFK pickups."""
    from paylens.trips import CLASS_NAMES
    classes = [CLASS_NAMES[k] for k in sorted(CLASS_NAMES)]
    jfk = (F.col("PULocationID") == JFK) & F.col(label).isin(CARD, CASH)
    long = _cat_long(clean, [*(("all", c, F.lit(True)) for c in features), ("jfk", "DOLocationID", jfk)], label)
    t = chi2_tables(contingency_cells(long, ["scope", "feature"], classes, label), ["scope", "feature"])
    out = t.select("scope", "feature", "n", F.col("r").alias("n_levels"), "chi2", "df")
    return out.withColumn("p", F.when(F.col("chi2").isNotNull(), chi2_pvalue(F.col("chi2"), F.col("df")))).select(
        "scope", "feature", "n", "n_levels", "chi2", "df", "p")


def cramers_v_table(clean: DataFrame, features: list[str] = CAT, label: str = LABEL) -> DataFrame:
    """Cramer's V per feature for the three classes over C and for card vs cash over K."""
    from paylens.trips import CLASS_NAMES
    classes = [CLASS_NAMES[k] for k in sorted(CLASS_NAMES)]
    scopes = {"three_class": F.lit(True), "card_cash": F.col(label).isin(CARD, CASH)}
    long = _cat_long(clean, [(s, c, holds) for s, holds in scopes.items() for c in features], label, "target")
    t = chi2_tables(contingency_cells(long, ["feature", "target"], classes, label), ["feature", "target"])
    k = F.least(F.col("r"), F.col("c")) - 1
    v = F.when((F.col("r") > 1) & (F.col("c") > 1) & F.col("chi2").isNotNull(),
               F.sqrt(F.col("chi2") / F.col("n") / k))
    return t.select("feature", "target", "n", v.alias("v"))


# ---------------------------------------------------------------- sample size, slices, ranking

SWEEP_SIZES = [30, 100, 500, 2000, 10_000, 100_000]


def sample_size_sweep(card_cash: DataFrame, feature: str = "fare_amount", sizes: list[int] = SWEEP_SIZES,
                      seed: int = SEED, label: str = LABEL) -> DataFrame:
    """Welch p and Cohen's d of ``feature`` on n seeded rows per class, for growing n.

    Whole rows are ranked, so trips with equal values are drawn independently.
    """
    rows = card_cash.withColumn("x", F.col(feature).cast("double"))
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    n_card, n_cash = counts.get(CARD, 0), counts.get(CASH, 0)
    cap = min(n_card, n_cash)
    wanted = []
    for n in sizes + [n_cash]:
        n = min(n, cap)
        if n > 0 and n not in wanted:
            wanted.append(n)
    ranked = hash_rank(rows, seed, strata=[label], salt="sweep").select("x", label, RANK)
    aggs = []
    for i, n in enumerate(wanted):
        for g, tag in ((CARD, "a"), (CASH, "b")):
            x = F.when((F.col(label) == g) & (F.col(RANK) <= n), F.col("x"))
            aggs += [F.count(x).alias(f"n{tag}{i}"), F.avg(x).alias(f"m{tag}{i}"), F.var_samp(x).alias(f"v{tag}{i}")]
    agg = ranked.agg(*aggs)
    structs = []
    for i, n in enumerate(wanted):
        na, nb = F.col(f"na{i}").cast("double"), F.col(f"nb{i}").cast("double")
        ma, mb, va, vb = F.col(f"ma{i}"), F.col(f"mb{i}"), F.col(f"va{i}"), F.col(f"vb{i}")
        t, df = welch_columns(na, nb, ma, mb, va, vb)
        structs.append(F.struct(F.lit(n).cast("bigint").alias("n"), t.alias("t"), df.alias("df"),
                                cohens_d_expr(na, nb, ma, mb, va, vb).alias("cohens_d")))
    out = agg.select(F.inline(F.array(*structs)))
    out = out.withColumn("p", F.when(F.col("t").isNotNull(), t_pvalue(F.col("t"), F.col("df"))))
    return out.select("n", "p", (F.col("p") < 0.05).alias("significant"), "cohens_d")


def slice_conditions() -> list[tuple[str, Column]]:
    """The eleven overlapping trip slices of the effect analysis."""
    pu, do = F.col("PULocationID"), F.col("DOLocationID")
    cbd, vendor = F.col("cbd_congestion_fee"), F.col("VendorID")
    return [
        ("all", F.lit(True)),
        ("pu_jfk", pu == 132),
        ("pu_lga", pu == 138),
        ("do_airport", do.isin(132, 138)),
        ("non_airport", F.col("is_airport") == 0),
        ("vendor1", vendor == 1),
        ("vendor2", vendor == 2),
        ("night", F.col("hour").isin(NIGHT_HOURS)),
        ("cbd_pos", cbd > 0),
        ("cbd_zero", cbd == 0),
        ("vendor1_cbd_zero", (vendor == 1) & (cbd == 0)),
    ]


def slice_effects(clean: DataFrame, features: list[str] = NUM, label: str = LABEL) -> DataFrame:
    """Per slice: rows (flex included), cash rate among card/cash, Cohen's d per feature."""
    conds = slice_conditions()
    names = F.array(*[F.when(c, F.lit(n)) for n, c in conds])
    exploded = clean.select("*", F.explode(F.filter(names, lambda x: x.isNotNull())).alias("slice"))
    aggs = [F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col(label) == CASH).alias("_cash"), F.count_if(F.col(label).isin(CARD, CASH)).alias("_cc")]
    for i, c in enumerate(features):
        x = F.col(c).cast("double")
        xa, xb = F.when(F.col(label) == CARD, x), F.when(F.col(label) == CASH, x)
        aggs += [F.count(xa).alias(f"na{i}"), F.count(xb).alias(f"nb{i}"), F.avg(xa).alias(f"ma{i}"),
                 F.avg(xb).alias(f"mb{i}"), F.var_samp(xa).alias(f"va{i}"), F.var_samp(xb).alias(f"vb{i}")]
    agg = exploded.groupBy("slice").agg(*aggs)
    spark = clean.sparkSession
    all_slices = spark.range(1).select(F.explode(F.array(*[F.lit(n) for n, _ in conds])).alias("slice"))
    j = all_slices.join(agg, "slice", "left")
    cols = [F.col("slice"), F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.when(F.col("_cc") > 0, F.col("_cash") / F.col("_cc")).alias("cash_rate")]
    for i, c in enumerate(features):
        cols.append(cohens_d_expr(F.col(f"na{i}"), F.col(f"nb{i}"), F.col(f"ma{i}"), F.col(f"mb{i}"),
                                  F.col(f"va{i}"), F.col(f"vb{i}")).alias(f"d_{c}"))
    return j.select(*cols)


def effect_ranking(card_cash: DataFrame, numeric: list[str] = NUM, categorical: list[str] = CAT,
                   label: str = LABEL) -> DataFrame:
    """Cohen's d (numeric) and Cramer's V card vs cash (categorical), strongest first."""
    d = cohens_d(card_cash, numeric, label).select("feature", F.lit("d").alias("kind"), F.col("cohens_d").alias("value"))
    v = cramers_v_table(card_cash, categorical, label).filter(F.col("target") == "card_cash").select(
        "feature", F.lit("V").alias("kind"), F.col("v").alias("value"))
    both = d.unionByName(v)
    return both.withColumn("rank", _rank_col([F.abs(F.col("value")).desc_nulls_last(), F.col("feature")]))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_K = f"WITH k AS ({CARD_CASH_SQL})"
_C = f"WITH c AS ({CLEAN_TRIPS_SQL})"


def _moments_sql(src: str, feature: str) -> str:
    a = f"CASE WHEN payment_label = '신용카드' THEN {feature}::DOUBLE END"
    b = f"CASE WHEN payment_label = '현금' THEN {feature}::DOUBLE END"
    return (f"SELECT '{feature}' AS feature, count({a}) AS na, count({b}) AS nb, avg({a}) AS ma, avg({b}) AS mb, "
            f"var_samp({a}) AS va, var_samp({b}) AS vb FROM {src}")


_D_SQL = ("CASE WHEN na >= 50 AND nb >= 50 AND ((na - 1) * va + (nb - 1) * vb) / (na + nb - 2) > 0 "
          "THEN (ma - mb) / sqrt(((na - 1) * va + (nb - 1) * vb) / (na + nb - 2)) END")

COHENS_D_SQL = f"""{_K}, m AS ({" UNION ALL ".join(_moments_sql("k", c) for c in NUM)})
SELECT feature, CAST(na AS BIGINT) AS n_card, CAST(nb AS BIGINT) AS n_cash, {_D_SQL} AS cohens_d FROM m
"""

ETA_SQUARED_SQL = f"""{_C}, l AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, payment_label, {c}::DOUBLE AS x FROM c"
                                                     for c in NUM)}),
g AS (SELECT feature, avg(x) OVER (PARTITION BY feature) AS gm, avg(x) OVER (PARTITION BY feature, payment_label) AS cm,
             x FROM l)
SELECT feature, CASE WHEN sum((x - gm) * (x - gm)) > 0 THEN sum((cm - gm) * (cm - gm)) / sum((x - gm) * (x - gm)) END
  AS eta_sq FROM g GROUP BY feature
"""


def _chi2_sql(long_sql: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"lv.{x} = cl.{x}" for x in keys)
    on2 = " AND ".join(f"o.{x} = g.{x}" for x in keys)
    return f"""
l AS ({long_sql}),
lv AS (SELECT DISTINCT {k}, level FROM l),
cl AS (SELECT DISTINCT {k}, payment_label FROM l),
g AS (SELECT lv.{keys[0]}, {", ".join("lv." + x for x in keys[1:]) + ", " if len(keys) > 1 else ""}lv.level,
             cl.payment_label FROM lv JOIN cl ON {on}),
o AS (SELECT {k}, level, payment_label, count(*) AS n FROM l GROUP BY ALL),
cells AS (SELECT g.*, coalesce(o.n, 0)::DOUBLE AS o FROM g LEFT JOIN o ON {on2} AND o.level = g.level
          AND o.payment_label = g.payment_label),
m AS (SELECT *, sum(o) OVER (PARTITION BY {k}, level) AS rt, sum(o) OVER (PARTITION BY {k}, payment_label) AS ct,
             sum(o) OVER (PARTITION BY {k}) AS nt,
             count(DISTINCT level) OVER (PARTITION BY {k}) AS r, count(DISTINCT payment_label) OVER (PARTITION BY {k}) AS c
      FROM cells),
t AS (SELECT {k}, max(nt) AS n, max(r) AS r, max(c) AS c,
             sum(CASE WHEN (r - 1) * (c - 1) = 1 THEN power(greatest(abs(o - rt * ct / nt) - 0.5, 0), 2) / (rt * ct / nt)
                      ELSE power(o - rt * ct / nt, 2) / (rt * ct / nt) END) AS chi2
      FROM m GROUP BY {k})"""


CRAMERS_V_SQL = f"""{_C}, {_chi2_sql(" UNION ALL ".join(
    f"SELECT '{f}' AS feature, 'three_class' AS target, CAST({f} AS VARCHAR) AS level, payment_label FROM c UNION ALL "
    f"SELECT '{f}', 'card_cash', CAST({f} AS VARCHAR), payment_label FROM c WHERE payment_label IN ('신용카드', '현금')"
    for f in CAT), ["feature", "target"])}
SELECT feature, target, CAST(n AS BIGINT) AS n,
       CASE WHEN r > 1 AND c > 1 THEN sqrt(chi2 / n / (least(r, c) - 1)) END AS v FROM t
"""

CHI_SQUARE_STATS_SQL = f"""{_C}, {_chi2_sql(" UNION ALL ".join(
    [f"SELECT 'all' AS scope, '{f}' AS feature, CAST({f} AS VARCHAR) AS level, payment_label FROM c" for f in CAT]
    + ["SELECT 'jfk', 'DOLocationID', CAST(DOLocationID AS VARCHAR), payment_label FROM c "
       "WHERE PULocationID = 132 AND payment_label IN ('신용카드', '현금')"]), ["scope", "feature"])}
SELECT scope, feature, CAST(n AS BIGINT) AS n, CAST(r AS INTEGER) AS n_levels,
       CASE WHEN (r - 1) * (c - 1) > 0 THEN chi2 END AS chi2, CAST((r - 1) * (c - 1) AS INTEGER) AS df FROM t
"""

EFFECT_RANKING_SQL = f"""{_K}, m AS ({" UNION ALL ".join(_moments_sql("k", c) for c in NUM)}),
d AS (SELECT feature, 'd' AS kind, {_D_SQL} AS value FROM m),
v AS (SELECT feature, 'V' AS kind, v AS value FROM ({CRAMERS_V_SQL}) WHERE target = 'card_cash'),
u AS (SELECT * FROM d UNION ALL SELECT * FROM v)
SELECT feature, kind, value, CAST(row_number() OVER (ORDER BY abs(value) DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM u
"""

_SLICES_SQL = [
    ("all", "true"), ("pu_jfk", "PULocationID = 132"), ("pu_lga", "PULocationID = 138"),
    ("do_airport", "DOLocationID IN (132, 138)"), ("non_airport", "is_airport = 0"), ("vendor1", "VendorID = 1"),
    ("vendor2", "VendorID = 2"), ("night", "hour IN (22, 23, 0, 1, 2, 3, 4, 5)"),
    ("cbd_pos", "cbd_congestion_fee > 0"), ("cbd_zero", "cbd_congestion_fee = 0"),
    ("vendor1_cbd_zero", "VendorID = 1 AND cbd_congestion_fee = 0"),
]

SLICE_EFFECTS_SQL = f"""{_C}, s AS ({" UNION ALL ".join(f"SELECT '{n}' AS slice, * FROM c WHERE {cond}"
                                                        for n, cond in _SLICES_SQL)}),
names AS (SELECT * FROM (VALUES {", ".join(f"('{n}')" for n, _ in _SLICES_SQL)}) t(slice)),
m AS (SELECT slice, count(*) AS n_rows,
             count(*) FILTER (WHERE payment_label = '현금') AS cash_,
             count(*) FILTER (WHERE payment_label IN ('신용카드', '현금')) AS cc_,
             {", ".join(
                 f"count(CASE WHEN payment_label = '신용카드' THEN {c}::DOUBLE END) AS na_{c}, "
                 f"count(CASE WHEN payment_label = '현금' THEN {c}::DOUBLE END) AS nb_{c}, "
                 f"avg(CASE WHEN payment_label = '신용카드' THEN {c}::DOUBLE END) AS ma_{c}, "
                 f"avg(CASE WHEN payment_label = '현금' THEN {c}::DOUBLE END) AS mb_{c}, "
                 f"var_samp(CASE WHEN payment_label = '신용카드' THEN {c}::DOUBLE END) AS va_{c}, "
                 f"var_samp(CASE WHEN payment_label = '현금' THEN {c}::DOUBLE END) AS vb_{c}" for c in NUM)}
      FROM s GROUP BY slice)
SELECT names.slice, CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows,
       CASE WHEN cc_ > 0 THEN cash_ / cc_ END AS cash_rate,
       {", ".join(_D_SQL.replace("na", f"na_{c}").replace("nb", f"nb_{c}").replace("ma", f"ma_{c}")
                  .replace("mb", f"mb_{c}").replace("va", f"va_{c}").replace("vb", f"vb_{c}") + f" AS d_{c}"
                  for c in NUM)}
FROM names LEFT JOIN m ON m.slice = names.slice
"""
