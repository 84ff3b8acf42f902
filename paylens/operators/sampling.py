"""Exact, repeatable sampling, stratified splitting and fold assignment.

Every row gets a seeded 64-bit hash of its values. Rows are ordered by (bucket, hash,
values), where bucket = hash mod B and B is sized so that a bucket holds about
``rows_per_bucket`` rows. Ranks then come from a window partitioned by (stratum,
bucket) plus the running total of the bucket counts, a table of at most B rows per
stratum. No window ever runs over a whole class or table in one task, and a hot class
is spread over many buckets.

Quotas (test rows per class, tuning rows per class) are computed from the class counts
with exact integer arithmetic: floor of each class's share, then the remaining rows
to the largest fractional parts, ties to the larger class, then the smaller label.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.trips import LABEL, SEED

RANK = "_rank"


def row_hash(df: DataFrame, seed: int, salt: str = "", columns: list[str] | None = None) -> Column:
    cols = columns if columns is not None else [c for c in df.columns if not c.startswith("_")]
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) for c in cols])


def hash_rank(df: DataFrame, seed: int = SEED, strata: list[str] | None = None, salt: str = "",
              rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``_rank`` (1-based) within each stratum, in a seeded pseudo-random order."""
    strata = strata or []
    value_cols = [c for c in df.columns if not c.startswith("_")]
    n = df.count()
    buckets = max(1, math.ceil(n / rows_per_bucket))
    h = row_hash(df, seed, salt, value_cols)
    hashed = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    keys = strata + ["_b"]
    sizes = hashed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bn"))
    w_off = (Window.partitionBy(*strata) if strata else Window.partitionBy(F.lit(0))).orderBy("_b")
    offsets = sizes.withColumn("_off", F.sum("_bn").over(w_off) - F.col("_bn")).drop("_bn")
    offsets = offsets.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_off")
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]  # null is a stratum too
    w = Window.partitionBy(*keys).orderBy("_h", *value_cols)
    ranked = hashed.withColumn("_r", F.row_number().over(w))
    # A few rows per million: broadcast, they leave the ranked rows where they are.
    out = ranked.join(F.broadcast(offsets), same).withColumn(RANK, F.col("_off") + F.col("_r"))
    return out.select(*df.columns, RANK)


def class_counts(df: DataFrame, label: str = LABEL) -> dict:
    """Rows per class: one small aggregate (bounded by the number of classes)."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def largest_remainder(counts: dict, total: int) -> dict:
    """Share ``total`` among classes in proportion to ``counts``.

    floor(n_c * total / N) each, then one more to the largest fractional parts, ties to
    the larger class, then the smaller label.
    """
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    quota = {k: (v * total) // n for k, v in counts.items()}
    rest = total - sum(quota.values())
    order = sorted(counts, key=lambda k: (-((counts[k] * total) % n), -counts[k], k))
    for k in order[:rest]:
        quota[k] += 1
    return quota


def within_quotas(df: DataFrame, quotas: dict, seed: int, salt: str, label: str = LABEL,
                  rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``_within``: whether a row is among the first ``quotas[class]`` rows of its class in the
    order of :func:`hash_rank`.

    Buckets follow each other in that order, so counts tell which of them lie wholly inside a quota.
    Only rows of the bucket in which a class reaches its quota are ranked.
    """
    buckets = max(1, math.ceil(df.count() / rows_per_bucket))
    bucket = F.pmod(row_hash(df, seed, salt), F.lit(buckets))
    sizes = {(r[0], r[1]): r[2] for r in df.groupBy(label, bucket.alias("_b")).count().collect()}
    inside, at_edge, left = F.lit(False), F.lit(False), F.lit(0)
    for value, quota in quotas.items():
        edge = 0
        while edge < buckets and sizes.get((value, edge), 0) <= quota:
            quota -= sizes.get((value, edge), 0)
            edge += 1
        own = F.col(label) == F.lit(value)
        inside = inside | (own & (bucket < edge))
        at_edge = at_edge | (own & (bucket == edge))
        left = F.when(own, F.lit(quota)).otherwise(left)
    at_edge = F.coalesce(at_edge, F.lit(False))
    order = Window.partitionBy(label).orderBy(row_hash(df, seed, salt), *[c for c in df.columns if not c.startswith("_")])
    ranked = df.filter(at_edge).withColumn("_within", F.row_number().over(order) <= left)
    return df.filter(~at_edge).withColumn("_within", F.coalesce(inside, F.lit(False))).unionByName(ranked)


def _candidates(df: DataFrame, n: int, counts: dict, seed: int, salt: str, strata: str | None) -> DataFrame:
    """Rows whose hash lies below a cut-off that leaves somewhat more than ``n`` rows per stratum.

    The share kept is n over the stratum's size plus six standard deviations. Hashes are even, so
    too few rows are left only when rows repeat massively; then all rows stay candidates.
    """
    h = row_hash(df, seed, salt)
    keep = F.lit(False)
    for value, size in counts.items():
        share = (n + 6 * math.sqrt(n) + 10) / size if size else 1.0
        own = F.lit(True) if strata is None else F.col(strata).eqNullSafe(F.lit(value))
        keep = keep | (own & (h <= F.lit(min(2**63 - 1, int((2 * share - 1) * 2**63)))))
    few = df.filter(keep)
    left = {None: few.count()} if strata is None else class_counts(few, strata)
    return few if all(left.get(value, 0) >= min(n, size) for value, size in counts.items()) else df


def sample_exact(df: DataFrame, n: int = 40_000, seed: int = SEED,
                 store: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, every row equally likely.

    Only rows below a hash cut-off are ranked, so the cost of the order follows ``n``. ``store`` can
    keep these few rows, as ranking reads them several times.
    """
    few = _candidates(df, n, {None: df.count()}, seed, "draw", None)
    ranked = hash_rank(store(few) if store else few, seed, salt="sample")
    return ranked.filter(F.col(RANK) <= n).drop(RANK)


def sample_per_class(df: DataFrame, n: int = 5_000, seed: int = SEED, label: str = LABEL) -> DataFrame:
    """min(n, class size) rows of each class without replacement."""
    ranked = hash_rank(_candidates(df, n, class_counts(df, label), seed, "draw", label), seed, strata=[label], salt="per_class")
    return ranked.filter(F.col(RANK) <= n).drop(RANK)


def stratified_split(df: DataFrame, test_share: float = 0.2, seed: int = SEED, label: str = LABEL) -> DataFrame:
    """Every row once with part 'train' or 'test'; ceil(share * N) test rows by quota."""
    counts = class_counts(df, label)
    total = sum(counts.values())
    test_rows = math.ceil(round(test_share * total, 9))
    quotas = largest_remainder(counts, test_rows)
    chosen = within_quotas(df, quotas, seed, "split", label)
    return chosen.withColumn("part", F.when(F.col("_within"), F.lit("test")).otherwise(F.lit("train"))).drop("_within")


def stratified_subsample(df: DataFrame, limit: int = 500_000, seed: int = SEED, label: str = LABEL) -> DataFrame:
    """All rows when at most ``limit``; else exactly ``limit`` in proportion to classes."""
    counts = class_counts(df, label)
    if sum(counts.values()) <= limit:
        return df
    quotas = largest_remainder(counts, limit)
    return within_quotas(df, quotas, seed, "subsample", label).filter("_within").drop("_within")


def kfold_assign(df: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    """Unstratified folds 0..k-1; sizes differ by at most one, larger folds first."""
    ranked = hash_rank(df, seed, salt="kfold")
    return ranked.withColumn("fold", ((F.col(RANK) - 1) % k).cast("int")).drop(RANK)


def stratified_kfold(df: DataFrame, k: int = 3, seed: int = SEED, label: str = LABEL) -> DataFrame:
    """Folds 0..k-1 dealt round-robin within each class in a seeded order."""
    ranked = hash_rank(df, seed, strata=[label], salt="stratified_kfold")
    return ranked.withColumn("fold", ((F.col(RANK) - 1) % k).cast("int")).drop(RANK)
