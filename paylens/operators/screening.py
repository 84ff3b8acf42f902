"""Regression-based feature screening for the cash / card target.

All logistic models of a comparison are fitted together, one pass over the rows per Newton
step. Features are z-scored with their sample mean and SD over the fitting rows first (a zero
SD becomes 1). McFadden's pseudo-R-squared is 1 - LL / LL0. Variance inflation factors are the
diagonal of the inverse correlation matrix, computed in one pass.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.operators.correlation import pairwise_pearson
from paylens.operators.logit import fit_logits
from paylens.operators.profiling import pearson
from paylens.trips import BLOCKS


def column_moments(df: DataFrame, features: list[str]) -> dict[str, tuple[float, float]]:
    """Sample mean and SD of each feature in one aggregate pass (a zero or missing SD becomes 1)."""
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(features)],
                   *[F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(features)]).first()
    out = {}
    for i, c in enumerate(features):
        m = stats[f"m{i}"] or 0.0
        sd = stats[f"s{i}"]
        out[c] = (m, 1.0 if (sd is None or sd == 0 or math.isnan(sd)) else sd)
    return out


def standardize_with(df: DataFrame, features: list[str], moments: dict[str, tuple[float, float]],
                     target: str = "is_cash") -> DataFrame:
    """z-score ``features`` with the given (mean, SD) pairs; keep the target."""
    cols = [((F.col(c).cast("double") - F.lit(moments[c][0])) / F.lit(moments[c][1])).alias(c) for c in features]
    return df.select(*cols, F.col(target).cast("double").alias(target))


def standardize(df: DataFrame, features: list[str], target: str = "is_cash") -> DataFrame:
    """z-score ``features`` with sample mean and SD (0 replaced by 1); keep the target."""
    return standardize_with(df, features, column_moments(df, features), target)


def fit_logit(df: DataFrame, features: list[str], target: str = "is_cash") -> dict:
    """One unpenalised logistic fit with intercept on z-scored features."""
    return fit_logits(standardize(df, features, target), [features], target)[0]


def coefficient_rows(spark: SparkSession, fit: dict) -> DataFrame:
    """One row per term (features, then 'const'): coef, std_err, Wald p, odds ratio."""
    terms = fit["features"] + ["const"]
    coefs = fit["coef"] + [fit["intercept"]]
    rows = []
    for i, t in enumerate(terms):
        se = fit["std_err"][i] if fit["std_err"] else None
        p = fit["p"][i] if fit["p"] else None
        rows.append((t, float(coefs[i]), None if se is None else float(se), None if p is None else float(p),
                     float(math.exp(coefs[i])) if coefs[i] < 700 else None))
    return spark.createDataFrame(rows, "term string, coef double, std_err double, p double, odds_ratio double")


def pseudo_r2_row(spark: SparkSession, fit: dict) -> DataFrame:
    r2 = None if fit["pseudo_r2"] is None else round(fit["pseudo_r2"], 4)
    return spark.createDataFrame([(len(fit["features"]), fit["n_rows"], fit["ll"], fit["ll0"], r2)],
                                 "n_features int, n_rows bigint, ll double, ll0 double, pseudo_r2 double")


def vif_values(df: DataFrame, features: list[str]) -> dict[str, float | None]:
    """VIF of each feature on the others, from their correlation matrix.

    A constant feature, or one that the others determine exactly, gives None (infinite).
    """
    if len(features) == 1:
        return {features[0]: 1.0}
    pairs = pairwise_pearson(df, features).collect()
    idx = {c: i for i, c in enumerate(features)}
    r = np.eye(len(features))
    bad = set()
    for row in pairs:
        i, j = idx[row["col_a"]], idx[row["col_b"]]
        if row["r"] is None:
            bad.update({row["col_a"], row["col_b"]} if i == j else set())
            r[i, j] = 0.0 if i != j else 1.0
        else:
            r[i, j] = row["r"]
    out: dict[str, float | None] = {}
    for c, i in idx.items():
        others = [j for o, j in idx.items() if j != i and o not in bad]
        # 1 - R^2 of the feature on the others; the pseudo-inverse copes with others that
        # depend on each other, so one collinear pair leaves the rest finite.
        left = 1 - r[i, others] @ np.linalg.pinv(r[np.ix_(others, others)], rcond=1e-10, hermitian=True) @ r[others, i]
        out[c] = None if c in bad or left < 1e-10 else float(max(1.0, 1 / left))
    return out


def largest_vif(vifs: dict[str, float | None]) -> float | None:
    """The largest VIF to two decimals, None when one is infinite."""
    return None if None in vifs.values() else round(max(vifs.values()), 2)


def vif_rows(spark: SparkSession, vifs: dict[str, float | None]) -> DataFrame:
    """One row per feature; an infinite VIF (null) counts as the largest."""
    top = largest_vif(vifs)
    rows = [(c, None if v is None else round(v, 2), (None if v is None else round(v, 2)) == top) for c, v in vifs.items()]
    return spark.createDataFrame(rows, "feature string, vif double, is_max boolean")


def with_hour_onehot(df: DataFrame, levels: list[int] | None = None) -> tuple[DataFrame, list[str]]:
    """Add hour indicators (first level dropped) for the hour encoding comparison."""
    levels = levels if levels is not None else sorted(r[0] for r in df.select("hour").distinct().collect())
    names = [f"hour_{h}" for h in levels[1:]]
    return df.select("*", *[(F.col("hour") == h).cast("double").alias(f"hour_{h}") for h in levels[1:]]), names


def correlation_screen(feats: DataFrame, blocks: dict[str, list[str]] = BLOCKS, target: str = "is_cash") -> DataFrame:
    """Every feature of the blocks by its correlation with the target, strongest first.

    A feature or target with a single value has no correlation and comes last.
    """
    features = [(block, c) for block, cols in blocks.items() for c in cols]

    def r(c: str) -> Column:
        # Sums of squares of a constant column can differ from 0 by rounding, so its range decides.
        varies = (F.min(c) < F.max(c)) & (F.min(target) < F.max(target))
        return F.when(varies, pearson(c, target)[0])

    found = feats.agg(*[r(c).alias(f"r_{c}") for _, c in features]).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(block).alias("block"), F.col(f"r_{c}").alias("r")) for block, c in features])))
    order = Window.partitionBy(F.lit(1)).orderBy(F.abs("r").desc_nulls_last(), "feature")
    return found.withColumn("rank", F.row_number().over(order).cast("int"))


class Screening:
    """Fits on one cached fitting table; all fits of an analysis share the same rows."""

    def __init__(self, spark: SparkSession, rows: DataFrame, target: str = "is_cash"):
        self.spark = spark
        self.rows = rows
        self.target = target
        self._fits: dict[tuple, dict] = {}
        self._moments: dict[str, tuple[float, float]] = {}

    def fit_all(self, models: list[list[str]]) -> list[dict]:
        """Fits of several feature lists; those not made yet are fitted together."""
        new = [m for m in dict.fromkeys(map(tuple, models)) if m not in self._fits]
        if new:
            features = list(dict.fromkeys(c for m in new for c in m))
            missing = [c for c in features if c not in self._moments]
            if missing:
                self._moments.update(column_moments(self.rows, missing))
            data = standardize_with(self.rows, features, self._moments, self.target)
            self._fits.update(zip(new, fit_logits(data, [list(m) for m in new], self.target)))
        return [self._fits[tuple(m)] for m in models]

    def fit(self, features: list[str]) -> dict:
        return self.fit_all([features])[0]

    def r2(self, features: list[str]) -> float | None:
        v = self.fit(features)["pseudo_r2"]
        return None if v is None else round(v, 4)

    def block_solo(self) -> DataFrame:
        self.fit_all(list(BLOCKS.values()))
        rows = [(b, len(cols), self.r2(cols)) for b, cols in BLOCKS.items()]
        return self.spark.createDataFrame(rows, "block string, n_features int, pseudo_r2 double")

    def block_likelihood_ratio(self) -> DataFrame:
        from paylens.functions.tails import chi2_sf
        rows, cols, prev = [], [], None
        names = []
        blocks = list(BLOCKS.values())
        self.fit_all([sum(blocks[: k + 1], []) for k in range(len(blocks))])
        for b, bc in BLOCKS.items():
            cols = cols + bc
            names.append(b)
            fit = self.fit(cols)
            r2 = self.r2(cols)
            if prev is None:
                rows.append(("+".join(names), len(cols), r2, None, None, None, None))
            else:
                lr = 2.0 * (fit["ll"] - prev[0]["ll"])
                df = len(cols) - len(prev[1])
                rows.append(("+".join(names), len(cols), r2, None if r2 is None or prev[2] is None else round(r2 - prev[2], 4),
                             lr, df, chi2_sf(max(lr, 0.0), df)))
            prev = (fit, list(cols), r2)
        return self.spark.createDataFrame(
            rows, "step string, n_features int, pseudo_r2 double, gain double, lr double, df int, p double")

    def incremental_gain(self, base: list[str], candidates: list[str]) -> DataFrame:
        self.fit_all([base, *([*base, c] for c in candidates)])
        b = self.r2(base)
        rows = [(c, b, self.r2(base + [c])) for c in candidates]
        df = self.spark.createDataFrame(rows, "feature string, base_r2 double, with_r2 double")
        df = df.withColumn("gain", F.round(F.col("with_r2") - F.col("base_r2"), 4))
        return df.withColumn("rank", F.row_number().over(Window.orderBy(F.col("gain").desc(), "feature")).cast("int"))
