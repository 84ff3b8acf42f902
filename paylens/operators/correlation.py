"""Pairwise-complete Pearson correlation of many columns in one distributed pass.

Per-pair SQL aggregates cost p(p+1)/2 x 4 aggregate functions per row. Instead, every
task turns its Arrow batch into a matrix and accumulates, for all pairs at once, the
counts and the shifted sums that Pearson's r needs (matrix products over the non-null
masks). Spark then sums those p x p statistics by pair. Values are shifted by the
column means of a first, cheap aggregate so that the sums do not cancel.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run in Python workers; they are shipped with each task by
# value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STATS_SCHEMA = T.StructType([
    T.StructField("i", T.IntegerType()),
    T.StructField("j", T.IntegerType()),
    T.StructField("n", T.LongType()),
    T.StructField("sa", T.DoubleType()),
    T.StructField("sb", T.DoubleType()),
    T.StructField("saa", T.DoubleType()),
    T.StructField("sbb", T.DoubleType()),
    T.StructField("sab", T.DoubleType()),
])


def _partition_stats(shift: np.ndarray):
    p = len(shift)

    def run(batches):
        n = np.zeros((p, p))
        s = np.zeros((p, p))
        ss = np.zeros((p, p))
        sab = np.zeros((p, p))
        seen = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            seen = True
            x = pdf.to_numpy(dtype=float, na_value=np.nan)
            m = ~np.isnan(x)
            y = np.where(m, x - shift, 0.0)
            mf = m.astype(float)
            n += mf.T @ mf
            s += y.T @ mf
            ss += (y * y).T @ mf
            sab += y.T @ y
        if not seen:
            return
        ii, jj = np.meshgrid(np.arange(p), np.arange(p), indexing="ij")
        yield pd.DataFrame({
            "i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
            "n": n.ravel().astype("int64"),
            "sa": s.ravel(), "sb": s.T.ravel(),
            "saa": ss.ravel(), "sbb": ss.T.ravel(),
            "sab": sab.ravel(),
        })

    return run


def pairwise_pearson(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows (col_a, col_b, r, n) for every ordered pair of ``columns``.

    r uses the rows where both values are non-null; it is null with fewer than two such
    rows or when either side is constant on them.
    """
    x = df.select(*[F.col(c).cast("double").alias(f"c{k}") for k, c in enumerate(columns)])
    means = x.agg(*[F.avg(f"c{k}").alias(f"m{k}") for k in range(len(columns))]).first()
    shift = np.array([0.0 if means[k] is None else float(means[k]) for k in range(len(columns))])
    stats = x.mapInPandas(_partition_stats(shift), _STATS_SCHEMA)
    tot = stats.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    n = F.col("n").cast("double")
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    tol = F.lit(1e-12)
    ok = (F.col("n") >= 2) & (sxx > tol * F.col("saa")) & (syy > tol * F.col("sbb")) & (sxx > 0) & (syy > 0)
    r = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
    names = F.array(*[F.lit(c) for c in columns])
    return tot.select(
        F.element_at(names, F.col("i") + 1).alias("col_a"),
        F.element_at(names, F.col("j") + 1).alias("col_b"),
        r.alias("r"),
        F.col("n").cast("bigint").alias("n"),
    )
