"""Unpenalised logistic regressions of one target, fitted together.

A screening compares many models on the same rows. Every Newton step is one pass over them:
each task turns its Arrow batches into one matrix of all features and adds up, for every model
that is still moving, the log-likelihood, the gradient and the curvature over that model's
columns. Spark sums those few numbers; the steps themselves are small systems on the driver.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.tails import normal_sf

# The functions of this module that run in Python workers travel with each task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_STEPS = 50


def partial_sums(columns: list[list[int]], weights: list[np.ndarray]):
    """Per task: rows, target total, and per model its log-likelihood, gradient and curvature,
    as (place, value) pairs. The last column of a batch is the target."""
    def run(batches):
        total = None
        for batch in batches:
            if not batch.num_rows:
                continue
            data = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            x, y = np.column_stack([data[:, :-1], np.ones(len(data))]), data[:, -1]
            parts = [[len(y), y.sum()]]
            for own, w in zip(columns, weights):
                mine = x[:, [*own, -1]]
                score = mine @ w
                chance = 1 / (1 + np.exp(-np.clip(score, -700, 700)))
                parts.append([(y * score - np.logaddexp(0, score)).sum()])
                parts.append(mine.T @ (y - chance))
                parts.append(((mine * (chance * (1 - chance))[:, None]).T @ mine).ravel())
            sums = np.concatenate(parts)
            total = sums if total is None else total + sums
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    return run


def fit_logits(rows: DataFrame, models: list[list[str]], target: str = "is_cash", tolerance: float = 1e-9) -> list[dict]:
    """One fit per feature list, each with an intercept, by Newton's method.

    ``rows`` holds z-scored features without nulls. A fit has features, coef, intercept, std_err
    and p (Wald; the last entry is the intercept's), ll, ll0, deviance, null_deviance, n_rows and
    pseudo_r2. Features that others determine exactly share their effect (the smallest solution)
    and leave the errors undefined. A step that lowers the likelihood is halved.
    """
    names = list(dict.fromkeys(c for model in models for c in model))
    data = rows.select(*[F.col(c).cast("double") for c in names], F.col(target).cast("double").alias("the target"))
    columns = [[names.index(c) for c in model] for model in models]
    weights = [np.zeros(len(model) + 1) for model in models]
    steps = [np.zeros_like(w) for w in weights]
    best, curvature = [-math.inf] * len(models), [None] * len(models)
    moving, n, positive = list(range(len(models))), 0, 0.0
    for _ in range(MAX_STEPS):
        sums = data.mapInArrow(partial_sums([columns[k] for k in moving], [weights[k] for k in moving]), "place long, value double")
        found = np.array([r[1] for r in sums.groupBy("place").agg(F.sum("value")).orderBy("place").collect()])
        if not len(found):
            break
        (n, positive), at, still = found[:2], 2, []
        for k in moving:
            p = len(weights[k])
            ll, slope, bend = found[at], found[at + 1 : at + 1 + p], found[at + 1 + p : at + 1 + p + p * p].reshape(p, p)
            at += 1 + p + p * p
            if ll < best[k] - 1e-9 * abs(best[k]):
                steps[k] = steps[k] / 2
                weights[k] = weights[k] - steps[k]
                still.append(k)
                continue
            gain, best[k], curvature[k] = ll - best[k], ll, bend
            if gain > tolerance * max(1.0, abs(ll)):
                steps[k] = np.linalg.lstsq(bend, slope, rcond=1e-12)[0]
                weights[k] = weights[k] + steps[k]
                still.append(k)
        moving = still
        if not moving:
            break
    share = positive / n if n else 0.0
    ll0 = float(n * (share * math.log(share) + (1 - share) * math.log(1 - share))) if 0 < share < 1 else 0.0
    return [summary(model, w, float(ll), ll0, int(n), bend) for model, w, ll, bend in zip(models, weights, best, curvature)]


def summary(features: list[str], weights: np.ndarray, ll: float, ll0: float, n: int, curvature: np.ndarray | None) -> dict:
    errors = p_values = [None] * len(weights)
    if curvature is not None and np.linalg.cond(curvature) < 1e12:
        errors = np.sqrt(np.diag(np.linalg.inv(curvature))).tolist()
        p_values = [2 * normal_sf(abs(w) / e) for w, e in zip(weights, errors)]
    return {"features": list(features), "coef": weights[:-1].tolist(), "intercept": float(weights[-1]), "std_err": errors,
            "p": p_values, "ll": ll, "ll0": ll0, "deviance": -2 * ll, "null_deviance": -2 * ll0, "n_rows": n,
            "pseudo_r2": 1 - ll / ll0 if ll0 < 0 else None}
