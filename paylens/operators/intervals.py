"""How far the scores of a training run could move by the luck of its test trips.

Accuracy and F1 depend on the confusion counts alone, and drawing n trips with replacement
draws those counts from a multinomial distribution. So each run is reduced to nine counts
first, and resampling costs the same for a thousand and for a billion scored trips.
"""

from __future__ import annotations

import sys
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.metrics import CODES, scored_rows

# Runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CASH_CODE = 2


def run_scores(cells: np.ndarray, present: np.ndarray) -> dict[str, np.ndarray]:
    """Accuracy, macro F1 over the ``present`` classes and F1 of cash for each confusion matrix
    (actual x predicted) in ``cells``; an undefined F1 is 0."""
    correct = np.diagonal(cells, axis1=1, axis2=2)
    called = cells.sum(axis=1) + cells.sum(axis=2)
    f1 = np.divide(2.0 * correct, called, out=np.zeros(called.shape), where=called > 0)
    return {"accuracy": correct.sum(axis=1) / cells.sum(axis=(1, 2)), "macro_f1": f1[:, present].mean(axis=1),
            "cash_f1": f1[:, CASH_CODE]}


def metric_intervals(predictions: DataFrame, resamples: int = 20_000) -> DataFrame:
    """Accuracy, macro F1 and F1 of cash per run, each with a 95 % bootstrap interval.

    A (run_id, trip_ref) pair counts once. Draws are seeded by the run id, so results repeat.
    """
    k = len(CODES)
    cell = [F.count_if((F.col("actual") == a) & (F.col("predicted") == p)) for a in CODES for p in CODES]
    runs = scored_rows(predictions).groupBy("run_id").agg(F.array(*cell).alias("cells"))

    def intervals(batches):
        for batch in batches:
            out = []
            for run_id, flat in zip(batch["run_id"], batch["cells"]):
                cells = np.asarray(flat, dtype=np.int64)
                n = int(cells.sum())
                if n == 0:
                    continue
                whole = cells.reshape(1, k, k)
                present = (whole.sum(axis=1) + whole.sum(axis=2))[0] > 0
                rng = np.random.default_rng(zlib.crc32(str(run_id).encode()))
                drawn = run_scores(rng.multinomial(n, cells / n, resamples).reshape(-1, k, k), present)
                for metric, value in run_scores(whole, present).items():
                    low, high = np.percentile(drawn[metric], [2.5, 97.5])
                    out.append((run_id, metric, n, float(value[0]), float(low), float(high)))
            yield pd.DataFrame(out, columns=["run_id", "metric", "n_rows", "value", "low", "high"])

    return runs.mapInPandas(intervals, "run_id string, metric string, n_rows bigint, value double, low double, high double")
