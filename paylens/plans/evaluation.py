"""Evaluation jobs over the scored test rows and the run log of training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import intervals
from paylens.operators import metrics as M
from paylens.session import scratch_path
from paylens.sources import read_run_log, read_test_predictions, write_parquet
from paylens.sources.tables import RUN_LOG_SCHEMA


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return M.confusion_matrix(read_test_predictions(spark, folder))


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    return M.class_report(read_test_predictions(spark, folder))


def overall_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.overall_metrics(read_test_predictions(spark, folder))


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return M.majority_baseline(read_test_predictions(spark, folder))


def calibration_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return M.calibration_by_class(read_test_predictions(spark, folder))


def cash_threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 of cash per run as the probability needed to call a trip cash rises."""
    return M.cash_threshold_curve(read_test_predictions(spark, folder))


def metric_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Scores per run with 95 % intervals, so that runs aren't ranked on noise."""
    return intervals.metric_intervals(read_test_predictions(spark, folder))


def run_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return M.run_leaderboard(read_run_log(spark, folder))


def append_run_log_row(spark: SparkSession, log_path: str, row: dict) -> DataFrame:
    """Append one 16-column row to the stored run log (never rewriting it) and return it."""
    missing = [f.name for f in RUN_LOG_SCHEMA.fields if f.name not in row]
    if missing:
        raise ValueError(f"run log row lacks {missing}")
    new = spark.createDataFrame([tuple(row[f.name] for f in RUN_LOG_SCHEMA.fields)], RUN_LOG_SCHEMA)
    write_parquet(new, log_path, mode="append")
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(log_path)


def append_run_log(spark: SparkSession, folder: str, row: dict | None = None, log_path: str | None = None) -> DataFrame:
    """The run log after appending one finished run.

    The log is kept as an append-only Parquet table; when ``log_path`` is not given, the
    folder's run log is first copied to a fresh table under the checkpoint folder.
    """
    if log_path is None:
        log_path = scratch_path(spark, "run_log")
        write_parquet(read_run_log(spark, folder), log_path, mode="append")
    if row is None:
        latest = read_run_log(spark, folder).orderBy(F.col("run_at").desc(), F.col("model_path")).limit(1).collect()
        base = latest[0].asDict() if latest else {}
        row = dict(base, run_at="2026-10-01 09:00:00",
                   model_path="outputs/model_appended.joblib") if base else None
        if row is None:
            raise ValueError("no run log row to append")
    return append_run_log_row(spark, log_path, row)
