"""Versioned Parquet tables that streaming micro-batches upsert into.

Each micro-batch writes a complete new version under ``<base>/v=<batch id>``; readers
take the highest version. Rewriting the same batch id (after a restart) replaces that
version, so a replayed batch neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class VersionedTable:
    def __init__(self, base: str):
        self.base = base

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        try:
            df = spark.read.parquet(self.base)
        except AnalysisException:
            return None
        if before is not None:
            df = df.filter(F.col("v") < before)
        top = df.agg(F.max("v")).first()[0]
        if top is None:
            return None
        return df.filter(F.col("v") == top).drop("v")

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.base}/v={int(version)}")
