"""Table readers with declared schemas, CSV scans and Parquet / CSV sinks.

Readers project to declared column types, so later column selections and filters reach
the Parquet scan (``ReadSchema`` / ``PushedFilters``). Floating NaN is turned into NULL on
input, so that missing values follow SQL semantics everywhere downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.trips import RAW_SCHEMA

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("trip_ref", T.LongType()),
        T.StructField("actual", T.IntegerType()),
        T.StructField("predicted", T.IntegerType()),
        T.StructField("p_flex", T.DoubleType()),
        T.StructField("p_card", T.DoubleType()),
        T.StructField("p_cash", T.DoubleType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_at", T.StringType()),
        T.StructField("data_file", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_features", T.LongType()),
        T.StructField("best_model", T.StringType()),
        T.StructField("best_params", T.StringType()),
        T.StructField("n_trials", T.LongType()),
        T.StructField("cv_folds", T.LongType()),
        T.StructField("seed", T.LongType()),
        T.StructField("test_size", T.DoubleType()),
        T.StructField("class_weight", T.BooleanType()),
        T.StructField("scale", T.BooleanType()),
        T.StructField("cv_macro_f1", T.DoubleType()),
        T.StructField("test_accuracy", T.DoubleType()),
        T.StructField("test_macro_f1", T.DoubleType()),
        T.StructField("model_path", T.StringType()),
    ]
)

STAGE_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

SCHEMAS = {
    "trips": RAW_SCHEMA,
    "test_predictions": PREDICTIONS_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
    "stage_records": STAGE_RECORDS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def normalise_nan(df: DataFrame) -> DataFrame:
    """Replace floating NaN by NULL in every float and double column."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def conform(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Project ``df`` to ``schema``: required columns, declared types, declared order.

    A missing column is an error, as is a file without the columns a job depends on.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{source} lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one of the study's Parquet tables with its declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is not None:
        df = normalise_nan(conform(df, schema, source=name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_trips(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The raw trip table (20 columns, declared types)."""
    return read_table(spark, folder, "trips", columns)


def read_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "test_predictions")


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_log")


def read_stage_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stage_records")


def scan_csv(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA,
             required: tuple[str, ...] = ("payment_type",)) -> DataFrame:
    """Read a headered CSV file with a declared schema.

    The header is checked first: a file lacking a required column (the target) fails
    instead of silently yielding nulls. Empty fields read as NULL; timestamps are
    ``yyyy-MM-dd HH:mm:ss``.
    """
    header = spark.read.option("header", True).option("inferSchema", False).csv(path).columns
    lacking = [c for c in required if c not in header]
    if lacking:
        raise ValueError(f"CSV {path} lacks required columns {lacking}")
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"CSV {path} lacks columns {missing}")
    as_text = T.StructType([T.StructField(c, T.StringType()) for c in header])
    raw = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .schema(as_text)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampNTZType):
            cols.append(F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd HH:mm:ss")).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return normalise_nan(raw.select(*cols))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "snappy") -> None:
    """Write a table as compressed Parquet (the default sink)."""
    df.write.mode(mode).option("compression", compression).parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a result table as headered CSV (UTF-8, no index column, full double precision).

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss``. ``single_file`` coalesces to one
    part, which is meant for small result tables only.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def read_csv_as(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a headered CSV written by :func:`write_csv` with the given schema."""
    fields = [T.StructField(f.name, f.dataType) for f in schema.fields]
    return scan_csv(spark, path, T.StructType(fields), required=())
