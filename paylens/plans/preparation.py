"""Jobs that prepare the clean trip table and its audits from the study's tables.

Each job takes a session and the folder that holds the tables, and returns a DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import cleaning
from paylens.session import scratch_path
from paylens.sources import read_trips, write_parquet
from paylens.sources.tables import table_path


CLEAN_TABLE_CONF = "paylens.cleanTable.path"
PREPARED_PREFIX = "paylens.preparedClean."
TIMED_PREFIX = "paylens.timedClean."


def _prepared_key(spark: SparkSession, folder: str, prefix: str = PREPARED_PREFIX) -> str:
    """Session setting that names the clean table prepared from the present trips of ``folder``:
    it changes with the names, sizes and change times of their files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, "trips"))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    state = [folder, *sorted(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in files)]
    return prefix + hashlib.sha1("\n".join(state).encode("utf-8")).hexdigest()[:16]


def clean_table(spark: SparkSession, folder: str, keep_id: bool = False) -> DataFrame:
    """C: the clean feature table derived from the raw trips of ``folder``.

    When the session sets ``paylens.cleanTable.path`` (a table written earlier by
    :func:`prepare_clean_trips`), that stored table is read instead of deduplicating the
    raw trips again; prepare once, analyse many times.
    """
    stored = spark.conf.get(CLEAN_TABLE_CONF, None)
    if stored and not keep_id:
        return spark.read.parquet(stored)
    return cleaning.clean_trips(read_trips(spark, folder), keep_id=keep_id)


def card_cash_table(spark: SparkSession, folder: str, keep_id: bool = False) -> DataFrame:
    """K: card and cash rows of C with ``is_cash``."""
    return cleaning.binary_target(clean_table(spark, folder, keep_id=keep_id))


def prepare_clean_trips(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Clean the raw trips, write C as Parquet (replacing an older copy), return it.

    The rule funnel is written beside it (``<path>-funnel``), and columns that the study has
    not reviewed are warned about.

    The write cuts the lineage: later jobs read the stored table instead of recomputing
    the deduplication.
    """
    path = output_path or scratch_path(spark, "clean_trips")
    cleaning.unreviewed_columns(spark.read.parquet(table_path(folder, "trips")))
    distinct = cleaning.drop_columns(cleaning.distinct_rows(read_trips(spark, folder))).persist()
    try:  # rows and funnel come from one scan and one deduplication
        write_parquet(cleaning.clean_deduplicated(distinct), path)
        write_parquet(cleaning.funnel_rows(cleaning.funnel_counts(distinct)), f"{path}-funnel")
    finally:
        distinct.unpersist()
    spark.conf.set(_prepared_key(spark, folder), path)
    return spark.read.parquet(path)


def stored_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """C written once to the session's checkpoint folder and read back.

    Jobs that pass over C several times (counts, ranks, fits) read the stored copy, which
    also survives the loss of executors without recomputing the deduplication. The
    session remembers the copy it prepared for each input folder, so later jobs of the
    same session read it instead of writing another one; the
    session prepares a new copy when the files of the trips have changed.
    """
    return spark.read.parquet(stored_clean_path(spark, folder))


def stored_clean_path(spark: SparkSession, folder: str) -> str:
    """Where the stored C of ``folder`` is: the configured table, the one this session
    prepared, or a newly prepared one."""
    stored = spark.conf.get(CLEAN_TABLE_CONF, None) or spark.conf.get(_prepared_key(spark, folder), None)
    if stored:
        return stored
    prepare_clean_trips(spark, folder)
    return spark.conf.get(_prepared_key(spark, folder))


def timed_clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """C with each trip's ``pickup_time``, stored once per session like the clean table."""
    key = _prepared_key(spark, folder, TIMED_PREFIX)
    path = spark.conf.get(key, None)
    if path is None:
        path = scratch_path(spark, "timed_clean_trips")
        write_parquet(cleaning.clean_trips(read_trips(spark, folder), keep_pickup=True), path)
        spark.conf.set(key, path)
    return spark.read.parquet(path)


def stored_card_cash_table(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.binary_target(stored_clean_table(spark, folder))


def filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.filter_funnel(read_trips(spark, folder))


def rejected_trips(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """Store every raw trip that cleaning removes, with the reason, and return the stored table."""
    path = output_path or scratch_path(spark, "rejected_trips")
    write_parquet(cleaning.rejected_trips(read_trips(spark, folder)), path)
    return spark.read.parquet(path)


def encode_labels(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.encode_labels(clean_table(spark, folder))


def range_trim(spark: SparkSession, folder: str, mode: str = "joint") -> DataFrame:
    return cleaning.range_trim(clean_table(spark, folder), mode=mode)
