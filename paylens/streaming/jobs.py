"""Streaming versions of the cleaning, funnel, run-metric and record-audit jobs.

Sources are file streams over the study's Parquet tables (new files are new input);
every job keeps its progress and state in a checkpoint folder, so after a stop it
resumes without losing or repeating rows. Deduplication across batches uses streaming
``dropDuplicates`` state keyed by the full row (or the scored-row key), so a row seen in
any earlier batch is dropped. ``availableNow`` processes everything present, in as many
micro-batches as the source limits allow, and stops.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import cleaning, metrics, records
from paylens.operators.training import fit_chain
from paylens.plans.forecasts import CUTOFF, past_and_new
from paylens.session import scratch_path
from paylens.sources.tables import PREDICTIONS_SCHEMA, STAGE_RECORDS_SCHEMA, normalise_nan
from paylens.streaming.tables import VersionedTable
from paylens.trips import CLASS_NAMES, CLEAN_COLUMNS, PROBABILITY_COLUMNS, RAW_COLUMNS, RAW_SCHEMA

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _source(spark: SparkSession, path: str, schema, max_files: int) -> DataFrame:
    """A file stream over ``path``: a folder of files, or one file."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(spark: SparkSession, writer, name: str) -> None:
    """Process all files that are there. Deduplication remembers every row, so state lies on
    disk (RocksDB), unless the session names another store."""
    unset = spark.conf.get(STATE_STORE, None) is None
    if unset:
        spark.conf.set(STATE_STORE, DISK_STORE)
    try:
        q = writer.trigger(availableNow=True).queryName(name).start()
    finally:
        if unset:
            spark.conf.unset(STATE_STORE)
    q.awaitTermination()


def clean_stream(spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int = 1000) -> DataFrame:
    """Append clean rows of newly arrived trip files to ``output``; return the table."""
    raw = normalise_nan(_source(spark, source, RAW_SCHEMA, max_files).select(*RAW_COLUMNS))
    clean = cleaning.clean_deduplicated(raw.dropDuplicates(RAW_COLUMNS))
    _run(spark, clean.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
         .outputMode("append"), "clean_trips")
    return spark.read.parquet(output)


def score_stream(spark: SparkSession, source: str, model_path: str, output: str, checkpoint: str, cutoff: str,
                 max_files: int = 1000) -> DataFrame:
    """Append the predicted payment class of newly arrived trips to ``output``; return the table.

    Trips picked up before the cutoff are passed over. Rows equal in all raw columns count once,
    whichever batch brings them. How a trip was paid is passed on, but never looked at.
    """
    raw = normalise_nan(_source(spark, source, RAW_SCHEMA, max_files).select(*RAW_COLUMNS))
    new = raw.filter(F.col("tpep_pickup_datetime") >= F.lit(cutoff).cast("timestamp_ntz"))
    trips = cleaning.unpaid_trips(new.dropDuplicates(RAW_COLUMNS))
    scored = PipelineModel.load(model_path).transform(trips)
    names = F.element_at(F.array(*[F.lit(CLASS_NAMES[c]) for c in metrics.CODES]), F.col("predicted") + 1)
    scored = scored.select(*trips.columns, names.alias("predicted_label"), *PROBABILITY_COLUMNS.values())
    _run(spark, scored.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
         .outputMode("append"), "score_trips")
    return spark.read.schema(scored.schema).parquet(output)


def funnel_stream(spark: SparkSession, source: str, output: str, checkpoint: str, max_files: int = 1000) -> DataFrame:
    """Keep the seven funnel counts of all trips read so far in ``output``."""
    raw = normalise_nan(_source(spark, source, RAW_SCHEMA, max_files).select(*RAW_COLUMNS))
    counts = cleaning.funnel_counts(raw.dropDuplicates(RAW_COLUMNS))
    table = VersionedTable(output)

    def store(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    _run(spark, counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(store),
         "filter_funnel")
    latest = table.latest(spark)
    return cleaning.funnel_rows(latest)


def run_metrics_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                       max_files: int = 1000) -> DataFrame:
    """Upsert per-run accuracy and macro scores as scored test rows arrive."""
    rows = _source(spark, source, PREDICTIONS_SCHEMA, max_files).dropDuplicates(["run_id", "trip_ref"])
    counts = rows.groupBy("run_id", "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    cell_table = VersionedTable(f"{output}/cells")
    metric_table = VersionedTable(f"{output}/metrics")

    def store(batch: DataFrame, batch_id: int) -> None:
        old = cell_table.latest(spark, before=batch_id)
        fresh = batch.select("run_id", "actual", "predicted", F.col("n").cast("bigint").alias("n"))
        if old is not None:
            fresh = old.join(fresh.select("run_id", "actual", "predicted"), ["run_id", "actual", "predicted"],
                             "left_anti").unionByName(fresh)
        cell_table.write(fresh, batch_id)
        cells = cell_table.latest(spark)
        touched = batch.select("run_id").distinct()
        counted = cells.join(touched, "run_id", "left_semi")
        zero_filled = _cells_from_counts(counted)
        new_metrics = metrics.overall_from(metrics.class_report_from_cells(zero_filled))
        prev = metric_table.latest(spark, before=batch_id)
        merged = new_metrics if prev is None else prev.join(touched, "run_id", "left_anti").unionByName(new_metrics)
        metric_table.write(merged, batch_id)

    _run(spark, counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(store),
         "run_metrics")
    return metric_table.latest(spark)


def _cells_from_counts(counts: DataFrame) -> DataFrame:
    """Zero-filled (run_id, actual, predicted, n) over each run's labels, from counts."""
    codes = metrics.CODES
    a, p = F.col("actual"), F.col("predicted")
    agg = counts.groupBy("run_id").agg(
        *[F.sum(F.when((a == i) & (p == j), F.col("n")).otherwise(0)).alias(f"n_{i}_{j}") for i in codes for j in codes],
        *[F.max(((a == i) | (p == i)).cast("int")).alias(f"has_{i}") for i in codes],
    )
    cells = agg.select("run_id", F.inline(F.array(*[
        F.struct(F.lit(i).alias("actual"), F.lit(j).alias("predicted"), F.col(f"n_{i}_{j}").cast("bigint").alias("n"),
                 ((F.col(f"has_{i}") == 1) & (F.col(f"has_{j}") == 1)).alias("_keep"))
        for i in codes for j in codes])))
    return cells.filter("_keep").drop("_keep")


def stage_audit_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                       max_files: int = 1000) -> DataFrame:
    """Merge arriving record versions into the latest-record table and re-audit it."""
    incoming = _source(spark, source, STAGE_RECORDS_SCHEMA, max_files)
    latest_table = VersionedTable(f"{output}/latest")
    result_table = VersionedTable(f"{output}/violations")

    def store(batch: DataFrame, batch_id: int) -> None:
        merged = records.merge_versions(latest_table.latest(spark, before=batch_id), batch)
        latest_table.write(merged, batch_id)
        latest = latest_table.latest(spark)
        found = (records.audit_completeness(latest, strict=False)
                 .unionByName(records.audit_arithmetic(latest))
                 .unionByName(records.audit_cross_stage(latest))).distinct()
        result_table.write(found, batch_id)

    _run(spark, incoming.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store), "stage_audit")
    out = result_table.latest(spark)
    return out if out is not None else spark.createDataFrame([], "run_id string, stage string, rule string")


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def streaming_clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_clean")
    return clean_stream(spark, f"{folder}/trips.parquet", out, ckpt)


def score_arriving_trips(spark: SparkSession, folder: str, cutoff: str = CUTOFF, family: str = "logistic",
                         params: dict | None = None) -> DataFrame:
    """Fit and save the payment model on trips before the cutoff, and score later ones as they arrive."""
    past, _ = past_and_new(spark, folder, cutoff)
    model_path = scratch_path(spark, "arrivals_model")
    fit_chain(past.select(*CLEAN_COLUMNS, cleaning.label_codes().alias("label")), family, params).save(model_path)
    out, ckpt = _paths(spark, "stream_scores")
    return score_stream(spark, f"{folder}/trips.parquet", model_path, out, ckpt, cutoff)


def streaming_filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_funnel")
    return funnel_stream(spark, f"{folder}/trips.parquet", out, ckpt)


def streaming_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_metrics")
    return run_metrics_stream(spark, f"{folder}/test_predictions.parquet", out, ckpt)


def streaming_stage_audit(spark: SparkSession, folder: str) -> DataFrame:
    out, ckpt = _paths(spark, "stream_audit")
    return stage_audit_stream(spark, f"{folder}/stage_records.parquet", out, ckpt)
