"""One typed row per training run, collected from its stage records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.operators.records import (
    STAGES,
    audit_arithmetic,
    audit_completeness,
    audit_cross_stage,
    envelope_fields,
    latest_versions,
)

# Columns of the history: the stage that reports each, its place in the record, and its type.
FIELDS = {
    "input_rows": ("preprocessing", "$.data.input_shape.rows", "bigint"),
    "output_rows": ("preprocessing", "$.data.output_shape.rows", "bigint"),
    "model_id": ("model", "$.data.model.id", "string"),
    "training_seconds": ("model", "$.data.model.training_seconds", "double"),
    "test_rows": ("model", "$.data.split.test_samples", "bigint"),
    "accuracy": ("evaluation", "$.data.metrics.accuracy", "double"),
    "macro_f1": ("evaluation", "$.data.metrics.macro_f1", "double"),
}


def typed_value(record: Column, path: str, kind: str) -> Column:
    """A value of a record, or null when it is missing or of another kind: "12" is no number."""
    found = F.regexp_extract(F.schema_of_variant(F.try_variant_get(record, path, "variant")), "^[A-Z]+", 0)
    fits = found == "STRING" if kind == "string" else found.isin("BIGINT", "DECIMAL", "DOUBLE")
    return F.when(fits, F.try_variant_get(record, path, kind))


def usable_files(records: DataFrame) -> DataFrame:
    """The newest version of every file; ``usable`` if it is complete and declares the (known)
    stage that its name says."""
    usable = F.col("parsed") & (F.col("status") == "complete") & (F.col("declared_stage") == F.col("stage"))
    return envelope_fields(latest_versions(records)).withColumn(
        "usable", F.coalesce(usable & F.col("stage").isin(*STAGES), F.lit(False)))


def run_history(records: DataFrame) -> DataFrame:
    """Sizes, scores and consistency of every run, with a rank among the consistent ones.

    Only the newest version of a file counts, and only if it is complete and declares the stage
    that its name says. A run is consistent when it has all five files complete and their numbers
    add up and agree. Consistent runs are ranked by macro F1, ties by run id.
    """
    latest = latest_versions(records)
    record = F.when(F.col("usable"), F.try_parse_json("body"))
    runs = usable_files(records).withColumn("record", record).groupBy("run_id").agg(
        F.count_if("usable").cast("int").alias("n_complete"),
        *[F.max(F.when(F.col("stage") == stage, typed_value(F.col("record"), path, kind))).alias(name)
          for name, (stage, path, kind) in FIELDS.items()])
    broken = (audit_completeness(records, strict=True).select("run_id")
              .union(audit_arithmetic(latest).select("run_id")).union(audit_cross_stage(latest).select("run_id"))
              .distinct().withColumn("broken", F.lit(True)))
    history = runs.join(broken, "run_id", "left").withColumn("consistent", F.col("broken").isNull()).drop("broken")
    ranked = F.col("consistent") & F.col("macro_f1").isNotNull()
    order = Window.partitionBy(ranked).orderBy(F.col("macro_f1").desc(), "run_id")
    return history.withColumn("rank", F.when(ranked, F.row_number().over(order)).cast("int"))
