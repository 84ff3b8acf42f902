"""End-to-end runs: the feature analysis and the full training run.

Both write their result tables as Parquet under one output folder and return a manifest
(one row per written table with its path and row count), so a run's outputs can be
found and checked afterwards.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import profiling as P
from paylens.operators import records as R
from paylens.operators import screening as SC
from paylens.operators import stats as ST
from paylens.operators.cleaning import binary_target
from paylens.operators.metrics import class_report_from_cells, overall_from
from paylens.plans import preparation, sampling, screening, training
from paylens.session import scratch_path
from paylens.sources import read_trips, write_parquet
from paylens.trips import CLASS_NAMES


CORRELATED = 0.8
RUN_FAMILIES = ["logistic"]


def _write_all(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> DataFrame:
    rows = []
    for name, df in tables.items():
        path = f"{root}/{name}"
        write_parquet(df, path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table string, path string, n_rows bigint")


def feature_analysis_report(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Features, effect tests, regression screening and set exports as result tables."""
    root = output_root or scratch_path(spark, "feature_analysis")
    # The clean table, the feature table and the screening fits are built once and
    # shared by every result table of the run.
    c = preparation.stored_clean_table(spark, folder)
    k = binary_target(c)
    feats = sampling.encoded_features(spark, folder, card_cash=k)
    sc = SC.Screening(spark, screening.fitting_rows(spark, folder, feats=feats))
    tables = {
        "welch_ttest": ST.welch_ttest(k),
        "mann_whitney": ST.mann_whitney(k),
        "chi_square": ST.chi_square(c),
        "effect_ranking": ST.effect_ranking(k),
        "slice_effects": ST.slice_effects(c),
        "block_solo": screening.block_solo(spark, folder, sc),
        "block_likelihood_ratio": screening.block_likelihood_ratio(spark, folder, sc),
        "feature_set_comparison": screening.feature_set_comparison(spark, folder, sc),
        "coefficient_table": screening.coefficient_table(spark, folder, sc),
        "feature_sets": sampling.export_feature_sets(spark, folder, f"{root}/feature_sets", feats=feats),
    }
    return _write_all(spark, root, tables)


def full_training_run(spark: SparkSession, folder: str, run_id: str | None = None,
                      output_root: str | None = None, families: list[str] = RUN_FAMILIES, trials: int = 4) -> DataFrame:
    """Prepare trips, analyse, train and evaluate, write the five stage records and the report.

    The model is the best of ``trials`` parameter sets per family. Boosted families can be named
    too, but a search over them takes hours.
    """
    run_id = run_id or f"run-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S')}"
    root = output_root or scratch_path(spark, "training_run")
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    raw = read_trips(spark, folder)
    clean = preparation.prepare_clean_trips(spark, folder, f"{root}/clean_trips")
    quality = P.quality_summary(raw).first()
    classes = P.class_distribution(clean).orderBy("rank").collect()
    missing = P.missing_by_column(raw).orderBy("rank").collect()
    correlated = P.high_correlation_pairs(raw, CORRELATED).collect()
    pre = P.preprocessing_summary(raw).first()
    result = training.fit_and_evaluate(spark, folder, trials, model_path=f"{root}/model",
                                       log_path=f"{root}/run_log", families=families)
    report = result["report"]
    metrics = report.collect()
    cells = result["cells"].withColumn("_g", F.lit(1))
    overall = overall_from(class_report_from_cells(cells, by=["_g"]), by=["_g"]).first()
    cell_rows = cells.collect()
    codes = sorted({r["actual"] for r in cell_rows} | {r["predicted"] for r in cell_rows})
    counts = {(r["actual"], r["predicted"]): r["n"] for r in cell_rows}
    matrix = [[int(counts.get((a, b), 0)) for b in codes] for a in codes]
    by_label = {r["label"]: r for r in metrics}
    ordered = [by_label[CLASS_NAMES[c]] for c in codes if CLASS_NAMES[c] in by_label]
    clean_n = clean.count()
    test_n = sum(r["support"] for r in metrics)
    n_raw = quality["n_rows"]
    data = {
        "run": {"project_name": "taxi-payment", "report_title": "Trip payment method report", "run_id": run_id,
                "source_revision": None,
                "dataset": {"name": "trips", "path": folder, "period_start": "2026-05-01", "period_end": "2026-05-31",
                            "shape": {"rows": n_raw, "columns": len(raw.columns)}},
                "target": {"name": "payment_label", "problem_type": "multiclass_classification",
                           "classes": [r["payment_label"] for r in sorted(classes, key=lambda r: r["payment_label"])]}},
        "eda": {"numeric_feature_count": quality["n_numeric_columns"],
                "categorical_feature_count": quality["n_categorical_columns"],
                "missing_cell_count": quality["missing_cells"], "duplicate_row_count": quality["duplicate_rows"],
                "outlier_count": quality["removed_by_outlier_rules"],
                "outlier_rules": ["trip_distance < 200", "NOT (fare_amount >= 100 AND trip_distance < 1)"],
                "correlation_threshold": CORRELATED,
                "high_correlation_features": [{"feature_a": r["column_a"], "feature_b": r["column_b"], "correlation": r["r"]}
                                              for r in correlated],
                "missing_by_column": [{"column": r["column"], "count": r["n_null"], "ratio": r["share"]} for r in missing],
                "class_distribution": [{"label": r["payment_label"], "count": r["n"], "ratio": r["share"]}
                                       for r in classes],
                "figures": []},
        "preprocessing": {"input_shape": {"rows": pre["input_rows"], "columns": pre["input_columns"]},
                          "output_shape": {"rows": pre["output_rows"], "columns": pre["output_columns"]},
                          "retention_ratio": pre["retention_ratio"], "removed_row_count": pre["removed_row_count"],
                          "removed_column_count": pre["removed_column_count"], "imputed_features": [],
                          "encoded_features": ["PULocationID", "DOLocationID"],
                          "filters": [{"name": f["rule"], "rule": f["rule"], "before_rows": f["before_rows"],
                              "after_rows": f["after_rows"], "removed_rows": f["removed_rows"]}
                             for f in pre["funnel"]],
                          "selected_features": training.TR.INPUTS, "excluded_features": ["tip_amount", "total_amount",
                                                                                          "extra"],
                          "derived_features": ["trip_duration", "hour", "day_of_week", "is_airport"],
                          "transformations": []},
        "model": {"split": {"strategy": "stratified 80/20", "train_samples": clean_n - test_n, "validation_samples": 0,
                            "test_samples": test_n, "random_seed": 42},
                  "model": {"id": run_id, "name": result["family"], "library": "pyspark.ml",
                            "parameters": {k: str(v) for k, v in result["params"].items()},
                            "training_seconds": result["seconds"], "artifact_path": f"{root}/model"}},
        "evaluation": {"model_id": run_id,
                       "metrics": {k: overall[k] for k in ("accuracy", "macro_precision", "macro_recall", "macro_f1",
                                                           "weighted_f1")},
                       "cross_validation": {"metric": "macro_f1", "mean": result["cv_macro_f1"], "std": result["cv_std"],
                                            "folds": 3},
                       "class_metrics": [{"label": r["label"], "precision": r["precision"], "recall": r["recall"],
                                          "f1": r["f1"], "support": r["support"]} for r in ordered],
                       "confusion_matrix": {"labels": [CLASS_NAMES[c] for c in codes], "values": matrix,
                                            "figure_path": None},
                       "figures": []},
    }
    rows = []
    for stage in R.STAGES:
        body = R.stage_envelope(stage, F.lit(json.dumps(data[stage], ensure_ascii=False, default=str)), "complete",
                                None, now.isoformat())
        rows.append(spark.range(1).select(F.lit(run_id).alias("run_id"), F.lit(f"{stage}.json").alias("file_name"),
                                          F.lit(now.replace(tzinfo=None)).cast("timestamp_ntz").alias("written_at"),
                                          body.alias("body")))
    stage_rows = rows[0]
    for r in rows[1:]:
        stage_rows = stage_rows.unionByName(r)
    R.write_stage_records(stage_rows, f"{root}/stage_records")
    stored = spark.read.parquet(f"{root}/stage_records").select("run_id", "file_name", "written_at", "body")
    rendered = R.render_reports(stored, fail_on_violation=False)
    tables = {"class_report": report, "stage_audit": R.audit_all(stored), "report": rendered}
    return _write_all(spark, root, tables)
