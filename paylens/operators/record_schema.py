"""The closed schema of stage payloads, and where a payload departs from it."""

from __future__ import annotations

import json
import sys
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# The closed schema of each stage's data object when complete. A dict is an object with exactly
# these keys (OPTIONAL names those that may be missing), Items is a list, and a Number or a
# name of KINDS is a single value.
class Number(NamedTuple):
    whole: bool = False
    least: float | None = None
    most: float | None = None


class Items(NamedTuple):
    of: object
    least: int = 0


# Types by kind; a value of another type breaks the rule payload_type.
KINDS = {"text": str, "text or null": (str, type(None)), "flag": bool, "object": dict}
COUNT, SHARE, AMOUNT = Number(True, 0), Number(False, 0, 1), Number(False, 0)
SHAPE = {"rows": COUNT, "columns": COUNT}
TEXTS = Items("text")
FIGURES = Items({"title": "text", "path": "text", "alt": "text"})
PAYLOADS = {
    "run": {
        "project_name": "text", "report_title": "text", "run_id": "text", "source_revision": "text or null",
        "dataset": {"name": "text", "path": "text", "period_start": "text or null", "period_end": "text or null",
                    "shape": SHAPE},
        "target": {"name": "text", "problem_type": "text", "classes": TEXTS},
        "is_sample": "flag",
        "load_comparison": {"results": Items({"library": "text", "seconds": AMOUNT, "shape": SHAPE}, 2),
                            "shapes_match": "flag"}},
    "eda": {
        "numeric_feature_count": COUNT, "categorical_feature_count": COUNT, "missing_cell_count": COUNT,
        "duplicate_row_count": COUNT, "outlier_count": COUNT, "outlier_rules": TEXTS, "correlation_threshold": SHARE,
        "high_correlation_features": Items({"feature_a": "text", "feature_b": "text",
                                            "correlation": Number(False, -1, 1)}),
        "missing_by_column": Items({"column": "text", "count": COUNT, "ratio": SHARE}),
        "class_distribution": Items({"label": "text", "count": COUNT, "ratio": SHARE}, 1),
        "figures": FIGURES},
    "preprocessing": {
        "input_shape": SHAPE, "output_shape": SHAPE, "retention_ratio": SHARE, "removed_row_count": COUNT,
        "removed_column_count": COUNT, "imputed_features": TEXTS, "encoded_features": TEXTS,
        "filters": Items({"name": "text", "rule": "text", "before_rows": COUNT, "after_rows": COUNT,
                          "removed_rows": COUNT}),
        "selected_features": Items("text", 1), "excluded_features": TEXTS, "derived_features": TEXTS,
        "transformations": Items({"name": "text", "columns": TEXTS, "parameters": "object"})},
    "model": {
        "split": {"strategy": "text", "train_samples": COUNT, "validation_samples": COUNT, "test_samples": COUNT,
                  "random_seed": Number(True)},
        "model": {"id": "text", "name": "text", "library": "text", "parameters": "object", "training_seconds": AMOUNT,
                  "artifact_path": "text or null"}},
    "evaluation": {
        "model_id": "text",
        "metrics": {k: SHARE for k in ["accuracy", "macro_precision", "macro_recall", "macro_f1", "weighted_f1"]},
        "cross_validation": {"metric": "text", "mean": SHARE, "std": AMOUNT, "folds": Number(True, 2)},
        "class_metrics": Items({"label": "text", "precision": SHARE, "recall": SHARE, "f1": SHARE, "support": COUNT}, 1),
        "confusion_matrix": {"labels": TEXTS, "values": Items(Items(COUNT)), "figure_path": "text or null"},
        "figures": FIGURES},
}
OPTIONAL = {"is_sample", "load_comparison"}
NULLABLE = {"cross_validation"}


def problems(value: object, schema: object, path: str = "") -> list[tuple[str, str]]:
    """Departures of a JSON value from its part of the schema, as pairs of rule and path.

    Rules: payload_missing_key, payload_unknown_key, payload_type, payload_range (numbers) and
    payload_items (lists that are too short). 5.0 is a whole number; true is no number.
    """
    wrong_type = [("payload_type", path)]
    if isinstance(schema, str):
        return [] if isinstance(value, KINDS[schema]) else wrong_type
    if isinstance(schema, Number):
        if isinstance(value, bool) or not isinstance(value, (int, float)) or schema.whole and value != value // 1:
            return wrong_type
        fits = (schema.least is None or value >= schema.least) and (schema.most is None or value <= schema.most)
        return [] if fits else [("payload_range", path)]
    if isinstance(schema, Items):
        if not isinstance(value, list):
            return wrong_type
        short = [("payload_items", path)] if len(value) < schema.least else []
        return short + [found for i, item in enumerate(value) for found in problems(item, schema.of, f"{path}[{i}]")]
    if not isinstance(value, dict):
        return wrong_type
    head = f"{path}." if path else ""
    missing = [k for k in schema if k not in value and k not in OPTIONAL]
    unknown = sorted(k for k in value if k not in schema)
    out = [(rule, head + ",".join(keys)) for rule, keys in (("payload_missing_key", missing), ("payload_unknown_key", unknown)) if keys]
    for key, part in schema.items():
        if key in value and not (key in NULLABLE and value[key] is None):
            out += problems(value[key], part, head + key)
    return out


@F.pandas_udf(T.ArrayType(T.StructType().add("rule", "string").add("detail", "string")))
def payload_problems(stage: pd.Series, data: pd.Series) -> pd.Series:
    """The departures of each payload (JSON text) from the schema of its stage."""
    return pd.Series([[{"rule": rule, "detail": path} for rule, path in problems(json.loads(d), PAYLOADS[s])]
                      for s, d in zip(stage, data)], dtype=object)
