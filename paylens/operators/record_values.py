"""Checks of the numbers and list items inside stage records, wherever they stand.

The structural audit knows the place of every key. This one goes by key names alone, so it
also covers numbers that a record nests in a new place.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.run_history import usable_files

# Runs in Python workers, which need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number rules by key: whole or not, least and most value.
COUNT = (True, 0, None)
RULES = {
    "rows": COUNT, "count": COUNT, "support": COUNT, "folds": (True, 2, None),
    **dict.fromkeys(["ratio", "retention_ratio", "correlation_threshold", "mean", "accuracy", "precision", "recall", "f1",
                     "macro_precision", "macro_recall", "macro_f1", "weighted_f1"], (False, 0, 1)),
    "correlation": (False, -1, 1),
    **dict.fromkeys(["seconds", "training_seconds", "std"], (False, 0, None)),
}
COUNT_ENDINGS = ("_count", "_rows", "_samples")
# Lists whose items are objects with exactly these keys.
ITEM_KEYS = {
    "filters": {"name", "rule", "before_rows", "after_rows", "removed_rows"},
    "class_metrics": {"label", "precision", "recall", "f1", "support"},
    "class_distribution": {"label", "count", "ratio"},
    "missing_by_column": {"column", "count", "ratio"},
    "high_correlation_features": {"feature_a", "feature_b", "correlation"},
}
FREE_FORM = "parameters"


def number_rule(key: str, siblings: dict) -> tuple | None:
    if key == "columns" and "rows" in siblings or key.endswith(COUNT_ENDINGS):
        return COUNT
    return RULES.get(key)


def keeps(value: object, rule: tuple) -> bool:
    """Whether a value is a number within the rule; 5.0 is whole, true and "5" are no numbers."""
    whole, least, most = rule
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return False
    return (not whole or value == value // 1) and value >= least and (most is None or value <= most)


def check_values(data: object) -> tuple[int, list[str], list[str]]:
    """Numbers checked, and the sorted paths of wrong numbers and of wrong list items."""
    checked, bad_values, bad_items = 0, [], []
    todo = [("", data)]
    while todo:
        path, value = todo.pop()
        if isinstance(value, list):
            todo += [(f"{path}[{i}]", item) for i, item in enumerate(value)]
        if not isinstance(value, dict):
            continue
        for key, part in value.items():
            if key == FREE_FORM:
                continue
            place = f"{path}.{key}" if path else key
            todo.append((place, part))
            rule = number_rule(key, value)
            numbers = [(place, part, rule)] if rule else []
            items = list(enumerate(part)) if isinstance(part, list) else []
            if key == "values":
                numbers += [(f"{place}[{i}][{j}]", x, COUNT) for i, row in items if isinstance(row, list) for j, x in enumerate(row)]
            checked += len(numbers)
            bad_values += [where for where, x, own in numbers if not keeps(x, own)]
            if key in ITEM_KEYS:
                bad_items += [f"{place}[{i}]" for i, x in items if not isinstance(x, dict) or set(x) != ITEM_KEYS[key]]
    return checked, sorted(bad_values), sorted(bad_items)


def audit_record_values(records: DataFrame) -> DataFrame:
    """Per complete record: numbers checked, and paths of wrong numbers and wrong list items."""
    @F.pandas_udf("n_checked bigint, bad_values array<string>, bad_items array<string>")
    def audit(data: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([check_values(json.loads(d) if d else None) for d in data],
                            columns=["n_checked", "bad_values", "bad_items"])

    data = F.to_json(F.try_variant_get(F.try_parse_json("body"), "$.data", "variant"))
    return usable_files(records).filter("usable").select("run_id", "stage", audit(data).alias("found")).select(
        "run_id", "stage", "found.*")
