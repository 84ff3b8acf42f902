"""Readers and writers for the study's tables (Parquet and CSV)."""

from paylens.sources.tables import (
    normalise_nan,
    read_csv_as,
    read_run_log,
    read_stage_records,
    read_table,
    read_test_predictions,
    read_trips,
    scan_csv,
    write_csv,
    write_parquet,
)

__all__ = [
    "normalise_nan",
    "read_csv_as",
    "read_run_log",
    "read_stage_records",
    "read_table",
    "read_test_predictions",
    "read_trips",
    "scan_csv",
    "write_csv",
    "write_parquet",
]
