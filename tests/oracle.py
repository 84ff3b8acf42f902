"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("trips", "test_predictions", "run_log", "stage_records")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and isinstance(b, float) and (math.isinf(a) or math.isinf(b)):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(r[c]) for c in df.columns) for r in df.collect()]


def rows_of_duck(con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    data = res.fetchall()
    return cols, [tuple(_norm(x) for x in r) for r in data]


def assert_matches(spark_df, folder: str, sql: str, rel: float = 1e-7, abs_: float = 1e-9, sort_cols=None):
    con = duck(folder)
    cols, expected = rows_of_duck(con, sql)
    assert list(spark_df.columns) == cols, f"columns differ: {spark_df.columns} vs {cols}"
    got = rows_of_spark(spark_df)
    assert len(got) == len(expected), f"row count {len(got)} vs {len(expected)}"
    idx = [cols.index(c) for c in sort_cols] if sort_cols else None

    def k(r):
        return _key([r[i] for i in idx]) if idx else _key(r)

    got_s, exp_s = sorted(got, key=k), sorted(expected, key=k)
    for g, e in zip(got_s, exp_s):
        assert len(g) == len(e)
        for c, a, b in zip(cols, g, e):
            assert _close(a, b, rel, abs_), f"column {c}: spark {a!r} vs duckdb {b!r} in rows {g} / {e}"
