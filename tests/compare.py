"""Bag-of-rows comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["fights", "fight_lines", "characters", "text_lines", "keyed_lines", "word_events"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        ts = v.tz_convert("UTC") if v.tzinfo else v.tz_localize("UTC")
        return int(ts.value // 1000)
    if isinstance(v, dt.datetime):
        ts = v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
        return int(round(ts.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm_value(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm_value(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    return v


def _rows(values: list[list]) -> list[tuple]:
    return [tuple(_norm_value(v) for v in row) for row in values]


def _sort_key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else (str(x) if x is not None else "")) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """Compare column names and the bag of rows; return (equal, explanation)."""
    spark_rows = _rows([list(r) for r in spark_df.collect()])
    duck = con.execute(sql)
    duck_cols = [d[0] for d in duck.description]
    duck_rows = _rows([list(r) for r in duck.fetchall()])
    if list(spark_df.columns) != duck_cols:
        return False, f"columns differ: {spark_df.columns} vs {duck_cols}"
    if len(spark_rows) != len(duck_rows):
        return False, f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}"
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(duck_rows, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not _close(x, y):
            return False, f"row {i} differs:\n spark  {x}\n duckdb {y}"
    return True, f"{len(a)} rows equal"
