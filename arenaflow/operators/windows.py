"""Tumbling time windows: epoch-aligned, half-open, one window per row.

Windows are explicit columns. ``with_window`` adds Spark's ``window`` struct,
which streaming aggregations need for watermark-based eviction; ``flatten_window``
turns it into ``window_start`` / ``window_end`` for output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.functions.fights import millis_to_timestamp


def duration(seconds: int) -> str:
    return f"{int(seconds)} seconds"


def window_of(time: Column | str, seconds: int) -> Column:
    """The tumbling window holding ``time``; a row on a boundary starts the later window."""
    t = F.col(time) if isinstance(time, str) else time
    return F.window(t, duration(seconds))


def with_window(df: DataFrame, time: Column | str, seconds: int, name: str = "window") -> DataFrame:
    """Add a ``window`` struct (start, end). Rows whose time is null get no window and drop out."""
    return df.withColumn(name, window_of(time, seconds))


def with_end_time_window(df: DataFrame, seconds: int, millis: str = "endTimestamp") -> DataFrame:
    """Window by a fight's own end time; rows without an end time are left out."""
    return with_window(df.filter(F.col(millis).isNotNull()), millis_to_timestamp(millis), seconds)


def flatten_window(df: DataFrame, name: str = "window", keep_end: bool = False) -> DataFrame:
    """Replace the window struct by ``window_start`` (and ``window_end``) columns, first."""
    cols = [F.col(f"{name}.start").alias("window_start")]
    if keep_end:
        cols.append(F.col(f"{name}.end").alias("window_end"))
    rest = [F.col(c) for c in df.columns if c != name]
    return df.select(*cols, *rest)


def rewindow(df: DataFrame, seconds: int, start: str = "window_start") -> DataFrame:
    """Move already-aggregated rows into larger windows without aggregating again.

    Each row goes to the window holding its old window's start, so a 5 s window
    lands in the 10 s window that contains it and two rows for one key may share a
    new window. (A window's end lies in the next window, so it is never used.)
    """
    return df.withColumn(start, window_of(start, seconds).start)
