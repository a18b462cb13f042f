"""File writers: plain lines, a fixed number of shards, and per-window folders.

Per-window output goes to ``<path>/window_start_ms=<epoch ms>/``. Within a window
a row's shard is a hash of its identity columns, and rows are shuffled by
(window, shard), so each shard is written by exactly one task: a window folder
holds at most ``shards`` files however many tasks produced its rows. The shard
count caps one window's write parallelism, so it is a parameter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.operators.joins import bounded_broadcast
from arenaflow.sinks.mounted import mounted, read_shards, write_gathered, write_shards

WINDOW_DIR = "window_start_ms"

# Rows per file before a window is split over more shards (up to the shard cap).
DEFAULT_ROWS_PER_FILE = 1_000_000


def write_lines(df: DataFrame, path: str, value: str | Column = "value") -> None:
    """One line per row; the number of files follows the frame's partitions."""
    v = F.col(value) if isinstance(value, str) else value
    df.select(v.alias("value")).write.mode("errorifexists").text(path)


def write_lines_sharded(df: DataFrame, path: str, shards: int, value: str | Column = "value") -> None:
    """Exactly ``shards`` files, spread evenly; some are empty if there are fewer rows.

    Round-robin repartitioning balances the files whatever the values; Spark sorts
    before it so a retried task reproduces its partition exactly.
    """
    v = F.col(value) if isinstance(value, str) else value
    lines = df.select(v.alias("value"))
    few = lines.take(100 * shards)
    if len(few) == 100 * shards:
        lines.repartition(shards).write.mode("errorifexists").text(path)
        return
    # Spark writes no file for an empty partition unless it is a job's only one.
    for i in range(shards):
        part = df.sparkSession.createDataFrame(few[i::shards], "value string").coalesce(1)
        part.write.mode("append" if i else "errorifexists").text(path)


def window_millis(start: str | Column = "window_start") -> Column:
    s = F.col(start) if isinstance(start, str) else start
    return F.unix_millis(s)


def shard_of(identity: Sequence[str | Column], shards: int) -> Column:
    """A row's shard: a hash of its identity columns, so equal rows share a shard."""
    cols = [F.col(c) if isinstance(c, str) else c for c in identity]
    return F.pmod(F.xxhash64(*cols), F.lit(shards))


def shard_counts(
    window_rows: DataFrame,
    shards: int,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
    start: str = "window_start",
    rows: str = "rows",
) -> DataFrame:
    """Shards per window: ``ceil(rows / rows_per_file)`` within ``1..shards``.

    ``window_rows`` holds one row per window with a row count (an upper bound is
    enough, such as the input rows before a filter). Small windows then write one
    file instead of ``shards`` tiny ones; large windows still spread over all shards.
    """
    n = F.least(F.lit(shards), F.greatest(F.lit(1), F.ceil(F.col(rows) / F.lit(rows_per_file))))
    return window_rows.select(window_millis(start).cast("string").alias(WINDOW_DIR), n.cast("int").alias("_shards"))


def windowed_lines(
    df: DataFrame,
    value: str | Column,
    shards: int,
    identity: Sequence[str | Column] | None = None,
    start: str | Column = "window_start",
    per_window: DataFrame | None = None,
) -> DataFrame:
    """``window_start_ms, value`` laid out so each (window, shard) is one task."""
    out = _sharded(df, value, shards, identity, start, per_window)
    # An explicit partition count keeps the writers parallel: AQE would merge the
    # small partitions of a many-window, few-row output into a single writer.
    writers = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return out.repartition(writers, WINDOW_DIR, "_shard").drop("_shard")


def _sharded(
    df: DataFrame,
    value: str | Column,
    shards: int,
    identity: Sequence[str | Column] | None = None,
    start: str | Column = "window_start",
    per_window: DataFrame | None = None,
) -> DataFrame:
    """``window_start_ms, value, _shard``.

    ``per_window`` (from ``shard_counts``) lowers the shard count of small windows;
    it has one row per window and is broadcast when its size is bounded.
    """
    v = F.col(value) if isinstance(value, str) else value
    ident = list(identity) if identity is not None else [v]
    out = df.select(
        window_millis(start).cast("string").alias(WINDOW_DIR),
        v.alias("value"),
        F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in ident]).alias("_hash"),
    )
    if per_window is not None:
        out = out.join(bounded_broadcast(per_window), WINDOW_DIR, "left")
        n = F.coalesce(F.col("_shards"), F.lit(shards))
    else:
        n = F.lit(shards)
    return out.select(WINDOW_DIR, "value", F.pmod(F.col("_hash"), n).alias("_shard"))


def write_windowed_lines(
    df: DataFrame,
    path: str,
    value: str | Column,
    shards: int,
    identity: Sequence[str | Column] | None = None,
    start: str | Column = "window_start",
    per_window: DataFrame | None = None,
) -> None:
    """Write each window's lines to ``<path>/window_start_ms=<ms>/`` in at most ``shards`` files."""
    laid = windowed_lines(df, value, shards, identity, start, per_window)
    laid.write.mode("errorifexists").partitionBy(WINDOW_DIR).text(path)


def replace_windowed_lines(
    df: DataFrame,
    path: str,
    value: str | Column,
    shards: int,
    identity: Sequence[str | Column] | None = None,
    per_window: DataFrame | None = None,
) -> None:
    """Write the folders of the windows in ``df`` anew, whole; those of other windows stay as they are.

    A window's shard count must not fall from one call to the next.
    """
    if folder := mounted(path):
        v = F.col(value) if isinstance(value, str) else value
        rows = _sharded(df, F.coalesce(v, F.lit("")), shards, identity or [v], per_window=per_window)
        if shards > 1:
            # Each shard is named once more, so that one left without lines loses its old ones.
            if per_window is None:
                per_window = df.select(window_millis().cast("string").alias(WINDOW_DIR), F.lit(shards).alias("_shards")).distinct()
            shard = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1)).alias("_shard")
            rows = rows.unionByName(per_window.select(WINDOW_DIR, F.lit(None).cast("string").alias("value"), shard))
        write_shards(rows, folder, WINDOW_DIR, "_shard", "value")
        return
    laid = windowed_lines(df, value, shards, identity, per_window=per_window)
    writer = laid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(WINDOW_DIR).text(path)


def replace_window_files(df: DataFrame, path: str, value: str) -> None:
    """As ``replace_windowed_lines``, with one file per window.

    Rows that were dealt by ``window_start`` over as many partitions as a shuffle has don't move again.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(tasks, "window_start").sortWithinPartitions("window_start")
    rows = dealt.select(window_millis().alias(WINDOW_DIR), F.coalesce(value, F.lit("")).alias("value"))
    if folder := mounted(path):
        write_gathered(rows.select(WINDOW_DIR, F.lit(0).alias("_shard"), "value"), folder, WINDOW_DIR, "_shard", "value")
        return
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(WINDOW_DIR).text(path)


def write_partitioned_lines(df: DataFrame, path: str, partition: str, value: str | Column) -> None:
    """Write lines to one folder per value of ``partition`` (``<path>/<partition>=<v>/``)."""
    v = F.col(value) if isinstance(value, str) else value
    df.select(F.col(partition), v.alias("value")).write.mode("errorifexists").partitionBy(partition).text(path)


def read_windowed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read per-window lines back as ``window_start timestamp, value string``.

    The window comes from the folder name (partition discovery); only ``\n`` ends
    a line, so values keep trailing carriage returns.
    """
    if folder := mounted(path):
        rows = read_shards(spark, folder, WINDOW_DIR)
        return rows.select(F.timestamp_millis(WINDOW_DIR).alias("window_start"), "value")
    df = spark.read.option("lineSep", "\n").text(path)
    if WINDOW_DIR not in df.columns:
        # Nothing was written: no window folders, so no partition column to discover.
        return spark.createDataFrame([], "window_start timestamp, value string")
    return df.select(F.timestamp_millis(F.col(WINDOW_DIR).cast("long")).alias("window_start"), "value")
