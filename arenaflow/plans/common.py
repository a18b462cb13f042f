"""Shared pieces of the jobs: table access, arrival windows and read-backs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.functions.render import fight_json
from arenaflow.operators.windows import flatten_window, with_window
from arenaflow.schemas import FIGHT_FIELDS, FIGHT_SCHEMA
from arenaflow.sinks.files import WINDOW_DIR, shard_counts, write_windowed_lines
from arenaflow.sources.tables import read_table

# Output columns of per-window fight jobs.
WINDOWED_FIGHT_COLUMNS = ["window_start", *FIGHT_FIELDS]

# What makes one landed fight row distinct (used to spread rows over shards).
LANDED_IDENTITY = [*FIGHT_FIELDS, "source_file", "arrived_at"]


def fights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fights")


def characters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "characters")


def arrival_windows(df: DataFrame, seconds: int) -> DataFrame:
    """Window rows by when their file arrived (``arrived_at``), as the file jobs do."""
    return with_window(df, "arrived_at", seconds)


def flat_fights(df: DataFrame) -> DataFrame:
    """``window_start`` plus the ten fight columns, from a frame with a window struct."""
    return flatten_window(df).select(*WINDOWED_FIGHT_COLUMNS)


def arrival_shards(source: DataFrame, seconds: int, shards: int, factor: int = 1) -> DataFrame:
    """Shards per arrival window, sized from the source rows in each window.

    Counts come from a scan of the arrival column alone; they bound the rows any
    filter or dedupe of ``source`` leaves (``factor`` scales them, e.g. 2 for a
    self-union).
    """
    rows = arrival_windows(source.select("arrived_at"), seconds).groupBy(F.col("window.start").alias("window_start")).agg(
        (F.count(F.lit(1)) * F.lit(factor)).alias("rows")
    )
    return shard_counts(rows, shards)


def write_fight_json_windows(df: DataFrame, path: str, shards: int = 3, identity=None, per_window=None) -> None:
    """Write each window's fights as compact JSON lines (nulls omitted), at most ``shards`` files."""
    ident = identity or [c for c in LANDED_IDENTITY if c in df.columns]
    write_windowed_lines(df, path, fight_json(), shards, ident, per_window=per_window)


def read_fight_json_windows(spark: SparkSession, path: str) -> DataFrame:
    """Read per-window fight JSON lines back as ``window_start`` plus the fight columns."""
    schema = T.StructType(FIGHT_SCHEMA.fields + [T.StructField(WINDOW_DIR, T.LongType())])
    df = spark.read.schema(schema).json(path)
    return df.select(F.timestamp_millis(WINDOW_DIR).alias("window_start"), *FIGHT_FIELDS)


def read_fight_json(spark: SparkSession, path: str, partition: str | None = None) -> DataFrame:
    """Read fight JSON lines (optionally with one integer partition column) back."""
    fields = list(FIGHT_SCHEMA.fields)
    if partition:
        fields.append(T.StructField(partition, T.IntegerType()))
    df = spark.read.schema(T.StructType(fields)).json(path)
    return df.select(*([partition] if partition else []), *FIGHT_FIELDS)
