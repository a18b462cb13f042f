"""Readers for the landed tables, always with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.schemas import TABLE_SCHEMAS, TEXT_LINE_SCHEMA


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its fixed schema (no inference).

    Parquet keeps column pruning and filter pushdown, so a job that selects two
    columns reads two columns.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def lines_table(spark: SparkSession, lines: list[str]) -> DataFrame:
    """A one-column ``value`` table from literal strings, kept exactly (spaces included)."""
    return spark.createDataFrame([(line,) for line in lines], TEXT_LINE_SCHEMA)


def keyed_lines_table(spark: SparkSession, mapping: dict[int, str]) -> DataFrame:
    """A ``key, value`` table with one row per map entry."""
    return spark.createDataFrame(list(mapping.items()), "key bigint, value string")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text folder as ``value``; a line keeps its spaces, tabs and carriage returns.

    Only ``\n`` ends a line (the writers' separator), so a value ending in ``\r``
    reads back unchanged.
    """
    return spark.read.option("lineSep", "\n").text(path)


def drop_keys(keyed: DataFrame, value: str = "value") -> DataFrame:
    """Keep only the value of each keyed row (one row per entry, repeats kept)."""
    return keyed.select(F.col(value).alias("value"))
