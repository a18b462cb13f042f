"""Export jobs for plain text lines.

Lines are written exactly: leading and trailing spaces, tabs, empty lines and
non-ASCII text survive the round trip. Each job returns the written folder read
back, so its result is what a downstream reader would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenaflow.config import job_dir
from arenaflow.sinks.files import write_lines, write_lines_sharded
from arenaflow.sources.tables import drop_keys, read_table, read_text_lines

# Shard count of the sharded export.
EXPORT_SHARDS = 3


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every row of ``text_lines`` as one line; return the lines read back."""
    out = job_dir(spark, "export_lines")
    write_lines(read_table(spark, data_dir, "text_lines"), out)
    return read_text_lines(spark, out)


def export_lines_sharded(spark: SparkSession, data_dir: str, shards: int = EXPORT_SHARDS) -> DataFrame:
    """Write ``text_lines`` as exactly ``shards`` files; return the lines read back."""
    out = job_dir(spark, "export_lines_sharded")
    write_lines_sharded(read_table(spark, data_dir, "text_lines"), out, shards)
    return read_text_lines(spark, out)


def export_keyed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the keys of ``keyed_lines`` and write one value line per entry; read back."""
    out = job_dir(spark, "export_keyed_values")
    write_lines(drop_keys(read_table(spark, data_dir, "keyed_lines")), out)
    return read_text_lines(spark, out)
