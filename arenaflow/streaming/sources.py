"""Watched landing folders as streaming frames.

A landed file is read once, when the file source first lists it; its
modification time is the arrival time (``arrived_at``) and its path the
``source_file``. Writers must land files under a temporary name and rename them
into the watched folder, so a half-written file is never listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reader(spark: SparkSession, max_files_per_trigger: int | None):
    # The default skips files a week older than the newest one seen; a late file must count.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader


def watch_landed_lines(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, path_glob: str | None = None
) -> DataFrame:
    """Stream the lines of files landing in ``path``: ``source_file, line_no, arrived_at, value``.

    Each file is read whole (landed files are small, a few hundred lines) so every
    line keeps its 1-based number and its exact text, carriage returns included;
    only ``\\n`` separates lines and one trailing ``\\n`` ends the file.
    """
    reader = _reader(spark, max_files_per_trigger)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    # ``wholetext`` must go through ``text()``: its own default would override an option.
    files = reader.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("_content"),
    )
    body = F.regexp_replace(F.col("_content"), r"\n\z", "")
    lines = F.when(F.col("_content") == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    return files.select(
        "source_file",
        "arrived_at",
        F.posexplode(lines).alias("_pos", "value"),
    ).select("source_file", (F.col("_pos") + 1).cast("int").alias("line_no"), "arrived_at", "value")


def watch_table(
    spark: SparkSession, data_dir: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a Parquet table, be it one file or a folder that part files land in."""
    # The source wants a folder or a pattern; this pattern matches the table's name alone.
    return _reader(spark, max_files_per_trigger).schema(schema).parquet(f"{data_dir}/{name}.parque[t]")


def watch_json_lines(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream JSON-lines files with a fixed schema, plus ``source_file`` and ``arrived_at``.

    For a dimension such as the roster, whose lines are trusted. Fight lines go
    through the strict parser (``watch_landed_lines`` then ``parse_fight_lines``).
    """
    df = _reader(spark, max_files_per_trigger).schema(schema).json(path)
    return df.select(
        *schema.fieldNames(),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )
