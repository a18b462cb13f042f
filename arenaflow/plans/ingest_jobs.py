"""Batch ingest of landed fight lines: typed table plus quarantine, one parse.

Both outputs come from a single pass: lines are parsed once and written as one
Parquet folder partitioned by ``status`` (``good`` or ``rejected``). Readers
select one partition, which Spark prunes to that folder alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.config import job_dir
from arenaflow.schemas import FIGHT_FIELDS, INGESTED_FIGHT_SCHEMA
from arenaflow.sources.ingest import fail_on_bad_lines, ingest_status, parse_fight_lines, rejected_lines
from arenaflow.sources.tables import read_table

INGESTED_COLUMNS = [*FIGHT_FIELDS, "source_file", "line_no", "arrived_at"]
QUARANTINE_COLUMNS = ["source_file", "line_no", "arrived_at", "value", "reason"]


_STORED = T.StructType([*INGESTED_FIGHT_SCHEMA.fields, *(T.StructField(c, T.StringType()) for c in ("value", "reason", "status"))])


def write_ingest(lines: DataFrame, out: str, strict: bool = False) -> str:
    """Parse ``lines`` and write good rows and rejected lines under ``out``.

    In strict mode the job fails on the first rejected line instead.
    """
    parsed = parse_fight_lines(lines)
    if strict:
        parsed = fail_on_bad_lines(parsed)
    ingest_status(parsed).write.mode("errorifexists").partitionBy("status").parquet(out)
    return out


def read_ingested(spark: SparkSession, out: str) -> DataFrame:
    """The typed fight table written by an ingest run."""
    return spark.read.schema(_STORED).parquet(out).filter(F.col("status") == "good").select(*INGESTED_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The rejected lines written by an ingest run, with their reasons."""
    return spark.read.schema(_STORED).parquet(out).filter(F.col("status") == "rejected").select(*QUARANTINE_COLUMNS)


def _ingest(spark: SparkSession, data_dir: str) -> str:
    out = job_dir(spark, "ingest_fight_lines")
    return write_ingest(read_table(spark, data_dir, "fight_lines"), out)


def ingest_fight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed fight lines into the typed fight table (bad lines quarantined)."""
    return read_ingested(spark, _ingest(spark, data_dir))


def quarantine_fight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed fight lines the ingest job rejects, with file, line number and text."""
    return read_quarantine(spark, _ingest(spark, data_dir))


def repair_quarantine(spark: SparkSession, ingested: str, repaired: str) -> str:
    """Read the rejected lines of an ingest run again, taking numbers by value, into a folder of their own.

    The new folder holds every rejected line once, as a fight or as a line that stays rejected.
    From then on it stands in for the old quarantine: ``repaired_fights`` and
    ``remaining_quarantine`` read from it. The large table of good fights isn't written again,
    and a repair that stops halfway leaves both tables as they were.
    """
    rejected = read_quarantine(spark, ingested).drop("reason")
    parsed = parse_fight_lines(rejected, any_spelling=True)
    ingest_status(parsed).write.mode("errorifexists").partitionBy("status").parquet(repaired)
    return repaired


def repaired_fights(spark: SparkSession, ingested: str, repaired: str) -> DataFrame:
    """The typed fight table with the repaired lines."""
    return read_ingested(spark, ingested).unionByName(read_ingested(spark, repaired))


def remaining_quarantine(spark: SparkSession, repaired: str) -> DataFrame:
    """The lines that stay rejected after a repair, with their reasons."""
    return read_quarantine(spark, repaired)


def repair_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fights recovered from landed lines that were rejected only for how a number is written."""
    return read_ingested(spark, repair_quarantine(spark, _ingest(spark, data_dir), job_dir(spark, "repair_quarantined_lines")))


def quarantine_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landed lines counted per file and reason, to see which writer sends what."""
    rejected = rejected_lines(parse_fight_lines(read_table(spark, data_dir, "fight_lines")))
    return rejected.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("n_lines"))
