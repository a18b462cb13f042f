"""Stream jobs over the tables: each runs its checkpointed query until the table is read.

A table is watched like a landing folder, so new part files that land in it are taken up
when the job runs again on the same checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from arenaflow.config import job_dir
from arenaflow.functions.fights import zero_if_null
from arenaflow.plans import watermarks
from arenaflow.plans.custom_jobs import mean_skill_logic
from arenaflow.plans.ingest_jobs import INGESTED_COLUMNS, read_ingested
from arenaflow.schemas import CHARACTER_SCHEMA, FIGHT_LINE_SCHEMA, LANDED_FIGHT_SCHEMA, TABLE_SCHEMAS, WORD_EVENT_SCHEMA
from arenaflow.sinks.files import read_windowed_lines, replace_windowed_lines
from arenaflow.sources.tables import read_table
from arenaflow.streaming import fight_jobs, jobs
from arenaflow.streaming.accumulators import current_figures, start_accumulator
from arenaflow.streaming.arrival_windows import WindowJob, start_window_jobs, window_lines
from arenaflow.streaming.event_time import closed_windows, open_windows, start_event_time_job
from arenaflow.streaming.sources import watch_table


def stream_ingest_fight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed lines with the streaming job and read the typed table back."""
    run = job_dir(spark, "stream_ingest_fight_lines")
    lines = watch_table(spark, data_dir, "fight_lines", FIGHT_LINE_SCHEMA)
    jobs.start_ingest(lines, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return read_ingested(spark, f"{run}/out").select(*INGESTED_COLUMNS)


def _lines(rows: DataFrame, job: WindowJob) -> DataFrame:
    """Drain a stream through one job and read its windows back."""
    spark = rows.sparkSession
    run = job_dir(spark, f"{job.name}_stream")
    start_window_jobs(rows, [job], run).awaitTermination()
    return window_lines(spark, run, job.name)


def _fights(spark: SparkSession, data_dir: str) -> DataFrame:
    return watch_table(spark, data_dir, "fights", LANDED_FIGHT_SCHEMA)


def raw_fight_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landed lines with the streaming job and read the windows back."""
    return _lines(watch_table(spark, data_dir, "fight_lines", FIGHT_LINE_SCHEMA), fight_jobs.raw_archive())


def windowed_stream_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-group the streamed fights and roster per 5 s arrival window and character.

    The roster has no arrival time; it counts as landed with the first fights.
    """
    run = job_dir(spark, "windowed_stream_cogroup")
    first = read_table(spark, data_dir, "fights").agg(F.min("arrived_at")).first()[0]
    roster = read_table(spark, data_dir, "characters").withColumn("arrived_at", F.lit(first).cast("timestamp"))
    roster.write.parquet(f"{run}/characters.parquet")
    landed = StructType([*CHARACTER_SCHEMA.fields, StructField("arrived_at", TimestampType())])
    rows = fight_jobs.cogroup_rows(_fights(spark, data_dir), watch_table(spark, run, "characters", landed))
    return fight_jobs.cogroup_result(_lines(rows, fight_jobs.character_cogroup()))


def odd_opponent_fights_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odd-opponent fights streamed from the fights table, JSON per 10 s arrival window."""
    return fight_jobs.fight_result(_lines(_fights(spark, data_dir), fight_jobs.odd_opponent_fights()))


def union_fights_twice_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two branches of one stream, unioned, JSON per 5 s arrival window."""
    return fight_jobs.fight_result(_lines(_fights(spark, data_dir), fight_jobs.union_fights_twice()))


def top_skill_band_fights_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-band fights streamed from the fights table, JSON per 5 s arrival window."""
    return fight_jobs.fight_result(_lines(_fights(spark, data_dir), fight_jobs.top_skill_band_fights()))


def window_score_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score totals per 10 s arrival window from the streamed fights table, one bare number per window."""
    lines = _lines(_fights(spark, data_dir), fight_jobs.window_score_totals())
    return lines.select("window_start", F.col("value").cast("double").alias("total"))


def player_mean_skill_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id | mean`` lines per 5 s arrival window from the streamed fights table."""
    lines = _lines(_fights(spark, data_dir), fight_jobs.player_mean_skill())
    return fight_jobs.keyed_result(lines, "mean_skill", "double")


def opponent_lists_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id | opponents`` lines per 10 s window (from 5 s arrival groups) from the streamed fights table."""
    fights = _fights(spark, data_dir).select("arrived_at", "player1Id", "player2Id")
    lines = _lines(fights, fight_jobs.opponent_lists())
    parts = fight_jobs.keyed_result(lines, "opponents", "string")
    return parts.withColumn("line", F.concat_ws(" | ", "player1Id", "opponents"))


def enrich_fights_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched fights per 5 s arrival window from the streamed fights table, JSON lines per window."""
    job = fight_jobs.enrich_fights(read_table(spark, data_dir, "characters"))
    return fight_jobs.fight_result(_lines(_fights(spark, data_dir).drop("source_file"), job))


def live_fight_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven windowed fight jobs live from the landed text lines; every line they wrote."""
    run = job_dir(spark, "live_fight_outputs")
    lines = watch_table(spark, data_dir, "fight_lines", FIGHT_LINE_SCHEMA)
    fight_jobs.start_live_outputs(lines, read_table(spark, data_dir, "characters"), run).awaitTermination()
    return fight_jobs.live_result(spark, run)


def _event_time(spark: SparkSession, data_dir: str, table: str, job: watermarks.EventTimeJob) -> DataFrame:
    """Drain a table through an event-time job; all its windows, as input has ended."""
    run = job_dir(spark, f"{job.name}_stream")
    start_event_time_job(watch_table(spark, data_dir, table, TABLE_SCHEMAS[table]), job, run).awaitTermination()
    like = spark.createDataFrame([], TABLE_SCHEMAS[table])
    return closed_windows(like, job, run).unionByName(open_windows(like, job, run))


def watermarked_score_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed score totals per 10 s end-time window; fights whose window had closed are dropped."""
    return _event_time(spark, data_dir, "fights", watermarks.score_totals_job())


def watermarked_player_mean_skill_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed mean player-1 skill per 5 s end-time window and player 1, late fights dropped."""
    return _event_time(spark, data_dir, "fights", watermarks.mean_skill_job())


def watermarked_opponent_lists_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed opponent lists per 5 s end-time window and player 1, late fights dropped."""
    return _event_time(spark, data_dir, "fights", watermarks.opponent_lists_job())


def dedupe_fights_by_end_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed first row per 5 s end-time window and fight id, late fights dropped."""
    return _event_time(spark, data_dir, "fights", watermarks.dedupe_job())


def word_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed count of each exact word per 30 s event-time window, late words dropped."""
    counts = _event_time(spark, data_dir, "word_events", watermarks.word_counts_job())
    return counts.select("window_start", "value", "n")


def word_windows_stream(spark: SparkSession, data_dir: str, seconds: int = watermarks.WORD_SECONDS) -> DataFrame:
    """Streamed words per 30 s event-time window; each window's words are one file in its own folder."""
    run, job = job_dir(spark, "word_windows_stream"), watermarks.word_rows_job(seconds)

    def emit(rows: DataFrame) -> None:
        replace_windowed_lines(rows, f"{run}/files", "value", 1)

    words = watch_table(spark, data_dir, "word_events", WORD_EVENT_SCHEMA)
    start_event_time_job(words, job, run, emit=emit).awaitTermination()
    emit(open_windows(spark.createDataFrame([], WORD_EVENT_SCHEMA), job, run))
    end = F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")
    return read_windowed_lines(spark, f"{run}/files").select("window_start", end.alias("window_end"), "value")


def live_player_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player 1's fights and mean skill over all time, kept current by a Python accumulator."""
    run = job_dir(spark, "live_player_skill")
    fights = _fights(spark, data_dir).select(zero_if_null("player1Id").cast("int").alias("player1Id"), "player1SkillRate")
    kind = "n_fights bigint, mean_skill double"
    start_accumulator(fights, ["player1Id"], mean_skill_logic(), kind, run).awaitTermination()
    return current_figures(spark, ["player1Id"], run)
