"""Jobs over landed fights, windowed by file arrival time.

Landed files carry the instant they arrived (``arrived_at``); these jobs put every
row in the tumbling window of that instant, as a file-watching job does. Each job
is split into a transform (frames in, frame out; works on batch and streaming
frames) and a runner of ``(spark, data_dir)`` that writes the job's output
folders and returns them read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.config import job_dir
from arenaflow.functions.fights import is_odd, skill_band
from arenaflow.functions.render import bare_number, keyed_line
from arenaflow.operators.aggregates import opponent_lists, player_mean_skill, score_totals
from arenaflow.operators.dedupe import one_row_per_key
from arenaflow.operators.joins import (
    cogroup_with_dimension,
    enrich_names,
    merge_named_sides,
    name_lookup,
    with_name,
)
from arenaflow.operators.routing import require_bands_in_range
from arenaflow.operators.sides import fight_sides
from arenaflow.operators.windows import flatten_window, rewindow
from arenaflow.plans.common import (
    WINDOWED_FIGHT_COLUMNS,
    arrival_shards,
    arrival_windows,
    characters,
    fights,
    flat_fights,
    read_fight_json_windows,
    write_fight_json_windows,
)
from arenaflow.schemas import FIGHT_FIELDS
from arenaflow.sinks.files import read_windowed_lines, write_windowed_lines
from arenaflow.sources.tables import read_table

# Window sizes and shard count used by the arrival-time jobs.
ARCHIVE_SECONDS = 10
FILTER_SECONDS = 10
GROUP_SECONDS = 5
REGROUP_SECONDS = 10
TOTAL_SECONDS = 10
SHARDS = 3


# ---------------------------------------------------------------- raw archive

def raw_archive_lines(lines: DataFrame, seconds: int = ARCHIVE_SECONDS) -> DataFrame:
    """``window_start, value`` for every landed line, unparsed and unfiltered."""
    return flatten_window(arrival_windows(lines, seconds)).select("window_start", "value", "source_file", "line_no")


def raw_fight_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive landed fight lines per 10 s arrival window, at most three shards each."""
    lines = read_table(spark, data_dir, "fight_lines")
    out = job_dir(spark, "raw_fight_archive")
    write_windowed_lines(
        raw_archive_lines(lines), out, "value", SHARDS, ["source_file", "line_no"],
        per_window=arrival_shards(lines, ARCHIVE_SECONDS, SHARDS),
    )
    return read_windowed_lines(spark, out)


# ---------------------------------------------------------------- filters

def odd_opponent_windows(df: DataFrame, seconds: int = FILTER_SECONDS) -> DataFrame:
    """Fights whose player 2 id is odd, per arrival window (all columns kept)."""
    return flatten_window(arrival_windows(df.filter(is_odd("player2Id")), seconds))


def odd_opponent_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep odd-opponent fights and write them as JSON lines per 10 s arrival window."""
    out = job_dir(spark, "odd_opponent_fights")
    source = fights(spark, data_dir)
    per_window = arrival_shards(source, FILTER_SECONDS, SHARDS)
    write_fight_json_windows(odd_opponent_windows(source), out, SHARDS, per_window=per_window)
    return read_fight_json_windows(spark, out)


def top_band_windows(df: DataFrame, seconds: int = GROUP_SECONDS, bands: int = 5) -> DataFrame:
    """Fights in the top skill band of player 1, per arrival window; bad bands fail."""
    checked = require_bands_in_range(df, bands)
    return flatten_window(arrival_windows(checked.filter(skill_band(bands=bands) == bands - 1), seconds))


def top_skill_band_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band fights by player 1's skill and write the top band per 5 s arrival window."""
    out = job_dir(spark, "top_skill_band_fights")
    source = fights(spark, data_dir)
    per_window = arrival_shards(source, GROUP_SECONDS, SHARDS)
    write_fight_json_windows(top_band_windows(source), out, SHARDS, per_window=per_window)
    return read_fight_json_windows(spark, out)


def union_twice_windows(df: DataFrame, seconds: int = GROUP_SECONDS) -> DataFrame:
    """Bag union of two branches of one source, per arrival window: every row twice."""
    a = flatten_window(arrival_windows(df, seconds))
    b = flatten_window(arrival_windows(df, seconds))
    return a.unionByName(b)


def union_fights_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union two branches of the fight source without deduplication; JSON per 5 s window."""
    out = job_dir(spark, "union_fights_twice")
    source = fights(spark, data_dir)
    per_window = arrival_shards(source, GROUP_SECONDS, SHARDS, factor=2)
    write_fight_json_windows(union_twice_windows(source), out, SHARDS, per_window=per_window)
    return read_fight_json_windows(spark, out)


# ---------------------------------------------------------------- aggregates

def opponent_list_lines(df: DataFrame, seconds: int = GROUP_SECONDS, regroup_seconds: int = REGROUP_SECONDS) -> DataFrame:
    """Per 5 s window and player 1 the sorted opponents, moved into 10 s windows unmerged."""
    lists = flatten_window(opponent_lists(arrival_windows(df, seconds), ["window"]))
    moved = rewindow(lists, regroup_seconds)
    return moved.withColumn("line", keyed_line("player1Id", "opponents"))


def opponent_lists_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``id | opponents`` lines per 10 s window; return them read back and parsed."""
    out = job_dir(spark, "opponent_lists")
    source = fights(spark, data_dir)
    lines = opponent_list_lines(source)
    per_window = arrival_shards(source, REGROUP_SECONDS, SHARDS)
    write_windowed_lines(lines, out, "line", SHARDS, ["line", "player1Id"], per_window=per_window)
    back = read_windowed_lines(spark, out)
    parts = F.split(F.col("value"), r" \| ", 2)
    return back.select(
        "window_start",
        parts.getItem(0).cast("int").alias("player1Id"),
        parts.getItem(1).alias("opponents"),
        F.col("value").alias("line"),
    )


def window_score_total_rows(df: DataFrame, seconds: int = TOTAL_SECONDS) -> DataFrame:
    """Sum of fight scores per arrival window; windows without rows give no row."""
    return flatten_window(score_totals(arrival_windows(df, seconds), ["window"]))


def window_score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each 10 s window's total as one bare number line; return them read back."""
    out = job_dir(spark, "window_score_totals")
    totals = window_score_total_rows(fights(spark, data_dir))
    write_windowed_lines(totals, out, bare_number("total"), 1)
    return read_windowed_lines(spark, out).select("window_start", F.col("value").cast("double").alias("total"))


def player_mean_skill_rows(df: DataFrame, seconds: int = GROUP_SECONDS) -> DataFrame:
    """Mean player-1 skill per arrival window and player 1."""
    return flatten_window(player_mean_skill(arrival_windows(df, seconds), ["window"]))


def player_mean_skill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``id | mean`` lines per 5 s window; return them read back and parsed."""
    out = job_dir(spark, "player_mean_skill")
    source = fights(spark, data_dir)
    rows = player_mean_skill_rows(source)
    per_window = arrival_shards(source, GROUP_SECONDS, SHARDS)
    write_windowed_lines(rows, out, keyed_line("player1Id", "mean_skill"), SHARDS, ["player1Id"], per_window=per_window)
    parts = F.split(F.col("value"), r" \| ", 2)
    return read_windowed_lines(spark, out).select(
        "window_start",
        parts.getItem(0).cast("int").alias("player1Id"),
        parts.getItem(1).cast("double").alias("mean_skill"),
    )


# ---------------------------------------------------------------- dedupe and enrichment

def dedupe_windows(df: DataFrame, seconds: int = GROUP_SECONDS) -> DataFrame:
    """One whole row per arrival window and fight id (the smallest, deterministically)."""
    return flatten_window(one_row_per_key(arrival_windows(df, seconds), ["window", "fightUUID"]))


def dedupe_fights_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated deliveries of a fight within each 5 s arrival window."""
    return dedupe_windows(fights(spark, data_dir)).select(*WINDOWED_FIGHT_COLUMNS)


def enrich_windows(df: DataFrame, roster: DataFrame, seconds: int = GROUP_SECONDS) -> DataFrame:
    """One row per arrival window and fight, both character names from the roster.

    Deduplicates first (a shuffle by window and fight id), then joins the roster
    names twice; the roster is broadcast when its size is bounded. Unknown or null
    ids get ``""``.
    """
    deduped = one_row_per_key(arrival_windows(df, seconds), ["window", "fightUUID"])
    return flat_fights(enrich_names(deduped, name_lookup(roster)))


def enrich_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name both characters of each fight per 5 s arrival window; write JSON lines."""
    out = job_dir(spark, "enrich_fights")
    source = fights(spark, data_dir)
    enriched = enrich_windows(source, characters(spark, data_dir))
    per_window = arrival_shards(source, GROUP_SECONDS, SHARDS)
    write_fight_json_windows(enriched, out, SHARDS, FIGHT_FIELDS, per_window=per_window)
    return read_fight_json_windows(spark, out)


def enriched_top_band_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched fights whose player-1 skill is in the top band (checked on every row)."""
    checked = require_bands_in_range(fights(spark, data_dir))
    enriched = enrich_windows(checked, characters(spark, data_dir))
    return enriched.filter(skill_band() == 4)


def enriched_odd_opponent_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched fights whose player 2 id is odd."""
    enriched = enrich_windows(fights(spark, data_dir), characters(spark, data_dir))
    return enriched.filter(is_odd("player2Id"))


# ---------------------------------------------------------------- sides, co-group, merge

def character_cogroup_rows(df: DataFrame, roster: DataFrame, seconds: int = GROUP_SECONDS) -> DataFrame:
    """Per arrival window and character id: the sides that played it and its roster rows."""
    sides = fight_sides(arrival_windows(df, seconds), keep=["window", "fightUUID"])
    grouped = cogroup_with_dimension(
        sides,
        roster,
        group_keys=["window", "characterId"],
        left_key="characterId",
        dim_key="id",
        left_payload=["side", "fightUUID"],
        dim_payload=["id", "power", "name"],
        left_name="sides",
        dim_name="characters",
    )
    return flatten_window(grouped)


def character_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-group fight sides and roster rows per 5 s arrival window and character id."""
    return character_cogroup_rows(fights(spark, data_dir), characters(spark, data_dir))


def named_side_rows(df: DataFrame, roster: DataFrame, seconds: int = GROUP_SECONDS, carry=None) -> DataFrame:
    """Two rows per fight, each with its side's character name (``""`` when unknown)."""
    keep = ["window", *(carry or ["fightUUID"])]
    sides = fight_sides(arrival_windows(df, seconds), keep=keep)
    return with_name(sides, name_lookup(roster), "rawCharacterId", "characterName")


def name_fight_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name each side of each fight per 5 s arrival window."""
    named = named_side_rows(fights(spark, data_dir), characters(spark, data_dir))
    return flatten_window(named).select("window_start", "fightUUID", "side", "characterId", "characterName")


def merge_fight_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge named sides back into one fight row per 5 s arrival window."""
    named = named_side_rows(fights(spark, data_dir), characters(spark, data_dir), carry=FIGHT_FIELDS)
    merged = merge_named_sides(named, ["window", "fightUUID"])
    return flatten_window(merged).select(*WINDOWED_FIGHT_COLUMNS)



def character_plays_per_window(spark: SparkSession, data_dir: str, seconds: int = GROUP_SECONDS) -> DataFrame:
    """Per 5 s arrival window and character: how often it was played (either side), with its name.

    A mergeable count over the two per-side rows of each fight (a popular character
    is combined map-side), then the roster name joined by broadcast.
    """
    sides = fight_sides(arrival_windows(fights(spark, data_dir), seconds), keep=["window"])
    plays = sides.groupBy("window", "characterId").agg(F.count(F.lit(1)).alias("plays"))
    named = with_name(plays, name_lookup(characters(spark, data_dir)), "characterId", "name")
    return flatten_window(named).select("window_start", "characterId", "name", "plays")
