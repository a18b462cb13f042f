"""Row-level fight jobs: sides, scores, bands, JSON export, roster checks.

None of these needs a window; most are a single narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.config import job_dir
from arenaflow.functions.fights import fight_score, zero_if_null
from arenaflow.functions.render import fight_json
from arenaflow.operators.custom import flat_map
from arenaflow.operators.joins import unknown_character_sides
from arenaflow.operators.routing import band_rule, route
from arenaflow.operators.sides import fight_sides
from arenaflow.operators.windows import flatten_window, with_end_time_window
from arenaflow.plans.common import characters, fights, read_fight_json
from arenaflow.schemas import FIGHT_FIELDS
from arenaflow.sinks.files import write_lines, write_partitioned_lines
from arenaflow.sources.roster import duplicate_character_ids, load_characters
from arenaflow.sources.tables import read_text_lines

SIDE_COLUMNS = ["side", "characterId", *FIGHT_FIELDS]
BAND_COLUMNS = ["band", *FIGHT_FIELDS]
BANDS = 5


def fight_sides_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per fight, one per side, keyed by the character that side played."""
    return fight_sides(fights(spark, data_dir), keep=FIGHT_FIELDS).select(*SIDE_COLUMNS)


def fight_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fight's score, the mean of both skill rates (null rates as 0)."""
    return fights(spark, data_dir).select("fightUUID", fight_score().alias("score"))


def _write_bands(spark: SparkSession, routed: DataFrame, job: str) -> DataFrame:
    out = job_dir(spark, job)
    write_partitioned_lines(routed, out, "band", fight_json())
    return read_fight_json(spark, out, partition="band").select(*BAND_COLUMNS)


def skill_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every fight to one of five skill bands and write each band to its own folder."""
    routed = route(fights(spark, data_dir), band_rule(bands=BANDS), BANDS, "band")
    return _write_bands(spark, routed, "skill_bands")


def side_rows(row: Column) -> Column:
    """Per-row rule emitting one row per side: ``(side, characterId)`` plus the fight."""
    carried = [row[f].alias(f) for f in FIGHT_FIELDS]
    return F.array(
        F.struct(F.lit(1).alias("side"), zero_if_null(row["player1CharacterId"]).alias("characterId"), *carried),
        F.struct(F.lit(2).alias("side"), zero_if_null(row["player2CharacterId"]).alias("characterId"), *carried),
    )


def custom_flat_map_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The caller-logic flat map, shown with a rule that emits one row per side."""
    return flat_map(fights(spark, data_dir).select(*FIGHT_FIELDS), side_rows).select(*SIDE_COLUMNS)


def custom_band_router(spark: SparkSession, data_dir: str, n: int = BANDS, rule: Column | None = None) -> DataFrame:
    """Route fights to ``n`` folders by a caller rule (default: the skill bands)."""
    routed = route(fights(spark, data_dir), rule if rule is not None else band_rule(bands=n), n, "band")
    return _write_bands(spark, routed, "custom_band_router")


def export_fights_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every fight as one compact JSON line (nulls omitted) and write them."""
    out = job_dir(spark, "export_fights_json")
    write_lines(fights(spark, data_dir), out, fight_json())
    return read_text_lines(spark, out).select(F.col("value").alias("json"))


def load_characters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster with exactly one row per id (smallest non-null name wins)."""
    return load_characters(characters(spark, data_dir))


def roster_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster ids that occur on more than one row, with their names."""
    return duplicate_character_ids(characters(spark, data_dir))


def unknown_character_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fight sides whose character id is null or missing from the roster."""
    sides = fight_sides(fights(spark, data_dir), keep=["fightUUID", "source_file"], null_as_zero=False)
    unknown = unknown_character_sides(sides, characters(spark, data_dir))
    return unknown.select("fightUUID", "source_file", "side", F.col("rawCharacterId").alias("characterId"))


def conflicting_fight_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fight ids that landed with two or more distinct contents.

    Two aggregates: distinct versions per id first (nulls group together), then
    per id. Both are mergeable, so repeats collapse before each shuffle.
    """
    version = [f for f in FIGHT_FIELDS if not f.endswith("CharacterName")]
    per_version = fights(spark, data_dir).groupBy(*version).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("arrived_at").alias("first"),
        F.max("arrived_at").alias("last"),
    )
    return (
        per_version.groupBy("fightUUID")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("n").alias("n_rows"),
            F.min("first").alias("first_arrived"),
            F.max("last").alias("last_arrived"),
        )
        .filter(F.col("versions") >= 2)
    )


def fight_end_time_windows(spark: SparkSession, data_dir: str, seconds: int = 30) -> DataFrame:
    """Each timed fight with the 30 s event-time window holding its end time."""
    w = flatten_window(with_end_time_window(fights(spark, data_dir), seconds), keep_end=True)
    return w.select("fightUUID", "endTimestamp", "source_file", "window_start", "window_end")
