"""Replayable batch jobs windowed by each fight's own end time.

Arrival time plays no part, so late files still count and a rerun over the same
table gives the same windows. Rows without an end time have no window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenaflow.operators.aggregates import opponent_lists, player_mean_skill, score_totals
from arenaflow.operators.dedupe import one_row_per_key
from arenaflow.operators.joins import enrich_names, name_lookup
from arenaflow.operators.windows import flatten_window, with_end_time_window
from arenaflow.plans.common import WINDOWED_FIGHT_COLUMNS, characters, fights


def player_mean_skill_by_end_time(spark: SparkSession, data_dir: str, seconds: int = 5) -> DataFrame:
    """Mean player-1 skill per 5 s end-time window and player 1."""
    w = with_end_time_window(fights(spark, data_dir), seconds)
    return flatten_window(player_mean_skill(w, ["window"]))


def opponent_lists_by_end_time(spark: SparkSession, data_dir: str, seconds: int = 5) -> DataFrame:
    """Sorted opponents of each player 1 per 5 s end-time window."""
    w = with_end_time_window(fights(spark, data_dir), seconds)
    return flatten_window(opponent_lists(w, ["window"]))


def window_score_totals_by_end_time(spark: SparkSession, data_dir: str, seconds: int = 10) -> DataFrame:
    """Sum of fight scores per 10 s end-time window."""
    w = with_end_time_window(fights(spark, data_dir), seconds)
    return flatten_window(score_totals(w, ["window"]))


def enrich_fights_by_end_time(spark: SparkSession, data_dir: str, seconds: int = 5) -> DataFrame:
    """One named row per 5 s end-time window and fight id."""
    w = with_end_time_window(fights(spark, data_dir), seconds)
    deduped = one_row_per_key(w, ["window", "fightUUID"])
    enriched = enrich_names(deduped, name_lookup(characters(spark, data_dir)))
    return flatten_window(enriched).select(*WINDOWED_FIGHT_COLUMNS)
