"""Daily and whole-table reports over fights.

Each report aggregates first and joins the roster names afterwards, so the name
join sees one row per group instead of one per fight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.functions.fights import fight_score, utc_day, zero_if_null
from arenaflow.operators.joins import name_lookup, with_name
from arenaflow.operators.routing import skill_bands
from arenaflow.operators.sides import side_rates
from arenaflow.plans.common import characters, fights


def _timed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("endTimestamp").isNotNull())


def character_mean_skill_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and character: sides played and their mean skill, with the roster name."""
    timed = _timed(fights(spark, data_dir)).withColumn("day", utc_day())
    per = side_rates(timed, keep=["day"]).groupBy("day", "characterId").agg(
        F.count(F.lit(1)).alias("sides"), F.avg("skillRate").alias("mean_skill")
    )
    named = with_name(per, name_lookup(characters(spark, data_dir)), "characterId", "name")
    return named.select("day", "characterId", "name", "sides", "mean_skill")


def player_score_totals_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and player 1: fights played and the sum of their scores."""
    timed = _timed(fights(spark, data_dir))
    return timed.groupBy(utc_day().alias("day"), zero_if_null("player1Id").cast("int").alias("player1Id")).agg(
        F.count(F.lit(1)).alias("n_fights"), F.sum(fight_score()).alias("total")
    )


def band_counts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and skill band of player 1: the number of fights (bad bands fail)."""
    banded = skill_bands(_timed(fights(spark, data_dir)))
    return banded.groupBy(utc_day().alias("day"), "band").agg(F.count(F.lit(1)).alias("n"))


def character_matchup_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordered (side-1, side-2) character pair: fights and mean score, with both names."""
    per = fights(spark, data_dir).groupBy(
        zero_if_null("player1CharacterId").cast("int").alias("player1CharacterId"),
        zero_if_null("player2CharacterId").cast("int").alias("player2CharacterId"),
    ).agg(F.count(F.lit(1)).alias("n_fights"), F.avg(fight_score()).alias("mean_score"))
    names = name_lookup(characters(spark, data_dir))
    named = with_name(with_name(per, names, "player1CharacterId", "name1"), names, "player2CharacterId", "name2")
    return named.select("player1CharacterId", "player2CharacterId", "name1", "name2", "n_fights", "mean_score")
