"""Jobs over everything that landed: the clean fight history, its players, and late or repeated files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.config import job_dir
from arenaflow.functions.fights import MILLIS_PER_DAY, fight_score, utc_day, zero_if_null
from arenaflow.operators.joins import name_lookup, with_name
from arenaflow.plans.common import characters, fights
from arenaflow.sources.ingest import good_fights, parse_fight_lines
from arenaflow.sources.tables import read_table

SETTLED_FIELDS = [
    "player1Id",
    "player2Id",
    "player1CharacterId",
    "player2CharacterId",
    "player1SkillRate",
    "player2SkillRate",
    "endTimestamp",
]
SESSION_BREAK_MILLIS = 30 * 60 * 1000


def settled_fights(landed: DataFrame) -> DataFrame:
    """One row per ``fightUUID``, each field settled by itself, with ``first_arrived``.

    A field takes the non-null value that first arrived latest (the largest on a tie), so a
    correction replaces older values and an old file sent again undoes nothing. Only fights
    that landed with several contents go through that choice.
    """
    versions = landed.groupBy("fightUUID", *SETTLED_FIELDS).agg(F.min("arrived_at").alias("arrived"))
    counted = versions.withColumn("versions", F.count(F.lit(1)).over(Window.partitionBy("fightUUID")))
    plain = counted.where("versions = 1").select("fightUUID", *SETTLED_FIELDS, F.col("arrived").alias("first_arrived"))

    since = {f: F.min("arrived").over(Window.partitionBy("fightUUID", f)).alias(f"{f}_since") for f in SETTLED_FIELDS}
    several = counted.where("versions > 1").select("fightUUID", "arrived", *SETTLED_FIELDS, *since.values())
    latest = [
        F.max(F.when(F.col(f).isNotNull(), F.struct(f"{f}_since", f)))[f].alias(f) for f in SETTLED_FIELDS
    ]
    settled = several.groupBy("fightUUID").agg(*latest, F.min("arrived").alias("first_arrived"))
    return plain.unionByName(settled)


def fight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean history of all landed fights, typed and text, divided by UTC day."""
    columns = ["fightUUID", *SETTLED_FIELDS, "arrived_at"]
    lines = parse_fight_lines(read_table(spark, data_dir, "fight_lines"), missing_as_zero=False)
    settled = settled_fights(fights(spark, data_dir).select(columns).unionByName(good_fights(lines).select(columns)))
    names = name_lookup(characters(spark, data_dir))
    for side in ("player1", "player2"):
        settled = with_name(settled, names, f"{side}CharacterId", f"{side}CharacterName")
    ids, rest = SETTLED_FIELDS[:4], SETTLED_FIELDS[4:]
    named = [*ids, "player1CharacterName", "player2CharacterName", *rest]
    history = settled.select(utc_day().alias("day"), "fightUUID", *named, "first_arrived")
    out = job_dir(spark, "fight_history")
    # Rebalancing gives each day few files and splits a day that is too large for one.
    history.hint("rebalance", "day").write.partitionBy("day").parquet(out)
    return spark.read.schema(history.schema).parquet(out).select(history.columns)


def profile_players(history: DataFrame, names: DataFrame) -> DataFrame:
    """One row per player on either side: activity, opponents, mean skill and favourite character."""

    def side(own: str, other: str, counts: Column) -> Column:
        return F.struct(
            F.col(f"{own}Id").alias("playerId"),
            F.col(f"{other}Id").alias("opponent"),
            F.col(f"{own}CharacterId").alias("characterId"),
            F.col(f"{own}SkillRate").alias("skill"),
            counts.alias("counts"),
        )

    # A fight against oneself has two sides but is one fight.
    with_self = F.col("player1Id").eqNullSafe(F.col("player2Id"))
    both = F.array(side("player1", "player2", F.lit(1)), side("player2", "player1", F.when(with_self, 0).otherwise(1)))
    sides = history.select("endTimestamp", F.inline(both)).where("playerId is not null")
    players = sides.groupBy("playerId").agg(
        F.sum("counts").alias("n_fights"),
        F.count_distinct(F.when(F.col("opponent") != F.col("playerId"), F.col("opponent"))).alias("n_opponents"),
        F.avg("skill").alias("mean_skill"),
        F.timestamp_millis(F.min("endTimestamp")).alias("first_fight"),
        F.timestamp_millis(F.max("endTimestamp")).alias("last_fight"),
    )
    played = sides.where("characterId is not null").groupBy("playerId", "characterId").agg(F.count(F.lit(1)).alias("n"))
    favourite = played.groupBy("playerId").agg(F.min(F.struct(-F.col("n"), "characterId"))["characterId"].alias("characterId"))
    named = with_name(players.join(favourite, "playerId", "left"), names, "characterId", "characterName")
    return named.select(
        "playerId", "n_fights", "n_opponents", "mean_skill", "characterId", "characterName", "first_fight", "last_fight"
    )


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every player over the clean fight history."""
    return profile_players(fight_history(spark, data_dir), name_lookup(characters(spark, data_dir)))


def player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player, the sessions between breaks of more than 30 minutes, with the fights in each.

    Fights in one half-hour slot always share a session, so only the ends of each slot are
    put in order: a player's slots are few, however many fights they hold.
    """
    players = F.explode(F.array_distinct(F.array("player1Id", "player2Id"))).alias("playerId")
    plays = (
        fights(spark, data_dir)
        .where("endTimestamp is not null")
        .select("fightUUID", "endTimestamp", F.floor(F.col("endTimestamp") / SESSION_BREAK_MILLIS).alias("slot"), players)
        .where("playerId is not null")
    )
    slots = plays.groupBy("playerId", "slot").agg(F.min("endTimestamp").alias("first"), F.max("endTimestamp").alias("last"))
    in_order = Window.partitionBy("playerId").orderBy("slot")
    rested = F.coalesce(F.col("first") - F.lag("last").over(in_order) > SESSION_BREAK_MILLIS, F.lit(True))
    started = slots.withColumn("opens", F.when(rested, F.col("first")))
    started = started.withColumn("start", F.last("opens", ignorenulls=True).over(in_order))
    fought = plays.select("playerId", "slot", "fightUUID").distinct()
    return (
        fought.join(started.select("playerId", "slot", "start", "last"), ["playerId", "slot"])
        .groupBy("playerId", "start")
        .agg(F.max("last").alias("end"), F.count_distinct("fightUUID").alias("n_fights"))
        .select(
            "playerId",
            F.timestamp_millis("start").alias("session_start"),
            F.timestamp_millis("end").alias("session_end"),
            "n_fights",
        )
    )


def restated_player_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily player totals that changed after the midnight they were reported at, before and after."""
    midnight = (F.floor(F.col("endTimestamp") / MILLIS_PER_DAY) + 1) * MILLIS_PER_DAY * 1000
    in_time = F.unix_micros("arrived_at") < midnight
    totals = (
        fights(spark, data_dir)
        .where("endTimestamp is not null")
        .groupBy(utc_day().alias("day"), zero_if_null("player1Id").cast("int").alias("player1Id"))
        .agg(
            F.count_if(in_time).alias("n_reported"),
            F.coalesce(F.sum(F.when(in_time, fight_score())), F.lit(0.0)).alias("total_reported"),
            F.count(F.lit(1)).alias("n_fights"),
            F.sum(fight_score()).alias("total"),
        )
    )
    return totals.where("n_fights > n_reported")


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files whose lines all repeat those of an earlier file, with that original.

    Files are compared by the sums of two 60-bit parts of their lines' SHA-256 hashes, so no
    file is gathered in one place.
    """
    line = F.sha2(F.concat(F.col("line_no").cast("string"), F.lit(":"), F.col("value")), 256)
    hashed = read_table(spark, data_dir, "fight_lines").select("source_file", "line_no", "arrived_at", line.alias("hash"))
    lines = hashed.groupBy("source_file", "line_no", "hash").agg(F.min("arrived_at").alias("arrived_at"))
    parts = [F.sum(F.conv(F.substring("hash", at, 15), 16, 10).cast("decimal(20,0)")) for at in (1, 16)]
    files = lines.groupBy("source_file").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("n_lines"), *[p.alias(f"part{i}") for i, p in enumerate(parts)]
    )
    content = ["n_lines", "part0", "part1"]
    first = files.groupBy(*content).agg(F.min(F.struct("arrived_at", "source_file")).alias("original"))
    return (
        files.join(first, content)
        .where(F.col("source_file") != F.col("original.source_file"))
        .select(
            "source_file",
            "arrived_at",
            F.col("original.source_file").alias("original_file"),
            F.col("original.arrived_at").alias("original_arrived_at"),
            "n_lines",
        )
    )
