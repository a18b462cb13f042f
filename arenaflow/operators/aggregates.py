"""Keyed and windowed aggregates over fights.

Every aggregate here is mergeable, so Spark plans it as a partial aggregate in the
map tasks, a shuffle of the partial rows, and a final aggregate: a hot key (one
player in a tenth of all fights, say) is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.functions.fights import fight_score, zero_if_null


def _cols(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def score_totals(df: DataFrame, keys, out: str = "total") -> DataFrame:
    """Sum of fight scores per key; an empty group gives no row."""
    return df.groupBy(*_cols(keys)).agg(F.sum(fight_score()).alias(out))


def player_mean_skill(df: DataFrame, keys, player: str = "player1Id", rate: str = "player1SkillRate") -> DataFrame:
    """Mean of player 1's skill rate per key and player 1 (nulls read as 0)."""
    return df.groupBy(*_cols(keys), zero_if_null(player).cast("int").alias("player1Id")).agg(
        F.avg(zero_if_null(rate).cast("double")).alias("mean_skill")
    )


def opponent_pair_counts(df: DataFrame, keys, player: str = "player1Id", opponent: str = "player2Id") -> DataFrame:
    """How often each (player 1, opponent) pair met per key; nulls read as 0.

    The first level of the opponent-list aggregate: repeated pairs (a hot player
    meeting the same opponent again and again) collapse map-side before the shuffle.
    """
    return df.groupBy(
        *_cols(keys),
        zero_if_null(player).cast("int").alias("player1Id"),
        zero_if_null(opponent).cast("int").alias("opponent"),
    ).agg(F.count(F.lit(1)).alias("n"))


def opponent_text(pair_counts: DataFrame, keys, count: str = "n") -> DataFrame:
    """Comma-joined opponents per key and player 1, numerically ascending, repeats kept.

    A group's list holds one entry per row of ``pair_counts``, so its size is bounded by the
    number of players, not by the number of fights. Counts of one pair may lie in several rows.
    """
    spelled = F.array_join(F.array_repeat(F.col("opponent").cast("string"), F.col(count).cast("int")), ",")
    pairs = F.sort_array(F.collect_list(F.struct("opponent", spelled.alias("text"))))
    return pair_counts.groupBy(*_cols(keys), "player1Id").agg(F.array_join(pairs["text"], ",").alias("opponents"))


def opponent_lists(df: DataFrame, keys) -> DataFrame:
    """Per key and player 1, the sorted opponents text (two-level, skew-safe)."""
    return opponent_text(opponent_pair_counts(df, keys), keys)


def expand_counts(df: DataFrame, count: str = "n") -> DataFrame:
    """Turn ``(row..., n)`` back into ``n`` copies of the row (bag semantics)."""
    others = [c for c in df.columns if c != count]
    return df.select(*others, F.explode(F.array_repeat(F.lit(1), F.col(count).cast("int"))).alias("_one")).drop("_one")


def group_records(df: DataFrame, keys, fields: list[str], out: str = "records") -> DataFrame:
    """Collect whole records (only ``fields``) per key into one list.

    The list of a group is held in one row, so use this only where the output needs
    the records together and groups are bounded (a key within a short window); for
    totals, means or counts use the mergeable aggregates above instead.
    """
    return df.groupBy(*_cols(keys)).agg(F.collect_list(F.struct(*[F.col(f) for f in fields])).alias(out))
