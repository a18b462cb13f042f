"""One row per fight side, keyed by the character that side played."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.functions.fights import zero_if_null


def fight_sides(df: DataFrame, keep: list[str] | None = None, null_as_zero: bool = True) -> DataFrame:
    """Two rows per fight: ``side`` 1 with ``player1CharacterId``, side 2 with ``player2CharacterId``.

    ``characterId`` reads a null id as 0 (as a missing field reads) unless
    ``null_as_zero`` is False. ``rawCharacterId`` keeps the id as stored for
    lookups where a null must match nothing. Every other column of the row is
    carried along (or only ``keep``). A narrow ``Generate``: no shuffle.
    """
    pairs = F.array(
        F.struct(F.lit(1).alias("side"), F.col("player1CharacterId").alias("rawCharacterId")),
        F.struct(F.lit(2).alias("side"), F.col("player2CharacterId").alias("rawCharacterId")),
    )
    carried = keep if keep is not None else df.columns
    out = df.select(F.inline(pairs), *[F.col(c) for c in carried])
    cid = zero_if_null("rawCharacterId") if null_as_zero else F.col("rawCharacterId")
    return out.select("side", cid.cast("int").alias("characterId"), "rawCharacterId", *carried)


def side_rates(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Two rows per fight with that side's ``characterId`` and ``skillRate`` (nulls as 0)."""
    pairs = F.array(
        F.struct(
            F.lit(1).alias("side"),
            zero_if_null("player1CharacterId").cast("int").alias("characterId"),
            zero_if_null("player1SkillRate").cast("double").alias("skillRate"),
        ),
        F.struct(
            F.lit(2).alias("side"),
            zero_if_null("player2CharacterId").cast("int").alias("characterId"),
            zero_if_null("player2SkillRate").cast("double").alias("skillRate"),
        ),
    )
    return df.select(F.inline(pairs), *[F.col(c) for c in (keep or [])])


def key_by(df: DataFrame, key: str, value: str | None = None, null_as_zero: bool = True) -> DataFrame:
    """Key rows by one column: ``key`` plus either one ``value`` column or the whole row as ``record``.

    A null key reads as 0 (a missing field) unless ``null_as_zero`` is False.
    """
    k = (zero_if_null(key) if null_as_zero else F.col(key)).alias("key")
    if value is not None:
        return df.select(k, F.col(value).alias("value"))
    return df.select(k, F.struct(*[F.col(c) for c in df.columns]).alias("record"))
