"""Whole-row deduplication per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenaflow.schemas import FIGHT_FIELDS


def one_row_per_key(df: DataFrame, keys: list[str], fields: list[str] = FIGHT_FIELDS) -> DataFrame:
    """Keep one whole row of ``fields`` per ``keys``.

    The kept row is the smallest by field order, so the pick is deterministic and a
    replay or a retried task gives the same answer. ``min`` over a struct is a
    mergeable aggregate: duplicates collapse in the map tasks before the shuffle.
    """
    row = F.min(F.struct(*[F.col(f) for f in fields])).alias("_row")
    rest = [F.col(f"_row.{f}").alias(f) for f in fields if f not in keys]
    return df.groupBy(*keys).agg(row).select(*keys, *rest)
