"""The character roster as a dimension keyed by id.

The roster is small but not clean: an id can repeat with differently written
names, exact copies occur and a name can be null. Every consumer resolves an id
to the smallest non-null name by code-point order, used exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_characters(characters: DataFrame) -> DataFrame:
    """One row per character id: ``id, power, name``.

    ``name`` is the id's smallest non-null name (binary string order is code-point
    order); ``power`` comes from a row holding that name. Exact copies collapse.
    Planned as a partial plus final hash aggregate.
    """
    best = F.min(
        F.struct(F.col("name").isNull().alias("no_name"), F.col("name"), F.col("power"))
    ).alias("best")
    return characters.groupBy("id").agg(best).select(
        "id", F.col("best.power").alias("power"), F.col("best.name").alias("name")
    )


def character_names(characters: DataFrame) -> DataFrame:
    """``id, name`` with the smallest non-null name per id (``min`` skips nulls)."""
    return characters.groupBy("id").agg(F.min("name").alias("name"))


def duplicate_character_ids(characters: DataFrame) -> DataFrame:
    """Ids held by more than one roster row: ``id, n_rows, names`` (sorted names)."""
    return (
        characters.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_list("name")).alias("names"),
        )
        .filter(F.col("n_rows") > 1)
    )
