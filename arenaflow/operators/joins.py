"""Joins against the character roster: naming, enrichment and co-grouping.

The roster is a dimension valid in every window. It is broadcast only after its
row count is checked against a bound; above the bound the join is left to a
shuffle join (with AQE's skew handling), so a large dimension never lands whole
on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.schemas import FIGHT_FIELDS
from arenaflow.sources.roster import character_names

# Largest dimension (in rows) that is broadcast; beyond it joins shuffle.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(dim)`` when ``dim`` has at most ``max_rows`` rows, else ``dim`` itself.

    The count runs one small job on a batch dimension; a streaming frame is never
    hinted (it cannot be counted up front).
    """
    if dim.isStreaming:
        return dim
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def name_lookup(characters: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``id, name`` resolved to one name per id, ready to join (broadcast when bounded)."""
    return bounded_broadcast(character_names(characters), max_rows)


def with_name(df: DataFrame, names: DataFrame, id_col: str, out: str, on_missing: str = "empty") -> DataFrame:
    """Left-join one name column: the id's roster name.

    An id that is null, absent from the roster or named only by nulls gets ``""``
    with ``on_missing="empty"``; with ``on_missing="fail"`` an id absent from the
    roster fails the query instead.
    """
    key = f"_{out}_id"
    val = f"_{out}_name"
    dim = names.select(F.col("id").alias(key), F.col("name").alias(val), F.lit(True).alias(f"{key}_hit"))
    joined = df.join(dim, F.col(id_col) == F.col(key), "left")
    name = F.coalesce(F.col(val), F.lit(""))
    if on_missing == "fail":
        name = F.when(F.col(f"{key}_hit") | F.col(id_col).isNull(), name).otherwise(
            F.raise_error(F.concat(F.lit("character id not in the roster: "), F.col(id_col).cast("string")))
        )
    elif on_missing != "empty":
        raise ValueError(f"on_missing must be 'empty' or 'fail', not {on_missing!r}")
    return joined.withColumn(out, name).drop(key, val, f"{key}_hit")


def enrich_names(df: DataFrame, names: DataFrame, on_missing: str = "empty") -> DataFrame:
    """Overwrite both character-name columns from the roster (stale input names ignored)."""
    out = with_name(df, names, "player1CharacterId", "_name1", on_missing)
    out = with_name(out, names, "player2CharacterId", "_name2", on_missing)
    cols = [
        F.col("_name1").alias(c) if c == "player1CharacterName"
        else F.col("_name2").alias(c) if c == "player2CharacterName"
        else F.col(c)
        for c in df.columns
    ]
    return out.select(*cols)


def unknown_character_sides(sides: DataFrame, characters: DataFrame, id_col: str = "rawCharacterId") -> DataFrame:
    """Sides whose id is null or matches no roster id (an id with a null name is known)."""
    ids = bounded_broadcast(characters.select("id").distinct())
    return sides.join(ids, F.col(id_col) == ids["id"], "left_anti")


def _empty_array(element: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(element))


def cogroup_with_dimension(
    left: DataFrame,
    dim: DataFrame,
    group_keys: list[str],
    left_key: str,
    dim_key: str,
    left_payload: list[str],
    dim_payload: list[str],
    left_name: str,
    dim_name: str,
) -> DataFrame:
    """Per group, one list of ``left`` payloads and one of the dimension rows for its key.

    The dimension is valid in every group (every window), so it is collected once per
    key, broadcast when bounded, and joined to the left groups: the large side is
    shuffled once, by its own keys. A key missing from the dimension gets an empty
    list; dimension keys no left row uses give no row. Lists are sorted so a
    rerun gives identical rows.
    """
    lgroups = left.groupBy(*group_keys).agg(
        F.array_sort(F.collect_list(F.struct(*left_payload))).alias(left_name)
    )
    rgroups = dim.groupBy(F.col(dim_key).alias("_dim_key")).agg(
        F.array_sort(F.collect_list(F.struct(*dim_payload))).alias(dim_name)
    )
    element = rgroups.schema[dim_name].dataType.elementType
    rgroups = bounded_broadcast(rgroups)
    joined = lgroups.join(rgroups, lgroups[left_key] == rgroups["_dim_key"], "left")
    return joined.select(
        *[lgroups[k] for k in group_keys],
        lgroups[left_name],
        F.coalesce(rgroups[dim_name], _empty_array(element)).alias(dim_name),
    )


def merge_named_sides(named_sides: DataFrame, keys: list[str], fields: list[str] = FIGHT_FIELDS) -> DataFrame:
    """Merge per-side named rows back into one fight row per ``keys``.

    Each side row carries its fight's columns, ``side`` and ``characterName``. The
    kept fight is the smallest row (as ``one_row_per_key`` picks it) and each name
    comes from that same fight's side row, so the result equals naming the
    deduplicated fights directly. A side with no row gets ``""``.
    """
    row = F.struct(*[F.col(f) for f in fields])

    def pick(side: int) -> Column:
        return F.min(F.when(F.col("side") == side, F.struct(row.alias("r"), F.col("characterName").alias("n"))))

    merged = named_sides.groupBy(*keys).agg(pick(1).alias("_s1"), pick(2).alias("_s2"))
    chosen = F.coalesce(F.col("_s1.r"), F.col("_s2.r"))
    out = []
    for f in fields:
        if f in keys:
            continue
        if f == "player1CharacterName":
            out.append(F.coalesce(F.col("_s1.n"), F.lit("")).alias(f))
        elif f == "player2CharacterName":
            out.append(F.coalesce(F.col("_s2.n"), F.lit("")).alias(f))
        else:
            out.append(chosen[f].alias(f))
    return merged.select(*keys, *out)
