"""Route rows to ``n`` numbered outputs by an index rule."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.functions.fights import checked_index, skill_band


def route(df: DataFrame, rule: Column | Callable[[DataFrame], Column], n: int, name: str = "band") -> DataFrame:
    """Add the output index ``name`` from ``rule``; an index outside ``0..n-1`` fails the query.

    ``rule`` is an integer column expression, or a function of the frame returning
    one. Writing the result with ``partitionBy(name)`` gives one folder per output,
    and a filter on ``name`` reads back a single output (partition pruning).
    """
    index = rule(df) if callable(rule) else rule
    return df.select(checked_index(index.cast("int"), n, name).alias(name), *df.columns)


def band_rule(rate: str = "player1SkillRate", bands: int = 5) -> Column:
    """The equal-width skill band rule (edges 0.4, 0.8, 1.2, 1.6 for five bands)."""
    return skill_band(rate, bands)


def skill_bands(df: DataFrame, bands: int = 5, rate: str = "player1SkillRate") -> DataFrame:
    """Every fight with its checked skill ``band``."""
    return route(df, band_rule(rate, bands), bands, "band")


def require_bands_in_range(df: DataFrame, bands: int = 5, rate: str = "player1SkillRate") -> DataFrame:
    """Pass rows through unchanged, failing the query if any row's band is out of range.

    Written as a filter that is always true for valid rows, so the check cannot be
    pruned away when the band column itself is not needed downstream.
    """
    return df.filter(checked_index(band_rule(rate, bands), bands, "band") >= F.lit(0))
