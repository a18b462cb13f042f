"""Scalar expressions over fight columns.

A missing number in a landed record reads as 0 in the source format, so every
expression that consumes an id or a rate goes through ``zero_if_null`` first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c) -> Column:
    """The value, or 0 when it is null (a field missing from the record)."""
    return F.coalesce(_col(c), F.lit(0))


def fight_score(rate1="player1SkillRate", rate2="player2SkillRate") -> Column:
    """A fight's score: the mean of both players' skill rates."""
    return (zero_if_null(rate1) + zero_if_null(rate2)) / F.lit(2.0)


def is_odd(c="player2Id") -> Column:
    """True when the id leaves remainder 1 on division by 2.

    The remainder takes the dividend's sign, so -3 is not odd here; null counts as 0.
    """
    return (zero_if_null(c) % F.lit(2)) == F.lit(1)


def skill_band(rate="player1SkillRate", bands: int = 5) -> Column:
    """Equal-width band of a skill rate over [0, 2): ``trunc(trunc(r*100/2) * n / 100)``.

    Both truncations are toward zero in double arithmetic, so the edges for five
    bands fall at 0.4, 0.8, 1.2 and 1.6, and small negative rates land in band 0.
    The result is not range checked; wrap it in ``checked_index``.
    """
    r = zero_if_null(rate).cast("double")
    # A cast from double to an integral type truncates toward zero.
    inner = (r * F.lit(100.0) / F.lit(2.0)).cast("long").cast("double")
    return (inner * F.lit(float(bands)) / F.lit(100.0)).cast("long").cast("int")


def checked_index(index: Column, n: int, what: str = "index") -> Column:
    """``index`` when it lies in ``0..n-1``; otherwise the query fails."""
    return F.when(index.between(0, n - 1), index).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} outside 0..{n - 1}: "), index.cast("string")))
    )


def millis_to_timestamp(c="endTimestamp") -> Column:
    """Epoch milliseconds as a timestamp (an instant; independent of the session zone)."""
    return F.timestamp_millis(_col(c))


def utc_day(millis="endTimestamp") -> Column:
    """The UTC calendar date of an epoch-millisecond instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(millis) / F.lit(MILLIS_PER_DAY)).cast("int"))
