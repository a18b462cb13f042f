"""Column expressions used by the operators and jobs (all JVM-side built-ins)."""

from arenaflow.functions.fights import (
    checked_index,
    fight_score,
    is_odd,
    millis_to_timestamp,
    skill_band,
    utc_day,
    zero_if_null,
)

__all__ = [
    "checked_index",
    "fight_score",
    "is_odd",
    "millis_to_timestamp",
    "skill_band",
    "utc_day",
    "zero_if_null",
]
