"""Readers: landed tables, literal tables, strict JSON-line ingest and the roster."""

from arenaflow.sources.ingest import (
    fail_on_bad_lines,
    good_fights,
    ingest_status,
    parse_fight_lines,
    rejected_lines,
)
from arenaflow.sources.roster import character_names, duplicate_character_ids, load_characters
from arenaflow.sources.tables import (
    drop_keys,
    keyed_lines_table,
    lines_table,
    read_table,
    read_text_lines,
)

__all__ = [
    "character_names",
    "drop_keys",
    "duplicate_character_ids",
    "fail_on_bad_lines",
    "good_fights",
    "ingest_status",
    "keyed_lines_table",
    "lines_table",
    "load_characters",
    "parse_fight_lines",
    "read_table",
    "read_text_lines",
    "rejected_lines",
]
