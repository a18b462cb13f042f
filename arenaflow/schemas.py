"""Fixed schemas. Nothing is inferred: every reader passes one of these."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten fight fields, in record order. Enriched fights use the same fields.
FIGHT_FIELDS = [
    "fightUUID",
    "player1Id",
    "player2Id",
    "player1CharacterId",
    "player2CharacterId",
    "player1CharacterName",
    "player2CharacterName",
    "player1SkillRate",
    "player2SkillRate",
    "endTimestamp",
]

ID_FIELDS = ["player1Id", "player2Id", "player1CharacterId", "player2CharacterId"]
RATE_FIELDS = ["player1SkillRate", "player2SkillRate"]
NAME_FIELDS = ["player1CharacterName", "player2CharacterName"]

FIGHT_SCHEMA = T.StructType(
    [
        T.StructField("fightUUID", T.StringType()),
        T.StructField("player1Id", T.IntegerType()),
        T.StructField("player2Id", T.IntegerType()),
        T.StructField("player1CharacterId", T.IntegerType()),
        T.StructField("player2CharacterId", T.IntegerType()),
        T.StructField("player1CharacterName", T.StringType()),
        T.StructField("player2CharacterName", T.StringType()),
        T.StructField("player1SkillRate", T.DoubleType()),
        T.StructField("player2SkillRate", T.DoubleType()),
        T.StructField("endTimestamp", T.LongType()),
    ]
)

# A fight as landed: the record plus the file it came in and when that file arrived.
LANDED_FIGHT_SCHEMA = T.StructType(
    FIGHT_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

CHARACTER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("power", T.IntegerType()),
        T.StructField("name", T.StringType()),
    ]
)

# One raw line of a landed file.
FIGHT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Typed output of the ingest job: the record plus where the line came from.
INGESTED_FIGHT_SCHEMA = T.StructType(
    FIGHT_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

TEXT_LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])

KEYED_LINE_SCHEMA = T.StructType(
    [T.StructField("key", T.LongType()), T.StructField("value", T.StringType())]
)

WORD_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "fights": LANDED_FIGHT_SCHEMA,
    "fight_lines": FIGHT_LINE_SCHEMA,
    "characters": CHARACTER_SCHEMA,
    "text_lines": TEXT_LINE_SCHEMA,
    "keyed_lines": KEYED_LINE_SCHEMA,
    "word_events": WORD_EVENT_SCHEMA,
}
