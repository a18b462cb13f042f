"""Literal tables, watched JSON lines and exact line round trips."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from arenaflow.schemas import CHARACTER_SCHEMA
from arenaflow.sinks.files import write_lines, write_lines_sharded
from arenaflow.sources.tables import drop_keys, keyed_lines_table, lines_table, read_text_lines
from arenaflow.streaming.sources import watch_json_lines
from landing import land_text

# Lines made up for the tests, with the awkward cases: trailing and leading spaces, tabs, a
# carriage return, an empty line, a one-space line and non-ASCII text.
LINES = ["The kettle hums at dawn ", "  twice indented", "tab\there ", "ends in CR\r", "", " ", "café naïve ", "x" * 5000]


def test_lines_round_trip_exactly(spark, scratch):
    out = f"{scratch}/lines"
    write_lines(lines_table(spark, LINES), out)
    assert sorted(r.value for r in read_text_lines(spark, out).collect()) == sorted(LINES)


def test_sharded_lines_round_trip_exactly(spark, scratch):
    out = f"{scratch}/sharded"
    write_lines_sharded(lines_table(spark, LINES * 3), out, 3)
    assert sorted(r.value for r in read_text_lines(spark, out).collect()) == sorted(LINES * 3)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 3


def test_keyed_values_keep_one_line_per_entry(spark, scratch):
    mapping = {1: "a ", 7: "a ", 3: "b", 10: ""}
    out = f"{scratch}/values"
    write_lines(drop_keys(keyed_lines_table(spark, mapping)), out)
    assert sorted(r.value for r in read_text_lines(spark, out).collect()) == sorted(mapping.values())


def test_watched_roster_file(spark, scratch):
    land = f"{scratch}/roster"
    arrived = dt.datetime(2025, 6, 2, 0, 0, 5, tzinfo=dt.timezone.utc)
    land_text(land, "roster.json", ['{"id":1,"power":10,"name":"Ash"}', '{"id":2,"name":"Birch "}'], arrived)
    stream = watch_json_lines(spark, land, CHARACTER_SCHEMA)
    q = stream.writeStream.format("memory").queryName("roster_probe").trigger(availableNow=True).start()
    q.awaitTermination()
    rows = spark.sql("select id, power, name, unix_millis(arrived_at) as ms from roster_probe order by id").collect()
    assert [(r.id, r.power, r.name) for r in rows] == [(1, 10, "Ash"), (2, None, "Birch ")]
    assert {r.ms for r in rows} == {int(arrived.timestamp() * 1000)}


def test_timestamp_day_is_utc(spark):
    from arenaflow.functions.fights import utc_day

    df = spark.createDataFrame([(86_399_999,), (86_400_000,), (-1,)], "endTimestamp long")
    got = [r.d.isoformat() for r in df.select(utc_day().alias("d")).collect()]
    assert got == ["1970-01-01", "1970-01-02", "1969-12-31"]


def test_empty_outputs_read_back_empty(spark, scratch):
    from arenaflow.plans.arrival import odd_opponent_windows
    from arenaflow.plans.common import read_fight_json_windows, write_fight_json_windows
    from arenaflow.sinks.files import read_windowed_lines, write_windowed_lines
    from edge_rows import edge_fights

    none = odd_opponent_windows(edge_fights(spark).filter(F.lit(False)))
    write_fight_json_windows(none, f"{scratch}/json", 3)
    assert read_fight_json_windows(spark, f"{scratch}/json").count() == 0
    write_windowed_lines(none, f"{scratch}/text", "fightUUID", 3)
    back = read_windowed_lines(spark, f"{scratch}/text")
    assert back.count() == 0 and back.columns == ["window_start", "value"]
