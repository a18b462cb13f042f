"""Strict parsing of landed fight lines. All lines below are made up for the tests."""

from __future__ import annotations

import pytest

from arenaflow.plans.ingest_jobs import (
    ingest_fight_lines,
    read_ingested,
    read_quarantine,
    remaining_quarantine,
    repair_quarantine,
    repaired_fights,
    write_ingest,
)
from arenaflow.schemas import FIGHT_LINE_SCHEMA
from arenaflow.sources.ingest import fail_on_bad_lines, good_fights, parse_fight_lines, rejected_lines

GOOD = '{"fightUUID":"u1","player1Id":7,"player2Id":12,"player1CharacterId":3,"player2CharacterId":9,"player1SkillRate":0.63,"player2SkillRate":1.2,"endTimestamp":1748822402986}'

LINES = [
    ("good", GOOD, True),
    ("reordered, spaces and CR", '  {"endTimestamp":5,"fightUUID":"u2","player2Id":1}\r', True),
    ("unknown nested field", '{"fightUUID":"u3","endTimestamp":1,"extra":{"a":[1,2,{"b":"\\u00e9"}]}}', True),
    ("null rate and id", '{"fightUUID":"u4","endTimestamp":1,"player1SkillRate":null,"player2Id":null}', True),
    ("stale name", '{"fightUUID":"u5","endTimestamp":1,"player1CharacterName":"Ash "}', True),
    ("integer rate", '{"fightUUID":"u6","endTimestamp":1,"player1SkillRate":1}', True),
    ("blank", "", None),
    ("all spaces", "   \t ", None),
    ("null literal", "null", False),
    ("empty object", "{}", False),
    ("marker", "### not json ###", False),
    ("cut off", '{"fightUUID":"u7","player1Id":7,"endTim', False),
    ("quoted number", '{"fightUUID":"u8","player1Id":"57","endTimestamp":1}', False),
    ("fraction in int", '{"fightUUID":"u9","player1Id":57.0,"endTimestamp":1}', False),
    ("int beyond 32 bits", '{"fightUUID":"u10","player2CharacterId":4294967296,"endTimestamp":1}', False),
    ("missing end time", '{"fightUUID":"u11","player1Id":1}', False),
    ("null end time", '{"fightUUID":"u12","endTimestamp":null}', False),
    ("numeric uuid", '{"fightUUID":12,"endTimestamp":1}', False),
    ("quoted rate", '{"fightUUID":"u13","endTimestamp":1,"player1SkillRate":"0.5"}', False),
    ("numeric name", '{"fightUUID":"u14","endTimestamp":1,"player2CharacterName":5}', False),
    ("fractional end time", '{"fightUUID":"u15","endTimestamp":1.5}', False),
    ("two objects", '{"fightUUID":"u16","endTimestamp":1} {"fightUUID":"u17","endTimestamp":2}', False),
    ("trailing text", '{"fightUUID":"u18","endTimestamp":1} xyz', False),
    ("extra brace", '{"fightUUID":"u19","endTimestamp":1}}', False),
    ("comma-joined objects", '{"fightUUID":"u20","endTimestamp":1},{"fightUUID":"u21","endTimestamp":1}', False),
    ("stray bracket", '{"fightUUID":"u22","endTimestamp":1}]', False),
    ("second object after a bracket", '{"fightUUID":"u24","endTimestamp":1}]{}', False),
    ("text and brace after a bracket", '{"fightUUID":"u25","endTimestamp":1}] text }', False),
    ("brackets inside strings", '{"fightUUID":"u23]}","endTimestamp":1,"note":"[{x}]"}', True),
]


@pytest.fixture()
def lines(spark):
    rows = [(f"f-{i}", i + 1, None, text) for i, (_, text, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, FIGHT_LINE_SCHEMA)


def test_good_rejected_and_blank_lines_partition_the_input(spark, lines):
    parsed = parse_fight_lines(lines)
    good = {r.line_no for r in good_fights(parsed).collect()}
    bad = {r.line_no for r in rejected_lines(parsed).collect()}
    for i, (label, _, expected) in enumerate(LINES):
        line_no = i + 1
        if expected is None:
            assert line_no not in good and line_no not in bad, label
        elif expected:
            assert line_no in good, label
        else:
            assert line_no in bad, label


def test_values_are_typed_and_defaulted(spark, lines):
    rows = {r.fightUUID: r for r in good_fights(parse_fight_lines(lines)).collect()}
    assert rows["u1"].player1SkillRate == 0.63 and rows["u1"].player2SkillRate == 1.2
    assert rows["u1"].endTimestamp == 1748822402986
    assert rows["u2"].player1Id == 0 and rows["u2"].player2Id == 1 and rows["u2"].player1SkillRate == 0.0
    assert rows["u4"].player1SkillRate == 0.0 and rows["u4"].player2Id == 0
    assert rows["u5"].player1CharacterName == "Ash " and rows["u5"].player2CharacterName is None
    assert rows["u6"].player1SkillRate == 1.0


def test_rejected_lines_keep_their_text_and_a_reason(spark, lines):
    bad = rejected_lines(parse_fight_lines(lines)).collect()
    assert all(r.reason for r in bad)
    texts = {r.value for r in bad}
    assert "null" in texts and "{}" in texts


def test_strict_mode_fails_on_first_bad_line(spark, lines):
    with pytest.raises(Exception, match="bad fight line"):
        fail_on_bad_lines(parse_fight_lines(lines)).collect()


def test_single_pass_write_splits_good_and_rejected(spark, lines, scratch):
    out = write_ingest(lines, f"{scratch}/ingest")
    assert read_ingested(spark, out).count() == sum(1 for *_, e in LINES if e)
    assert read_quarantine(spark, out).count() == sum(1 for *_, e in LINES if e is False)


# How a player's id may be written, and what it then counts as (None: it stays rejected).
SPELLINGS = {
    '"57"': 57, "57.0": 57, '"57.000"': 57, "5.7e1": 57, '"570E-1"': 57, '"-0.0"': 0, '"0e99999999999"': 0, '"2147483647.0"': 2147483647,
    "57.5": None, '"57.00000000000000000000000000001"': None, '""': None, '" 57"': None, '"57 "': None, '"57\\n"': None, '"+57"': None,
    '"057"': None, '"0x39"': None, '"NaN"': None, '"null"': None, '"2147483648"': None, '"1e400"': None, '"1e-5"': None, "[57]": None, "true": None,
}


def test_numbers_written_otherwise_are_repaired(spark, scratch):
    lines = [f'{{"fightUUID":"{i}","player1Id":{text},"endTimestamp":"17.0"}}' for i, text in enumerate(SPELLINGS)]
    lines += ['{"fightUUID":"good","endTimestamp":1}', " ", "cut off {", '{"fightUUID":"r","player1SkillRate":"0.5e0","endTimestamp":1}']
    lines += ['{"fightUUID":"no time","player1Id":"1"}', '{"fightUUID":5,"endTimestamp":"1"}', '{"fightUUID":"x","player1SkillRate":"","endTimestamp":1}']
    landed = spark.createDataFrame([("f", i, None, v) for i, v in enumerate(lines)], FIGHT_LINE_SCHEMA)
    ingested = write_ingest(landed, f"{scratch}/ingested")
    repaired = repair_quarantine(spark, ingested, f"{scratch}/repaired")
    found = {r.fightUUID: (r.player1Id, r.player1SkillRate, r.endTimestamp) for r in read_ingested(spark, repaired).collect()}
    want = {str(i): (n, 0.0, 17) for i, n in enumerate(SPELLINGS.values()) if n is not None}
    assert found == {**want, "r": (0, 0.5, 1)}
    fights, rest = repaired_fights(spark, ingested, repaired), remaining_quarantine(spark, repaired)
    numbers = [r.line_no for r in fights.select("line_no").unionByName(rest.select("line_no")).collect()]
    assert sorted(numbers) == [i for i, v in enumerate(lines) if v.strip()]


def test_an_empty_landing_table_gives_empty_tables(spark, scratch):
    spark.createDataFrame([], FIGHT_LINE_SCHEMA).write.parquet(f"{scratch}/fight_lines.parquet")
    assert ingest_fight_lines(spark, scratch).isEmpty()
    ingested = write_ingest(spark.createDataFrame([], FIGHT_LINE_SCHEMA), f"{scratch}/ingested")
    assert read_quarantine(spark, ingested).isEmpty()
