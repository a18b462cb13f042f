"""The clean fight history and player profiles on small made-up rows, and on the odd tables."""

from __future__ import annotations

import datetime as dt

from arenaflow.plans import history

LANDED = (
    "fightUUID string, player1Id int, player2Id int, player1CharacterId int, player2CharacterId int, "
    "player1SkillRate double, player2SkillRate double, endTimestamp long, arrived_at timestamp"
)


def at(minute: int) -> dt.datetime:
    return dt.datetime(2025, 6, 2, 0, minute, tzinfo=dt.timezone.utc)


def test_corrections_win_and_repeats_undo_nothing(spark):
    rows = [
        ("a", 1, 2, 3, 4, 0.5, 0.6, 1000, at(1)),
        ("a", 1, 2, 3, 4, 0.7, None, 2000, at(5)),  # a correction; its null replaces nothing
        ("a", 1, 2, 3, 4, 0.5, 0.6, 1000, at(9)),  # the old file again
        ("b", 1, 1, None, 4, 0.5, 0.6, None, at(2)),
        ("c", 7, 8, 1, 1, 0.5, 0.1, 5, at(3)),  # two values at once: the largest
        ("c", 9, 8, 1, 1, 0.4, 0.1, 5, at(3)),
    ]
    landed = spark.createDataFrame(rows + rows[::-1], LANDED)
    got = {r[0]: tuple(r)[1:8] for r in history.settled_fights(landed).collect()}
    assert got == {
        "a": (1, 2, 3, 4, 0.7, 0.6, 2000),
        "b": (1, 1, None, 4, 0.5, 0.6, None),
        "c": (9, 8, 1, 1, 0.5, 0.1, 5),
    }


def test_profiles_count_a_fight_against_oneself_once(spark):
    rows = [
        ("a", 1, 1, 5, 6, 0.5, 1.0, 1000, at(1)),
        ("b", 1, -2, 6, 9, None, 0.5, 3000, at(1)),
        ("c", None, 1, 9, 5, 0.5, 1.5, None, at(1)),
    ]
    names = spark.createDataFrame([(5, "Ash")], "id int, name string")
    got = {r.playerId: r for r in history.profile_players(spark.createDataFrame(rows, LANDED), names).collect()}
    assert set(got) == {1, -2}
    # Characters 5 and 6 were played twice each, so the smaller id counts.
    assert tuple(got[1])[1:6] == (3, 1, 1.0, 5, "Ash")
    assert tuple(got[-2])[1:6] == (1, 1, 0.5, 9, "")


def test_history_has_each_landed_fight_once(spark, data_root):
    folder = str(data_root / "odd")
    rows = history.fight_history(spark, folder)
    ids = [r.fightUUID for r in rows.select("fightUUID").collect()]
    typed = {r[0] for r in spark.read.parquet(f"{folder}/fights.parquet").select("fightUUID").collect()}
    assert len(ids) == len(set(ids)) and typed < set(ids)
    assert rows.where("(day is null) <> (endTimestamp is null)").count() == 0
    assert history.player_profiles(spark, folder).where("n_fights < 1").count() == 0
