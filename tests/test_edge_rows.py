"""Operators on hand-made rows at window and band edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arenaflow.functions.fights import checked_index, is_odd, skill_band
from arenaflow.operators.aggregates import opponent_lists, player_mean_skill, score_totals
from arenaflow.operators.routing import skill_bands
from arenaflow.operators.sides import fight_sides
from arenaflow.operators.windows import flatten_window, rewindow
from arenaflow.plans.arrival import (
    arrival_windows,
    enrich_windows,
    opponent_list_lines,
    union_twice_windows,
)
from edge_rows import edge_characters, edge_fights


def ms(col):
    return F.unix_millis(F.col(col))


def test_odd_opponents_keep_positive_odd_ids_only(spark):
    got = sorted(r.fightUUID for r in edge_fights(spark).filter(is_odd("player2Id")).collect())
    assert got == ["a", "c"]


def test_sides_and_union_double_the_rows(spark):
    fights = edge_fights(spark)
    assert fight_sides(fights).count() == 14
    assert union_twice_windows(fights).count() == 14


def test_skill_bands_follow_the_truncating_rule(spark):
    got = sorted((r.fightUUID, r.band) for r in skill_bands(edge_fights(spark)).collect())
    assert got == [("a", 0), ("b", 4), ("c", 2), ("d", 1), ("e", 3), ("f", 4), ("f", 4)]


@pytest.mark.parametrize(
    "rate,band",
    [(0.3999, 0), (0.4, 1), (0.8, 2), (1.2, 3), (1.5999, 3), (1.6, 4), (1.9999, 4), (-0.39, 0), (None, 0)],
)
def test_band_edges(spark, rate, band):
    df = spark.createDataFrame([(rate,)], "player1SkillRate double")
    assert df.select(skill_band().alias("b")).first().b == band


@pytest.mark.parametrize("rate", [2.0, -0.5])
def test_band_out_of_range_fails(spark, rate):
    df = spark.createDataFrame([(rate,)], "player1SkillRate double")
    with pytest.raises(Exception, match="band outside"):
        df.select(checked_index(skill_band(), 5, "band")).collect()


def test_opponent_lists_per_five_seconds(spark):
    lists = flatten_window(opponent_lists(arrival_windows(edge_fights(spark), 5), ["window"]))
    got = sorted((r.ws, r.player1Id, r.opponents) for r in lists.select(ms("window_start").alias("ws"), "*").collect())
    assert got == [(0, 1, "3,3,10"), (5000, 1, "4"), (5000, 2, "-3"), (20000, 2, "2,2")]


def test_rewindow_moves_without_merging(spark):
    lines = opponent_list_lines(edge_fights(spark), 5, 10)
    got = sorted((r.ws, r.line) for r in lines.select(ms("window_start").alias("ws"), "line").collect())
    assert got == [(0, "1 | 3,3,10"), (0, "1 | 4"), (0, "2 | -3"), (20000, "2 | 2,2")]


def test_rewindow_of_window_start(spark):
    df = spark.createDataFrame([(5000,), (9999,), (10000,)], "t long").select(
        F.timestamp_millis("t").alias("window_start")
    )
    got = [r.ws for r in rewindow(df, 10).select(ms("window_start").alias("ws")).collect()]
    assert got == [0, 0, 10000]


def test_window_score_totals_skip_empty_windows(spark):
    totals = flatten_window(score_totals(arrival_windows(edge_fights(spark), 10), ["window"]))
    got = sorted((r.ws, r.total) for r in totals.select(ms("window_start").alias("ws"), "total").collect())
    assert got == [(0, 4.5), (20000, 2.0)]


def test_player_mean_skill(spark):
    means = flatten_window(player_mean_skill(arrival_windows(edge_fights(spark), 5), ["window"]))
    got = sorted((r.ws, r.player1Id, r.mean_skill) for r in means.select(ms("window_start").alias("ws"), "*").collect())
    assert got == [(0, 1, 1.0), (5000, 1, 0.5), (5000, 2, 1.5), (20000, 2, 1.625)]


def test_enrichment_names_both_sides_and_deduplicates(spark):
    enriched = enrich_windows(edge_fights(spark), edge_characters(spark), 5)
    got = {r.fightUUID: (r.player1CharacterName, r.player2CharacterName) for r in enriched.collect()}
    assert enriched.count() == 6
    assert got["b"] == ("Birch", "Birch")
    assert got["e"] == ("Ash", "")
    assert got["d"] == ("O'Cedar", "Ash")


def test_enrichment_can_fail_on_unknown_ids(spark):
    from arenaflow.operators.joins import enrich_names, name_lookup

    with pytest.raises(Exception, match="not in the roster"):
        enrich_names(edge_fights(spark), name_lookup(edge_characters(spark)), on_missing="fail").collect()


def test_key_by_and_group_records(spark):
    from arenaflow.operators.aggregates import group_records
    from arenaflow.operators.sides import key_by

    keyed = key_by(edge_fights(spark), "player1Id", "player1SkillRate")
    assert sorted(keyed.columns) == ["key", "value"] and keyed.count() == 7
    whole = key_by(edge_fights(spark), "player1Id")
    assert whole.select("record.fightUUID").count() == 7
    grouped = group_records(arrival_windows(edge_fights(spark), 5), ["window", "player1Id"], ["fightUUID", "player2Id"])
    sizes = sorted(r.n for r in grouped.select(F.size("records").alias("n")).collect())
    assert sizes == [1, 1, 2, 3]


def test_lateness_on_empty_and_single_delivery_input(spark):
    from arenaflow.plans.watermarks import score_totals_job
    from arenaflow.operators.lateness import late_rows
    from arenaflow.operators.windows import with_window

    fights = edge_fights(spark)
    untimed = fights.withColumn("endTimestamp", F.lit(None).cast("long"))
    assert score_totals_job().result(untimed).count() == 0
    one_delivery = fights.withColumn("arrived_at", F.timestamp_millis(F.lit(100_000)))
    totals = {r.total for r in score_totals_job().result(one_delivery).collect()}
    assert totals == {4.5, 2.0}  # nothing before the only delivery, so nothing is late
    rows = with_window(one_delivery.withColumn("event_time", F.timestamp_millis("endTimestamp")), "event_time", 10)
    assert late_rows(rows).count() == 0


def test_router_fails_on_an_index_outside_its_outputs(spark):
    from arenaflow.operators.routing import band_rule, route

    # Five-band rule with only three outputs: bands 3 and 4 have nowhere to go.
    with pytest.raises(Exception, match="band outside 0..2"):
        route(edge_fights(spark), band_rule(bands=5), 3, "band").collect()
    ok = route(edge_fights(spark), F.col("player1Id") - 1, 2, "band")
    assert sorted(r.band for r in ok.collect()) == [0, 0, 0, 0, 1, 1, 1]
