"""Physical-plan properties: pruning, pushdown, broadcast joins, no Python in the jobs."""

from __future__ import annotations

import pytest

from arenaflow.plans import arrival, common, end_time, fight_tables, reports, watermarks

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


def test_scores_read_only_their_columns(spark, small):
    plan = plan_text(fight_tables.fight_scores(spark, small))
    assert "ReadSchema: struct<fightUUID:string,player1SkillRate:double,player2SkillRate:double>" in plan


def test_end_time_filter_reaches_the_scan(spark, small):
    plan = plan_text(end_time.window_score_totals_by_end_time(spark, small))
    assert "PushedFilters: [IsNotNull(endTimestamp)]" in plan


def test_enrichment_broadcasts_the_roster(spark, small):
    df = arrival.enrich_windows(common.fights(spark, small), common.characters(spark, small))
    plan = plan_text(df)
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan


def test_aggregates_are_partial_then_final(spark, small):
    plan = plan_text(reports.player_score_totals_per_day(spark, small))
    assert "partial_sum" in plan and "partial_count" in plan


@pytest.mark.parametrize(
    "job",
    [
        fight_tables.fight_sides_job,
        fight_tables.custom_flat_map_sides,
        reports.character_matchup_scores,
        watermarks.watermarked_score_totals,
        watermarks.stream_dedupe_fights_by_end_time,
        arrival.merge_fight_sides,
        arrival.character_cogroup,
    ],
)
def test_jobs_have_no_python_evaluation(spark, small, job):
    plan = plan_text(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)
