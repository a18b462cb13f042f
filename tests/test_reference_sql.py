"""Each query against its DuckDB reference SQL, on the odd tables and a small scale."""

from __future__ import annotations

import pytest

from arenaflow.plans import arrival, custom_jobs, end_time, fight_tables, history, ingest_jobs, reports, sql, table_streams, text_exports, watermarks
from compare import compare, duck_connection

JOBS = {
    "export_lines": text_exports.export_lines,
    "export_lines_sharded": text_exports.export_lines_sharded,
    "export_keyed_values": text_exports.export_keyed_values,
    "word_windows": watermarks.word_windows,
    "raw_fight_archive": arrival.raw_fight_archive,
    "odd_opponent_fights": arrival.odd_opponent_fights,
    "opponent_lists": arrival.opponent_lists_job,
    "enrich_fights": arrival.enrich_fights,
    "window_score_totals": arrival.window_score_totals,
    "player_mean_skill": arrival.player_mean_skill_job,
    "union_fights_twice": arrival.union_fights_twice,
    "top_skill_band_fights": arrival.top_skill_band_fights,
    "ingest_fight_lines": ingest_jobs.ingest_fight_lines,
    "load_characters": fight_tables.load_characters_job,
    "dedupe_fights_per_window": arrival.dedupe_fights_per_window,
    "fight_sides": fight_tables.fight_sides_job,
    "fight_scores": fight_tables.fight_scores,
    "skill_bands": fight_tables.skill_bands,
    "character_cogroup": arrival.character_cogroup,
    "name_fight_sides": arrival.name_fight_sides,
    "merge_fight_sides": arrival.merge_fight_sides,
    "fight_end_time_windows": fight_tables.fight_end_time_windows,
    "custom_flat_map_sides": fight_tables.custom_flat_map_sides,
    "custom_reduce_score_totals": custom_jobs.custom_reduce_score_totals,
    "custom_mean_accumulator": custom_jobs.custom_mean_accumulator,
    "custom_band_router": fight_tables.custom_band_router,
    "player_mean_skill_by_end_time": end_time.player_mean_skill_by_end_time,
    "opponent_lists_by_end_time": end_time.opponent_lists_by_end_time,
    "window_score_totals_by_end_time": end_time.window_score_totals_by_end_time,
    "watermarked_score_totals": watermarks.watermarked_score_totals,
    "late_fight_rows": watermarks.late_fight_rows,
    "word_window_counts": watermarks.word_window_counts,
    "unknown_character_fights": fight_tables.unknown_character_fights,
    "conflicting_fight_versions": fight_tables.conflicting_fight_versions,
    "character_mean_skill_per_day": reports.character_mean_skill_per_day,
    "player_score_totals_per_day": reports.player_score_totals_per_day,
    "band_counts_per_day": reports.band_counts_per_day,
    "character_matchup_scores": reports.character_matchup_scores,
    "enriched_top_band_fights": arrival.enriched_top_band_fights,
    "enriched_odd_opponent_fights": arrival.enriched_odd_opponent_fights,
    "enrich_fights_by_end_time": end_time.enrich_fights_by_end_time,
    "watermarked_player_mean_skill": watermarks.watermarked_player_mean_skill,
    "late_word_rows": watermarks.late_word_rows,
    "stream_dedupe_fights_by_end_time": watermarks.stream_dedupe_fights_by_end_time,
    "watermarked_opponent_lists": watermarks.watermarked_opponent_lists,
    "roster_duplicate_ids": fight_tables.roster_duplicate_ids,
    "late_fights_per_file": watermarks.late_fights_per_file,
    "character_plays_per_window": arrival.character_plays_per_window,
    "player_sessions": history.player_sessions,
    "restated_player_days": history.restated_player_days,
    "redelivered_files": history.redelivered_files,
    "live_player_skill": table_streams.live_player_skill,
}

REFERENCE = sql.all_sql()


def test_every_reference_sql_has_a_job():
    assert set(REFERENCE) <= set(JOBS)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference_sql(spark, data_root, scale, name):
    data_dir = str(data_root / scale)
    ok, why = compare(JOBS[name](spark, data_dir), duck_connection(data_dir), REFERENCE[name])
    assert ok, why
