"""Command line: run a batch job, or start a watched-folder stream.

    python -m arenaflow jobs
    python -m arenaflow run enrich_fights --data-dir /data/tables --out /data/enriched
    python -m arenaflow stream ingest --landing /landing/fights --out /tables/fights \\
        --checkpoint /checkpoints/ingest --trigger "5 seconds"
    python -m arenaflow stream fights --landing /landing/fights --roster /tables/characters.parquet \\
        --out /live/fights

``run`` writes the job's result as Parquet to ``--out`` (or shows ``--show`` rows);
jobs that write their own output folders put them under ``spark.checkpoint.dir``.
``stream`` runs until stopped, or drains what has landed and stops with ``--once``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from arenaflow.config import build_session
from arenaflow.plans import arrival, custom_jobs, end_time, fight_tables, history, ingest_jobs, reports, text_exports, watermarks
from arenaflow.streaming import fight_jobs, jobs, sources
from arenaflow.streaming.arrival_windows import start_window_jobs

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "export_lines": text_exports.export_lines,
    "export_lines_sharded": text_exports.export_lines_sharded,
    "export_keyed_values": text_exports.export_keyed_values,
    "raw_fight_archive": arrival.raw_fight_archive,
    "ingest_fight_lines": ingest_jobs.ingest_fight_lines,
    "quarantine_fight_lines": ingest_jobs.quarantine_fight_lines,
    "repair_quarantined_lines": ingest_jobs.repair_quarantined_lines,
    "quarantine_reasons": ingest_jobs.quarantine_reasons,
    "load_characters": fight_tables.load_characters_job,
    "roster_duplicate_ids": fight_tables.roster_duplicate_ids,
    "odd_opponent_fights": arrival.odd_opponent_fights,
    "top_skill_band_fights": arrival.top_skill_band_fights,
    "union_fights_twice": arrival.union_fights_twice,
    "opponent_lists": arrival.opponent_lists_job,
    "player_mean_skill": arrival.player_mean_skill_job,
    "window_score_totals": arrival.window_score_totals,
    "dedupe_fights_per_window": arrival.dedupe_fights_per_window,
    "enrich_fights": arrival.enrich_fights,
    "enriched_top_band_fights": arrival.enriched_top_band_fights,
    "enriched_odd_opponent_fights": arrival.enriched_odd_opponent_fights,
    "character_cogroup": arrival.character_cogroup,
    "name_fight_sides": arrival.name_fight_sides,
    "merge_fight_sides": arrival.merge_fight_sides,
    "fight_sides": fight_tables.fight_sides_job,
    "fight_scores": fight_tables.fight_scores,
    "skill_bands": fight_tables.skill_bands,
    "custom_band_router": fight_tables.custom_band_router,
    "custom_flat_map_sides": fight_tables.custom_flat_map_sides,
    "custom_reduce_score_totals": custom_jobs.custom_reduce_score_totals,
    "custom_mean_accumulator": custom_jobs.custom_mean_accumulator,
    "export_fights_json": fight_tables.export_fights_json,
    "unknown_character_fights": fight_tables.unknown_character_fights,
    "conflicting_fight_versions": fight_tables.conflicting_fight_versions,
    "fight_end_time_windows": fight_tables.fight_end_time_windows,
    "player_mean_skill_by_end_time": end_time.player_mean_skill_by_end_time,
    "opponent_lists_by_end_time": end_time.opponent_lists_by_end_time,
    "window_score_totals_by_end_time": end_time.window_score_totals_by_end_time,
    "enrich_fights_by_end_time": end_time.enrich_fights_by_end_time,
    "watermarked_score_totals": watermarks.watermarked_score_totals,
    "watermarked_player_mean_skill": watermarks.watermarked_player_mean_skill,
    "watermarked_opponent_lists": watermarks.watermarked_opponent_lists,
    "stream_dedupe_fights_by_end_time": watermarks.stream_dedupe_fights_by_end_time,
    "late_fight_rows": watermarks.late_fight_rows,
    "late_fights_per_file": watermarks.late_fights_per_file,
    "word_windows": watermarks.word_windows,
    "word_window_counts": watermarks.word_window_counts,
    "late_word_rows": watermarks.late_word_rows,
    "character_mean_skill_per_day": reports.character_mean_skill_per_day,
    "player_score_totals_per_day": reports.player_score_totals_per_day,
    "band_counts_per_day": reports.band_counts_per_day,
    "character_matchup_scores": reports.character_matchup_scores,
    "character_plays_per_window": arrival.character_plays_per_window,
    "fight_history": history.fight_history,
    "player_profiles": history.player_profiles,
    "player_sessions": history.player_sessions,
    "restated_player_days": history.restated_player_days,
    "redelivered_files": history.redelivered_files,
}


def _conf(pairs: list[str]) -> dict[str, str]:
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        out[key] = value
    return out


def _trigger(args) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": args.trigger}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="arenaflow", description="Windowed fight analytics on Spark")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    sub = parser.add_subparsers(dest="command", required=True)

    sub.add_parser("jobs", help="list the batch jobs")

    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--data-dir", required=True, help="folder with one Parquet file per table")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")

    stream = sub.add_parser("stream", help="start a watched-folder stream")
    stream.add_argument("kind", choices=["ingest", "archive", "fights"])
    stream.add_argument("--landing", required=True, help="folder where fight files land")
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", help="ingest: folder of its checkpoint; the others keep theirs in --out")
    stream.add_argument("--roster", help="fights: the characters table, as Parquet")
    stream.add_argument("--max-files-per-trigger", type=int, default=None)
    stream.add_argument("--trigger", default="5 seconds", help="processing-time trigger interval")
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    stream.add_argument("--strict", action="store_true", help="ingest: fail on the first bad line")

    args = parser.parse_args(argv)
    needed = {"ingest": "checkpoint", "fights": "roster"}.get(getattr(args, "kind", None))
    if needed and not getattr(args, needed):
        parser.error(f"stream {args.kind} needs --{needed}")
    if args.command == "jobs":
        print("\n".join(sorted(JOBS)))
        return

    spark = build_session(args.master, **_conf(args.conf))
    if args.command == "run":
        result = JOBS[args.job](spark, args.data_dir)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
        return

    lines = sources.watch_landed_lines(spark, args.landing, args.max_files_per_trigger)
    if args.kind == "ingest":
        query = jobs.start_ingest(lines, args.out, args.checkpoint, _trigger(args), strict=args.strict)
    elif args.kind == "archive":
        query = start_window_jobs(lines, [fight_jobs.raw_archive()], args.out, _trigger(args))
    else:
        query = fight_jobs.start_live_outputs(lines, spark.read.parquet(args.roster), args.out, _trigger(args))
    query.awaitTermination()


if __name__ == "__main__":
    main()
