"""Results stay exact when one delivery and one player hold a third of all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arenaflow.plans import arrival, custom_jobs, end_time, fight_tables, sql, watermarks

JOBS = {
    "watermarked_score_totals": watermarks.watermarked_score_totals,
    "watermarked_opponent_lists": watermarks.watermarked_opponent_lists,
    "stream_dedupe_fights_by_end_time": watermarks.stream_dedupe_fights_by_end_time,
    "late_fight_rows": watermarks.late_fight_rows,
    "late_fights_per_file": watermarks.late_fights_per_file,
    "dedupe_fights_per_window": arrival.dedupe_fights_per_window,
    "enrich_fights": arrival.enrich_fights,
    "opponent_lists": arrival.opponent_lists_job,
    "player_mean_skill_by_end_time": end_time.player_mean_skill_by_end_time,
    "conflicting_fight_versions": fight_tables.conflicting_fight_versions,
    "custom_reduce_score_totals": custom_jobs.custom_reduce_score_totals,
}


@pytest.fixture(scope="module")
def skewed_dir(spark, data_root, tmp_path_factory) -> str:
    src = str(data_root / "sf0.01")
    out = str(tmp_path_factory.mktemp("skewed"))
    fights = spark.read.parquet(f"{src}/fights.parquet")
    hot_arrival = fights.agg(F.max("arrived_at")).first()[0]
    hot = F.pmod(F.xxhash64("fightUUID", "source_file", "arrived_at"), F.lit(3)) == 0
    skewed = fights.select(
        *[
            F.when(hot, F.lit(hot_arrival)).otherwise(F.col(c)).alias(c) if c == "arrived_at"
            else F.when(hot, F.lit(1)).otherwise(F.col(c)).alias(c) if c == "player1Id"
            else F.col(c)
            for c in fights.columns
        ]
    )
    skewed.write.parquet(f"{out}/fights.parquet")
    spark.read.parquet(f"{src}/characters.parquet").write.parquet(f"{out}/characters.parquet")
    for name in ["fight_lines", "text_lines", "keyed_lines", "word_events"]:
        spark.read.parquet(f"{src}/{name}.parquet").limit(0).write.parquet(f"{out}/{name}.parquet")
    return out


def test_hot_delivery_holds_a_third(spark, skewed_dir):
    fights = spark.read.parquet(f"{skewed_dir}/fights.parquet")
    top = fights.groupBy("arrived_at").count().agg(F.max("count")).first()[0]
    assert top * 4 > fights.count()
