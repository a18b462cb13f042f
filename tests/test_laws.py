"""Laws that tie the jobs together, checked on the odd tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from arenaflow.operators.custom import accumulate, flat_map_python, tree_reduce
from arenaflow.plans import arrival, custom_jobs, fight_tables, watermarks
from arenaflow.plans.common import fights, write_fight_json_windows
from arenaflow.schemas import FIGHT_FIELDS
from arenaflow.sinks.files import write_lines_sharded


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    return str(data_root / "odd")


def _bag(df):
    return sorted((tuple((v is None, v if v is not None else 0) for v in r) for r in df.collect()))


def test_union_doubles_every_row(spark, odd):
    assert arrival.union_fights_twice(spark, odd).count() == 2 * fights(spark, odd).count()


def test_merge_of_named_sides_equals_enrichment(spark, odd):
    a = arrival.merge_fight_sides(spark, odd)
    b = arrival.enrich_fights(spark, odd)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dedupe_has_one_row_per_window_and_fight(spark, odd):
    d = arrival.dedupe_fights_per_window(spark, odd)
    assert d.groupBy("window_start", "fightUUID").count().filter("count > 1").count() == 0


def test_kept_and_late_words_are_all_words(spark, odd):
    kept = watermarks.word_windows(spark, odd).count()
    late = watermarks.late_word_rows(spark, odd).count()
    assert kept + late == spark.read.parquet(f"{odd}/word_events.parquet").count()


def test_kept_and_late_fights_are_all_timed_fights(spark, odd):
    timed = fights(spark, odd).filter(F.col("endTimestamp").isNotNull())
    late = watermarks.late_fight_rows(spark, odd).count()
    totals = watermarks.watermarked_score_totals(spark, odd)
    all_totals = timed.agg(F.sum((F.coalesce("player1SkillRate", F.lit(0)) + F.coalesce("player2SkillRate", F.lit(0))) / 2)).first()[0]
    late_rows = watermarks.late_fight_rows(spark, odd).select("fightUUID", "source_file", "arrived_at", "endTimestamp")
    late_sum = timed.join(late_rows.dropDuplicates(), ["fightUUID", "source_file", "arrived_at", "endTimestamp"]).agg(
        F.sum((F.coalesce("player1SkillRate", F.lit(0)) + F.coalesce("player2SkillRate", F.lit(0))) / 2)
    ).first()[0]
    assert late > 0
    assert totals.agg(F.sum("total")).first()[0] + (late_sum or 0) == pytest.approx(all_totals)


def test_custom_jobs_equal_their_plain_forms(spark, odd):
    assert _bag(fight_tables.custom_flat_map_sides(spark, odd)) == _bag(fight_tables.fight_sides_job(spark, odd))
    assert _bag(fight_tables.custom_band_router(spark, odd)) == _bag(fight_tables.skill_bands(spark, odd))
    reduced = {r.window_start: r.total for r in custom_jobs.custom_reduce_score_totals(spark, odd).collect()}
    plain = {r.window_start: r.total for r in arrival.window_score_totals(spark, odd).collect()}
    assert reduced.keys() == plain.keys()
    assert all(reduced[k] == pytest.approx(plain[k]) for k in plain)


def test_tree_reduce_is_split_independent(spark):
    # A hot key with many rows and small fan-in forces several levels.
    df = spark.range(0, 5000).select((F.col("id") % 3 == 0).cast("int").alias("k"), F.col("id").cast("double").alias("v"))
    deep = {r.k: r.value for r in tree_reduce(df, ["k"], F.col("v"), lambda a, b: a + b, fan_in=8).collect()}
    flat = {r.k: r.s for r in df.groupBy("k").agg(F.sum("v").alias("s")).collect()}
    assert deep == flat
    biggest = {r.k: r.value for r in tree_reduce(df, ["k"], F.col("v"), lambda a, b: F.greatest(a, b), fan_in=8).collect()}
    assert biggest == {0: 4999.0, 1: 4998.0}


def test_accumulator_mean_matches_avg(spark):
    df = spark.range(0, 3000).select((F.col("id") % 2).alias("player1Id"), (F.col("id") / 7).alias("player1SkillRate"))
    acc = accumulate(df, ["player1Id"], custom_jobs.mean_zero(), custom_jobs.mean_add, custom_jobs.mean_merge,
                     custom_jobs.mean_finish, out="m", fan_in=16)
    got = {r.player1Id: r.m for r in acc.collect()}
    want = {r.player1Id: r.m for r in df.groupBy("player1Id").agg(F.avg("player1SkillRate").alias("m")).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_python_flat_map_matches_column_flat_map(spark, odd):
    src = fights(spark, odd).select(*FIGHT_FIELDS)

    def sides(row):
        for side in (1, 2):
            cid = row[f"player{side}CharacterId"]
            yield {"side": side, "characterId": 0 if cid is None or cid != cid else int(cid), "fightUUID": row["fightUUID"]}

    py = flat_map_python(src, sides, "side int, characterId int, fightUUID string")
    col = fight_tables.custom_flat_map_sides(spark, odd).select("side", "characterId", "fightUUID")
    assert _bag(py) == _bag(col)


def test_sharded_export_writes_exactly_three_files(spark, odd, scratch):
    out = f"{scratch}/sharded"
    write_lines_sharded(spark.read.parquet(f"{odd}/text_lines.parquet"), out, 3)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 3


def test_windowed_output_has_at_most_three_files_per_window(spark, odd, scratch):
    out = f"{scratch}/windows"
    write_fight_json_windows(arrival.union_twice_windows(fights(spark, odd)), out, 3)
    dirs = [d for d in Path(out).iterdir() if d.is_dir()]
    assert dirs
    assert max(len([f for f in d.iterdir() if f.name.startswith("part-")]) for d in dirs) <= 3


def test_export_fights_json_round_trips(spark, odd):
    from arenaflow.schemas import FIGHT_SCHEMA

    lines = fight_tables.export_fights_json(spark, odd)
    parsed = lines.select(F.from_json("json", FIGHT_SCHEMA).alias("r")).select("r.*")
    assert _bag(parsed) == _bag(fights(spark, odd).select(*FIGHT_FIELDS))
    assert lines.filter(F.col("json").contains("CharacterName\":null")).count() == 0


def test_shard_sizing_gives_small_windows_one_file(spark, scratch):
    from pyspark.sql import functions as F

    from arenaflow.sinks.files import shard_counts, write_windowed_lines

    # Window 0 holds 5 rows, window 10 s holds 400: with 100 rows per file the first gets one
    # file and the second three shards (two shards may share a writer task, hence one file).
    rows = [(0, f"a{i}") for i in range(5)] + [(10_000, f"b{i}") for i in range(400)]
    df = spark.createDataFrame(rows, "t long, value string").select(
        F.timestamp_millis("t").alias("window_start"), "value"
    )
    counts = df.groupBy("window_start").agg(F.count(F.lit(1)).alias("rows"))
    out = f"{scratch}/sized"
    write_windowed_lines(df, out, "value", 3, ["value"], per_window=shard_counts(counts, 3, rows_per_file=100))
    files = {d.name: len([f for f in d.iterdir() if f.name.startswith("part-")]) for d in Path(out).iterdir() if d.is_dir()}
    assert files["window_start_ms=0"] == 1
    assert 2 <= files["window_start_ms=10000"] <= 3


def test_python_flat_map_gets_nulls_as_none(spark):
    rows = spark.createDataFrame([(1,), (None,)], "n int")
    found = flat_map_python(rows, lambda row: [row] * (2 if row["n"] is None else 1), "n int")
    assert sorted((r.n for r in found.collect()), key=str) == [1, None, None]
