"""Structured Streaming jobs: stream equals batch, restarts neither lose nor repeat.

Words and fight lines below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from arenaflow.operators.custom import PythonAccumulator, accumulate_python
from arenaflow.plans import arrival
from arenaflow.plans.ingest_jobs import read_ingested, read_quarantine
from arenaflow.plans.watermarks import dedupe_job, mean_skill_job, opponent_lists_job, score_totals_job, word_rows_job
from arenaflow.schemas import  LANDED_FIGHT_SCHEMA, WORD_EVENT_SCHEMA
from arenaflow.streaming import jobs
from arenaflow.streaming.accumulators import current_figures, start_accumulator
from arenaflow.streaming.event_time import closed_windows, open_windows, start_event_time_job
from arenaflow.streaming.sources import watch_landed_lines
from edge_rows import  edge_fights
from landing import land_parquet, land_text

UTC = dt.timezone.utc
WORDS_ARROW = pa.schema([("value", pa.string()), ("event_time", pa.timestamp("us", tz="UTC")), ("arrived_at", pa.timestamp("us", tz="UTC"))])


def at(seconds: float) -> dt.datetime:
    return dt.datetime(2025, 6, 2, tzinfo=UTC) + dt.timedelta(seconds=seconds)


# Deliveries of (arrival second, [(word, event second)]). "late1" falls in a window that
# the immediately preceding delivery closed; "late2" in one closed two deliveries earlier.
DELIVERIES = [
    (100, [("a", 10), ("b", 20), ("b", 20)]),
    (101, [("c", 35)]),
    (102, [("late1", 25), ("d", 59)]),
    (103, [("late2", 29), ("e", 61), ("", 61)]),
    (104, [("E", 62), ("é", 90)]),
]


def _land_words(folder, deliveries):
    for arrival, words in deliveries:
        rows = [{"value": w, "event_time": at(t), "arrived_at": at(arrival)} for w, t in words]
        land_parquet(folder, rows, WORDS_ARROW, at(arrival))


@pytest.mark.parametrize("files", [1, 3, 100])
def test_word_windows_equal_their_batch_form_after_restarts(spark, scratch, files):
    land, out = f"{scratch}/land", f"{scratch}/out"
    job = word_rows_job(30)
    emitted = []

    def drain():
        data = spark.readStream.schema(WORD_EVENT_SCHEMA).option("maxFilesPerTrigger", files).parquet(land)
        start_event_time_job(data, job, out, emit=lambda rows: emitted.extend(rows.collect())).awaitTermination()

    _land_words(land, DELIVERIES[:2])
    drain()
    # The last delivery goes on after the restart: its own first word must not close its window.
    _land_words(land, [(102, [("late1", 25), ("d", 95)])])
    drain()
    _land_words(land, [(102, [("still in time", 59)]), *DELIVERIES[3:]])
    drain()
    stored = spark.read.schema(WORD_EVENT_SCHEMA).parquet(land)
    closed = closed_windows(stored, job, out).collect()
    assert sorted(closed) == sorted(emitted)
    got = sorted(closed + open_windows(stored, job, out).collect())
    assert got == sorted(job.result(stored).collect())
    assert sorted(r.value for r in got) == sorted(["a", "b", "b", "c", "d", "still in time", "é"])


def _fight_line(i: int) -> str:
    return (
        f'{{"fightUUID":"u{i}","player1Id":{i},"player2Id":{i + 1},"player1CharacterId":1,'
        f'"player2CharacterId":2,"player1SkillRate":0.5,"player2SkillRate":1.5,"endTimestamp":{1748822400000 + i}}}'
    )


def _land_fight_files(folder, first, count):
    for f in range(first, first + count):
        lines = [_fight_line(f * 10 + j) for j in range(3)] + ["", "not json", _fight_line(f * 10) + "\r"]
        land_text(folder, f"fight-{f:03d}", lines, at(1000 + f))


def test_stream_ingest_restarts_without_loss_or_repeats(spark, scratch):
    land = f"{scratch}/landing"
    out, ck = f"{scratch}/ingested", f"{scratch}/ck"
    _land_fight_files(land, 0, 4)
    lines = watch_landed_lines(spark, land, max_files_per_trigger=1)
    jobs.start_ingest(lines, out, ck).awaitTermination()
    _land_fight_files(land, 4, 3)
    jobs.start_ingest(lines, out, ck).awaitTermination()
    jobs.start_ingest(lines, out, ck).awaitTermination()

    streamed_good = read_ingested(spark, out)
    streamed_bad = read_quarantine(spark, out)
    assert streamed_good.count() == 7 * 4
    assert streamed_bad.count() == 7
    assert streamed_good.groupBy("source_file", "line_no").count().filter("count > 1").count() == 0
    cr = streamed_good.filter(F.col("line_no") == 6).select("fightUUID").distinct().count()
    assert cr == 7


def test_landed_lines_keep_numbers_and_text(spark, scratch):
    land = f"{scratch}/landing"
    land_text(land, "fight-x", ["  a ", "", "b\r", "\tc"], at(5))
    lines = watch_landed_lines(spark, land)
    q = lines.writeStream.format("memory").queryName("landed_lines_probe").trigger(availableNow=True).start()
    q.awaitTermination()
    got = sorted((r.line_no, r.value) for r in spark.sql("select * from landed_lines_probe").collect())
    assert got == [(1, "  a "), (2, ""), (3, "b\r"), (4, "\tc")]


FIGHT_ARROW = pa.schema(
    [
        ("fightUUID", pa.string()), ("player1Id", pa.int32()), ("player2Id", pa.int32()),
        ("player1CharacterId", pa.int32()), ("player2CharacterId", pa.int32()),
        ("player1CharacterName", pa.string()), ("player2CharacterName", pa.string()),
        ("player1SkillRate", pa.float64()), ("player2SkillRate", pa.float64()),
        ("endTimestamp", pa.int64()), ("source_file", pa.string()), ("arrived_at", pa.timestamp("us", tz="UTC")),
    ]
)


def _edge_deliveries(spark):
    """The rows of each landed file by arrival, newest first."""
    by_arrival = {}
    for r in edge_fights(spark).collect():
        row = r.asDict()
        row["arrived_at"] = row["arrived_at"].replace(tzinfo=UTC)
        by_arrival.setdefault(row["arrived_at"], []).append(row)
    return sorted(by_arrival.items(), reverse=True)


def _bag(df):
    return sorted(tuple((v is None, str(v)) for v in r) for r in df.collect())


@pytest.mark.parametrize("make", [score_totals_job, mean_skill_job, opponent_lists_job, dedupe_job])
def test_end_time_jobs_equal_their_batch_forms(spark, scratch, make):
    land, out, job = f"{scratch}/fights", f"{scratch}/out", make()
    for arrived, rows in reversed(_edge_deliveries(spark)):
        land_parquet(land, rows, FIGHT_ARROW, arrived)
    stored = spark.read.schema(LANDED_FIGHT_SCHEMA).parquet(land)
    stream = spark.readStream.schema(LANDED_FIGHT_SCHEMA).option("maxFilesPerTrigger", 2).parquet(land)
    start_event_time_job(stream, job, out).awaitTermination()
    got = closed_windows(stored, job, out).unionByName(open_windows(stored, job, out))
    assert _bag(got) == _bag(job.result(stored)) != []


def test_python_accumulators_survive_restarts(spark, scratch):
    # The accumulator is a set, which no column could merge.
    land, out = f"{scratch}/land", f"{scratch}/out"
    logic = PythonAccumulator(set, lambda a, r: a | {r["v"]}, lambda a, b: a | b, lambda a: {"seen": len(a), "nulls": int(None in a)})
    rows = [(i % 3 or None, i % 7 or None) for i in range(100)]
    for start in (0, 50):
        spark.createDataFrame(rows[start : start + 50], "k int, v int").repartition(3).write.mode("append").parquet(land)
        stream = spark.readStream.schema("k int, v int").option("maxFilesPerTrigger", 1).parquet(land)
        start_accumulator(stream, ["k"], logic, "seen int, nulls int", out).awaitTermination()
    want = sorted(((k or 0), 7, 1) for k in (None, 1, 2))
    assert sorted(((r.k or 0), r.seen, r.nulls) for r in current_figures(spark, ["k"], out).collect()) == want
    batch = accumulate_python(spark.read.parquet(land), ["k"], logic, "seen int, nulls int")
    assert sorted(((r.k or 0), r.seen, r.nulls) for r in batch.collect()) == want
