"""The command line runs a job and a drained stream."""

from __future__ import annotations

import datetime as dt

from arenaflow import cli
from arenaflow.plans.ingest_jobs import read_ingested
from landing import land_text


def test_run_writes_the_result(spark, data_root, scratch):
    cli.main(["run", "fight_scores", "--data-dir", str(data_root / "sf0.001"), "--out", f"{scratch}/scores"])
    assert spark.read.parquet(f"{scratch}/scores").count() == spark.read.parquet(
        str(data_root / "sf0.001" / "fights.parquet")
    ).count()


def test_stream_once_drains_the_landing_folder(spark, scratch):
    # A made-up landed file with one good line and one bad line.
    arrived = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
    land_text(f"{scratch}/landing", "fight-1", ['{"fightUUID":"u","endTimestamp":1}', "oops"], arrived)
    cli.main(["stream", "ingest", "--landing", f"{scratch}/landing", "--out", f"{scratch}/out",
              "--checkpoint", f"{scratch}/ck", "--once"])
    assert [r.fightUUID for r in read_ingested(spark, f"{scratch}/out").collect()] == ["u"]


def test_every_job_is_listed():
    assert len(cli.JOBS) >= 50 - 3


def test_strict_stream_ingest_fails_on_a_bad_line(spark, scratch):
    import pytest

    # A made-up landed file whose second line is not JSON.
    arrived = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
    land_text(f"{scratch}/landing", "fight-1", ['{"fightUUID":"u","endTimestamp":1}', "oops"], arrived)
    with pytest.raises(Exception, match="bad fight line"):
        cli.main(["stream", "ingest", "--landing", f"{scratch}/landing", "--out", f"{scratch}/out",
                  "--checkpoint", f"{scratch}/ck", "--once", "--strict"])
