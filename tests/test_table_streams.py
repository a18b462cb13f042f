"""Stream jobs over the tables against the tables themselves."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from arenaflow.plans import table_streams
from arenaflow.sinks.files import write_lines_sharded


def test_cogroup_holds_two_sides_of_every_fight(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = table_streams.windowed_stream_cogroup(spark, folder)
    sides = found.agg(F.sum(F.size("sides"))).first()[0]
    assert sides == 2 * spark.read.parquet(f"{folder}/fights.parquet").count()


@pytest.mark.parametrize("rows", [0, 2, 3, 500])
def test_sharded_lines_make_exactly_three_files(spark, scratch, rows):
    lines = spark.range(rows).selectExpr("cast(id as string) as value").repartition(5)
    write_lines_sharded(lines, f"{scratch}/lines", 3)
    assert len(list(Path(scratch).glob("lines/part-*"))) == 3
    assert {r.value for r in spark.read.text(f"{scratch}/lines").collect()} == {str(i) for i in range(rows)}
