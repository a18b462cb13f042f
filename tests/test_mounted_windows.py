"""Windows in a mounted folder: the same lines as in any other store, and only the shards' own files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from arenaflow.sinks import files
from arenaflow.sinks.files import read_windowed_lines, replace_windowed_lines, shard_counts


def _bag(rows):
    return sorted(map(str, rows.collect()))


def _files(folder):
    return {name for _, _, names in os.walk(folder) for name in names}


def test_a_shard_left_without_lines_loses_its_old_ones(spark, scratch):
    def write(values, window=0):
        rows = spark.createDataFrame([(v,) for v in values], "line string")
        rows = rows.withColumn("window_start", F.timestamp_seconds(F.lit(window)))
        sizes = shard_counts(rows.groupBy("window_start").agg(F.count("*").alias("rows")), 3, rows_per_file=1)
        replace_windowed_lines(rows, f"file:{scratch}/w", "line", 3, per_window=sizes)

    def lines():
        return sorted((r.n, r.value) for r in read_windowed_lines(spark, f"file:{scratch}/w").select(F.unix_seconds("window_start").alias("n"), "value").collect())

    write([f"a{i}" for i in range(50)])
    write(["other"], 5)
    assert len(os.listdir(f"{scratch}/w/window_start_ms=0")) == 3
    same = ["é\r", *["é\r"] * 59]
    write(same)
    assert lines() == [*((0, v) for v in same), (5, "other")]
    write(["", " x", ""], 5)
    assert lines() == [*((0, v) for v in same), (5, ""), (5, ""), (5, " x")]
