"""Caller-supplied reducers on hot groups, nulls and empty tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from arenaflow.operators.custom import PythonAccumulator, partial_accumulators, reduce_python, tree_reduce


def _groups(spark):
    rows = [("hot", i % 100) for i in range(5000)] + [("mixed", None), ("mixed", 7), ("nulls", None), ("nulls", None), (None, 3)]
    return spark.createDataFrame(rows, "k string, v int").repartition(4)


WANT = {"hot": 99, "mixed": 7, "nulls": None, None: 3}


def test_reducers_skip_nulls(spark):
    df = _groups(spark)
    columns = tree_reduce(df, ["k"], F.col("v"), lambda a, b: F.greatest(a, b), out="v", fan_in=64)
    assert {r.k: r.v for r in columns.collect()} == WANT
    # An opaque function that fails if it ever sees a null.
    python = reduce_python(df, ["k"], "v", lambda a, b: a + (b - a) * (b > a))
    assert {r.k: r.v for r in python.collect()} == WANT
    assert reduce_python(df.limit(0), ["k"], "v", max).isEmpty()
    assert tree_reduce(df.limit(0), ["k"], F.col("v"), lambda a, b: a + b).isEmpty()


def test_one_value_per_key_and_task_is_shuffled(spark):
    df = _groups(spark)
    logic = PythonAccumulator(int, lambda n, row: n + 1, lambda a, b: a + b, lambda n: {"n": n})
    parts = partial_accumulators(df, ["k"], logic)
    assert parts.where("k = 'hot'").count() <= df.rdd.getNumPartitions()
