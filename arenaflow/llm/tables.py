"""Intermediate tables in the shared checkpoint folder, and groups of sorted rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from arenaflow.config import job_dir


# Spark removes the shuffle files of a query when it ends, not when its plan is forgotten.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str, lean: bool = False) -> DataFrame:
    """Write ``df`` once and read it back: later steps don't recompute it if executors are lost.

    With ``lean``, the table is compressed harder, and the shuffle files behind it are removed
    as soon as it is written.
    """
    spark = df.sparkSession
    path = f"{job_dir(spark, name)}/table"
    before = spark.conf.get(_CLEAN_UP, None)
    if lean:
        spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path, compression="zstd" if lean else None)
    finally:
        if lean:
            spark.conf.unset(_CLEAN_UP) if before is None else spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def consecutive(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each run of equal values in the integer column ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(batch)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if held and held[0].column(key)[0] != batch.column(key)[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)
