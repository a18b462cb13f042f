"""Figures per key that stay current while files land, from a caller's own Python accumulator.

Rows are folded in the map tasks; one accumulator per key, of any type that pickles, is held in
the stream's state store and survives restarts. There are no windows, so a file that lands late
counts like any other. Each micro-batch stores the figures it changed in a folder of its own, and a
key's current figure is its newest.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from arenaflow.operators.custom import PythonAccumulator, partial_accumulators


def start_accumulator(
    rows: DataFrame, keys: list[str], logic: PythonAccumulator, schema: str, out: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``finish`` of one accumulator per key current in ``out``; ``schema`` gives its fields' types."""
    parts = partial_accumulators(rows, keys, logic)
    fields = T.StructType.fromDDL(schema)

    def merge(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total = pickle.loads(state.get[0]) if state.exists else None
        for frame in frames:
            for acc in map(pickle.loads, frame["acc"]):
                total = acc if total is None else logic.merge(total, acc)
        state.update((pickle.dumps(total),))
        figures = logic.finish(total)
        yield pd.DataFrame({**{k: [v] for k, v in zip(keys, key)}, **{f: [figures[f]] for f in fields.names}})

    result = parts.groupBy(*keys).applyInPandasWithState(
        merge, T.StructType([*parts.select(*keys).schema.fields, *fields.fields]), "acc binary", "update", GroupStateTimeout.NoTimeout
    )

    def store(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/figures/batch={batch_id}")

    writer = result.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{out}/checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def current_figures(spark: SparkSession, keys: list[str], out: str) -> DataFrame:
    """The newest figures of every key."""
    stored = spark.read.parquet(f"{out}/figures")
    values = [c for c in stored.columns if c not in (*keys, "batch")]
    newest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
    return newest.select(*keys, "newest.*")
