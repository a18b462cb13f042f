"""Caller-supplied logic: flat maps, reductions and accumulators.

Logic is passed as column functions, so it runs inside Spark's generated code.
Reductions never gather a whole group: values are folded in bounded chunks,
level by level (a tree), which is valid because the caller's function is
associative and commutative.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenaflow.config import checkpoint_root

# Largest number of values folded together in one group of one level.
DEFAULT_FAN_IN = 1024

# Most keys whose Python accumulators a task holds before it passes them on.
MAX_HELD_KEYS = 100_000


def flat_map(df: DataFrame, fn: Callable[[Column], Column]) -> DataFrame:
    """Apply per-row logic returning zero or more rows per row.

    ``fn`` receives the row as a struct column and returns an array of structs; each
    struct becomes one output row (an empty array drops the row). Narrow: no shuffle.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(fn(row)))


def flat_map_python(
    df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: T.StructType | str
) -> DataFrame:
    """Opaque Python per-row logic, for rules no column expression can state.

    Runs in Arrow batches through ``mapInArrow``; ``fn`` maps one row (a dict, with
    ``None`` for nulls) to zero or more output dicts. Slower than ``flat_map``; use it
    only when needed.
    """
    out_schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    kinds = df.sparkSession.createDataFrame([], out_schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [out for record in batch.to_pylist() for out in fn(record)]
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    return df.mapInArrow(run, out_schema)


def _fold(arr: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Fold an array with ``merge``, starting from its first element; an empty one gives null."""
    return F.aggregate(F.slice(arr, 2, F.greatest(F.size(arr), F.lit(1))), F.get(arr, F.lit(0)), merge)


def tree_reduce(
    df: DataFrame,
    keys: list[str],
    value: Column,
    merge: Callable[[Column, Column], Column],
    out: str = "value",
    fan_in: int = DEFAULT_FAN_IN,
) -> DataFrame:
    """Reduce ``value`` per ``keys`` with an associative, commutative ``merge``.

    Null values are skipped, so ``merge`` never sees one; a key with no other value gives null.

    Each level splits every key into buckets by a content hash so that a bucket
    holds about ``fan_in`` values, folds each bucket, and feeds the partial results
    to the next level; a last grouping by ``keys`` alone folds at most ``fan_in``
    partials. A key with a third of all rows is thus spread over many tasks, and
    no single list grows beyond about ``fan_in`` values. The bucket hash is a pure
    function of the row, so retried tasks rebuild the same buckets.
    """
    checkpoint_root(df.sparkSession)
    level = df.select(*keys, value.alias("_v"), F.xxhash64(*[F.col(c) for c in df.columns]).alias("_h"))
    depth = 0
    while True:
        largest = level.groupBy(*keys).count().agg(F.max("count")).first()[0]
        if largest is None or largest <= fan_in:
            break
        buckets = -(-largest // fan_in)
        salt = F.pmod(F.col("_h"), F.lit(buckets))
        level = (
            level.groupBy(*keys, salt.alias("_salt"))
            .agg(F.collect_list("_v").alias("_vs"), F.min("_h").alias("_h"))
            .select(*keys, _fold(F.col("_vs"), merge).alias("_v"), F.xxhash64("_h", "_salt", F.lit(depth)).alias("_h"))
            .checkpoint()
        )
        depth += 1
    return level.groupBy(*keys).agg(F.collect_list("_v").alias("_vs")).select(
        *keys, _fold(F.col("_vs"), merge).alias(out)
    )


def accumulate(
    df: DataFrame,
    keys: list[str],
    create: Column,
    add: Callable[[Column, DataFrame], Column],
    merge: Callable[[Column, Column], Column],
    finish: Callable[[Column], Column],
    out: str = "value",
    fan_in: int = DEFAULT_FAN_IN,
) -> DataFrame:
    """Aggregate with a caller accumulator: empty value, add step, merge, finish.

    Each row becomes ``add(create, row)`` (a one-row accumulator), accumulators are
    merged by ``tree_reduce`` (so the result cannot depend on how rows were split),
    and ``finish`` turns the merged accumulator into the output value.
    """
    single = add(create, df)
    merged = tree_reduce(df, keys, single, merge, out="_acc", fan_in=fan_in)
    return merged.select(*keys, finish(F.col("_acc")).alias(out))


@dataclass(frozen=True)
class PythonAccumulator:
    """A caller's own aggregate, for state that no column can hold (any object that pickles).

    ``create`` makes an empty accumulator, ``add`` takes in one row (a dict), ``merge`` joins two
    accumulators and ``finish`` turns one into the output fields. ``add`` and ``merge`` return the
    accumulator; how rows are divided and in which order they come must not matter.
    """

    create: Callable[[], Any]
    add: Callable[[Any, dict], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], dict]


def partial_accumulators(df: DataFrame, keys: list[str], logic: PythonAccumulator) -> DataFrame:
    """``keys`` and ``acc``: each task's rows folded before any shuffle, about one row per key and task.

    Works on batch and streaming frames.
    """
    kinds = df.sparkSession.createDataFrame([], df.select(*keys).schema.add("acc", "binary"))
    arrow = kinds.toArrow().schema

    def out(held: dict) -> pa.RecordBatch:
        rows = [{**dict(zip(keys, key)), "acc": pickle.dumps(acc)} for key, acc in held.items()]
        return pa.RecordBatch.from_pylist(rows, schema=arrow)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        for batch in batches:
            for row in batch.to_pylist():
                key = tuple(row[k] for k in keys)
                held[key] = logic.add(held[key] if key in held else logic.create(), row)
                if len(held) >= MAX_HELD_KEYS:
                    yield out(held)
                    held = {}
        if held:
            yield out(held)

    return df.mapInArrow(fold, kinds.schema)


def accumulate_python(df: DataFrame, keys: list[str], logic: PythonAccumulator, schema: str) -> DataFrame:
    """Aggregate with Python logic: ``keys`` and the fields of ``finish``, whose types ``schema`` gives.

    Partial accumulators arrive sorted by key and are merged one by one, so a group of any size
    takes the room of two accumulators.
    """
    parts = partial_accumulators(df, keys, logic)
    fields = T.StructType([*df.select(*keys).schema.fields, *T.StructType.fromDDL(schema).fields])
    arrow = df.sparkSession.createDataFrame([], fields).toArrow().schema

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                key, acc = tuple(row[k] for k in keys), pickle.loads(row["acc"])
                if key == current:
                    total = logic.merge(total, acc)
                    continue
                if current is not None:
                    done.append({**dict(zip(keys, current)), **logic.finish(total)})
                current, total = key, acc
            yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if current is not None:
            yield pa.RecordBatch.from_pylist([{**dict(zip(keys, current)), **logic.finish(total)}], schema=arrow)

    return parts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merge, fields)


def reduce_python(df: DataFrame, keys: list[str], value: str, merge: Callable[[Any, Any], Any]) -> DataFrame:
    """Reduce ``value`` per ``keys`` with an opaque associative, commutative Python function.

    Null values are skipped; a key with no other value gives null.
    """

    def both(a: Any, b: Any) -> Any:
        return b if a is None else a if b is None else merge(a, b)

    logic = PythonAccumulator(lambda: None, lambda acc, row: both(acc, row[value]), both, lambda acc: {value: acc})
    return accumulate_python(df.select(*keys, value), keys, logic, f"`{value}` {df.schema[value].dataType.simpleString()}")
