"""Removal of long byte strings that occur more than once, found with run-length indexes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.repeats import WindowRule, _runs, covered, keyed_texts, repeated_ranges, with_ranges
from arenaflow.llm.run_index import RunIndex
from arenaflow.llm.tokens import byte_tokens, slices


def _mark(length: int, strings: list[bytes], copies: np.ndarray) -> list[np.ndarray]:
    """Index a bucket of strings and mark the windows that start anywhere else in it."""
    # UTF-8 never uses the byte 255, so one more than each byte leaves zero to end a string.
    text = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8) + np.uint8(1)
    long_enough = RunIndex.build(text).matching_statistics() >= length
    out, at = [], 0
    for string, count in zip(strings, copies):
        windows = len(string) - length + 1
        out.append(long_enough[at : at + windows] | (count > 1))
        at += len(string) + 1
    return out


def drop_repeated_strings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Texts count as UTF-8 bytes; a null text is empty. Every occurrence goes, the first one
    too, and strings are judged on the input. Returns one row per input row: the id,
    ``n_bytes``, ``removed`` (array of ``start, end`` byte ranges that don't touch) and
    ``kept`` (binary: a range can end inside a character). Rows that repeat an id and a
    text count as copies of each other. Other columns are left out.
    """
    gram = max(1, length // 2)
    rule = WindowRule(byte_tokens, length, gram, lambda strings, copies: _mark(length, strings, copies), settled=True)
    texts = keyed_texts(docs, id_col, text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            tokens = byte_tokens(part.column("text"))
            gone = covered(tokens.bounds, part.column("ranges"))
            kept, removed = [], []
            for a, b in zip(tokens.bounds, tokens.bounds[1:]):
                kept.append(tokens.data[a:b][~gone[a:b]].tobytes())
                removed.append([{"start": int(x), "end": int(y)} for x, y in zip(*_runs(gone[a:b]))])
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(np.diff(tokens.bounds)),
                    pa.array(removed, spans),
                    pa.array(kept, pa.binary()),
                ],
                names=["id", "n_bytes", "removed", "kept"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return with_ranges(texts, repeated_ranges(texts, rule)).mapInArrow(keep, schema).withColumnRenamed("id", id_col)


def repeated_byte_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 400-byte strings leaves of each document."""
    cleaned = drop_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
