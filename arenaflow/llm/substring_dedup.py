"""Removal of word sequences that occur more than once, counted in minimiser buckets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from arenaflow.llm.repeats import WindowRule, covered, keyed_texts, repeated_ranges, with_ranges
from arenaflow.llm.tokens import slices, word_tokens


def _mark(size: int, strings: list[bytes], copies: np.ndarray) -> list[np.ndarray]:
    """Unpack the windows of each string, sort them, and mark those that stand there twice."""
    windows: list[tuple[bytes, int, int]] = []
    marks = []
    for number, string in enumerate(strings):
        words = string.split()
        count = len(words) - size + 1
        marks.append(np.zeros(count, bool))
        windows += [(b" ".join(words[i : i + size]), number, i) for i in range(count)]
    windows.sort()
    for _, same in groupby(windows, key=lambda window: window[0]):
        places = [(number, i) for _, number, i in same]
        if len(places) > 1 or copies[places[0][0]] > 1:
            for number, i in places:
                marks[number][i] = True
    return marks


def _rule(size: int) -> WindowRule:
    return WindowRule(word_tokens, size, max(1, size * 2 // 7), lambda strings, copies: _mark(size, strings, copies))


def _without(words: list[bytes], gone: np.ndarray) -> bytes:
    return b" ".join(w for w, drop in zip(words, gone) if not drop) if gone.any() else b" ".join(words)


def drop_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 35
) -> DataFrame:
    """Remove every word covered by ``size`` consecutive words that also start elsewhere.

    Words are runs without ASCII white space, taken as they are; a null text has none.
    Every occurrence goes, the first one too, and windows are judged on the input. Returns
    one row per input row: the id, ``n_words``, ``n_removed`` and ``kept`` (the other words,
    joined by one space). Rows that repeat an id and a text count as copies of each other.
    Other columns are left out; :func:`clean_passages` keeps them.
    """
    texts = keyed_texts(docs, id_col, text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            tokens = word_tokens(part.column("text"))
            gone = covered(tokens.bounds, part.column("ranges"))
            removed = np.append(0, np.cumsum(gone))[tokens.bounds]
            spans = zip(part.column("text"), tokens.bounds, tokens.bounds[1:])
            kept = [_without(text.as_buffer().to_pybytes().split(), gone[a:b]) for text, a, b in spans]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(np.diff(tokens.bounds)),
                    pa.array(np.diff(removed)),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                names=["id", "n_words", "n_removed", "kept"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_words long, n_removed long, kept string"
    return with_ranges(texts, repeated_ranges(texts, _rule(size))).mapInArrow(keep, schema).withColumnRenamed("id", id_col)


def clean_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 35) -> DataFrame:
    """``docs`` with all its columns, its texts without the words :func:`drop_repeated_passages` removes.

    A text without repeats stays exactly as it is; the words left of the others are joined
    by one space.
    """
    texts = keyed_texts(docs, id_col, text_col)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col])
    text = F.col(f"`{text_col}`").cast("string")
    whole = docs.select(F.col(f"`{id_col}`").alias("id"), F.hash(F.coalesce(text, F.lit(""))).alias("tag"), text.alias("text"), row.alias("row"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            tokens = word_tokens(part.column("text"))
            gone = covered(tokens.bounds, part.column("ranges"))
            kept = []
            for text, a, b in zip(part.column("text"), tokens.bounds, tokens.bounds[1:]):
                changed = gone[a:b].any()
                kept.append(_without(text.as_py().encode().split(), gone[a:b]).decode() if changed else text.as_py())
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(kept, pa.string())], names=["row", "text"])

    schema = StructType([whole.schema["row"], StructField("text", StringType())])
    cleaned = with_ranges(whole, repeated_ranges(texts, _rule(size))).mapInArrow(clean, schema)
    return cleaned.select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


def repeated_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 35-word passages leaves of each document."""
    cleaned = drop_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
