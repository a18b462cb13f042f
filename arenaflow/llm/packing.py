"""Packing of token pieces into training sequences of one length, best fit first."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.subwords import word_encoder
from arenaflow.llm.tables import written
from arenaflow.llm.tokens import slices


class OpenWindows:
    """Open windows in a segment tree over their remaining capacity."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._used = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, window: int, left: int) -> None:
        self._windows[left].append(window)
        node = self._leaves + left
        while node:
            self._used[node] += 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``length``."""
        node = self._leaves + length
        if not self._used[node]:
            # Climb until a subtree to the right has a window, then go down its left edge.
            while node > 1 and (node & 1 or not self._used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._used[2 * node] else 2 * node + 1
        left = node - self._leaves
        while node:
            self._used[node] -= 1
            node >>= 1
        return self._windows[left].pop(), left


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece; ``lengths`` are in falling order."""
    open_windows, opened = OpenWindows(capacity), 0
    windows, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        window, left = open_windows.take(length) or (opened, capacity)
        opened += window == opened
        windows[i], offsets[i] = window, capacity - left
        if left > length:
            open_windows.add(window, left - length)
    return windows, offsets


def token_pieces(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", window: int = 4096, end_id: int = 2
) -> DataFrame:
    """Encode whole texts and cut those longer than ``window`` into full windows and a rest.

    ``tokenizer`` is a vocabulary file that every executor can read. A null text is empty
    and gives the end id alone. Returns one row per piece: the id, ``start`` (ids of the text
    before it), ``length``, ``doc_tokens`` and ``ids`` (binary: unsigned little-endian 32-bit).
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for part in slices(batches, "text", 4 << 20):
            ids, bounds = encoder.encode(part.column("text"), end_id)
            total = np.diff(bounds)
            pieces = -(-total // window)
            owner = np.repeat(np.arange(len(total)), pieces)
            start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            length = np.minimum(total[owner] - start, window)
            raw, first = ids.astype("<u4").tobytes(), bounds[owner] + start
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(pa.array(owner)),
                    pa.array(start),
                    pa.array(length),
                    pa.array(total[owner]),
                    pa.array([raw[4 * a : 4 * b] for a, b in zip(first, first + length)], pa.binary()),
                ],
                names=["id", "start", "length", "doc_tokens", "ids"],
            )

    texts = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text")
    )
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def pack(pieces: DataFrame, window: int = 4096, pool: int = 50_000) -> DataFrame:
    """Place each piece in a window: adds ``sequence_id`` and ``offset``.

    ``length`` must be from 1 to ``window``. Pieces are dealt at random into pools of about
    ``pool`` rows and each pool is packed by itself, longest piece first, into the fullest
    window with room. Only a pool's last windows stay part empty. ``pieces`` is read twice.
    """
    pools = max(1, round(pieces.count() / pool))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", *(c for c in group if c != "length")], ascending=False, kind="stable")
        windows, offsets = best_fit(group["length"].to_numpy(), window)
        # Windows of pool p have the numbers p, p + pools, p + 2 * pools and so on.
        return group.drop(columns="pool").assign(sequence_id=windows * pools + group["pool"].iloc[0], offset=offsets)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("pool", F.pmod(F.xxhash64(*pieces.columns), F.lit(pools)))
    return dealt.groupBy("pool").applyInPandas(place, f"{kinds}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document lies in 4096-token sequences, with a check sum of its ids."""
    pieces = token_pieces(docs, tokenizer)
    summed = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack(written(summed, "packing"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents with the lower-case word vocabulary in ``$TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer)
