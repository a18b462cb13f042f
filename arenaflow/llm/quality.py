"""Quality scores from word n-grams: logistic regression trained by follow the regularised leader.

Words and runs of symbols, and pairs of neighbours among them, are hashed to a fixed number of
weights. Tasks train on their own rows from shared weights; after each round, the changes are
averaged per weight. A score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.tables import written
from arenaflow.llm.tokens import RangeHash, byte_tokens, mix, slices

BITS = 18
_AGAIN, _TEXT = 1 << BITS, (1 << BITS) + 1
# Learning rate, its damping, and the penalties on a weight's size and square.
_RATE, _DAMPING, _LASSO, _RIDGE = 0.3, 1.0, 0.05, 1.0
_WORD, _SYMBOL = 1, 2
_KIND = np.full(256, _SYMBOL, np.uint8)
_KIND[0x30:0x3A] = _KIND[0x41:0x5B] = _KIND[0x61:0x7B] = _KIND[0x80:] = _WORD
_KIND[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0


def word_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The weights' numbers of all words, symbol runs and neighbouring pairs, and the text of each.

    Each text also has a term of its own, once.
    """
    found = byte_tokens(texts)
    kind = _KIND[found.data]
    # A text's first byte starts a token even if the text before ends in the same kind.
    change = np.ones(len(kind) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[found.bounds] = True
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    real = kind[starts] > 0
    starts, ends = starts[real], ends[real]
    words = RangeHash(found.values)(starts, ends)
    owner = np.searchsorted(found.bounds, starts, "right") - 1
    near = np.flatnonzero(owner[1:] == owner[:-1])
    pairs = mix(words[near] + mix(words[near + 1]))
    codes = (np.concatenate([words, pairs]) >> np.uint64(64 - BITS)).astype(np.int64)
    # A word said twice in a row counts as such, whichever it is and with or without a symbol between.
    at = np.flatnonzero(kind[starts] == _WORD)
    again = at[1:][(words[at[1:]] == words[at[:-1]]) & (owner[at[1:]] == owner[at[:-1]])]
    each = np.arange(len(texts))
    owner = np.concatenate([owner, owner[near], owner[again], each])
    return np.concatenate([codes, np.full(len(again), _AGAIN), np.full(len(each), _TEXT)]), owner


def _scales(owner: np.ndarray, texts: int) -> np.ndarray:
    """One over the root of each text's number of terms, so that texts weigh alike."""
    return 1 / np.sqrt(np.bincount(owner, minlength=texts))


class Leader:
    """The state of the learner: a sum of gradients and one of their squares per weight."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros((2, (1 << BITS) + 2))

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - _LASSO, 0)
        return -shrunk / ((_DAMPING + np.sqrt(self.n[at])) / _RATE + _RIDGE)

    def learn(self, codes: np.ndarray, values: np.ndarray, label: bool) -> None:
        weights = self.weights(codes)
        gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
        grown = self.n[codes] + gradient**2
        self.z[codes] += gradient - (np.sqrt(grown) - np.sqrt(self.n[codes])) / _RATE * weights
        self.n[codes] = grown


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's weights with their values, at most one of each number."""
    for part in slices(batches, "text"):
        codes, owner = word_grams(part.column("text"))
        keys, counts = np.unique(owner * (2 << BITS) + codes, return_counts=True)
        owners, codes = keys >> (BITS + 1), (keys & ((2 << BITS) - 1)).astype("<i4")
        values = (counts * _scales(owner, len(part))[owners]).astype("<f4")
        cuts = np.searchsorted(owners, np.arange(len(part) + 1))
        packed = [pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for x in (codes, values)]
        yield pa.RecordBatch.from_arrays([part.column("label"), *packed], names=["label", "codes", "terms"])


def fit(texts: DataFrame, rounds: int = 4, tasks: int = 8) -> np.ndarray:
    """The weights learned from ``text, label`` (true or false) in ``rounds`` passes.

    At most ``tasks`` tasks learn at once: each sends a change for nearly every weight.
    """
    rows = written(texts.select("text", "label").mapInArrow(_terms, "label boolean, codes binary, terms binary"), "quality")
    rows = rows.coalesce(tasks)
    model = Leader()
    for _ in range(rounds):
        shared = rows.sparkSession.sparkContext.broadcast((model.z, model.n))

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, used = Leader(), np.zeros((1 << BITS) + 2)
            own.z, own.n = (x.copy() for x in shared.value)
            for batch in batches:
                for label, codes, values in zip(*(batch.column(c) for c in ("label", "codes", "terms"))):
                    codes = np.frombuffer(codes.as_buffer(), "<i4")
                    own.learn(codes, np.frombuffer(values.as_buffer(), "<f4").astype(float), label.as_py())
                    used[codes] += 1
            at = np.flatnonzero(used)
            columns = [at, used[at], (own.z - shared.value[0])[at] * used[at], (own.n - shared.value[1])[at] * used[at]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["code", "used", "z", "n"])

        parts = rows.mapInArrow(train, "code long, used double, z double, n double").groupBy("code")
        change = parts.agg((F.sum("z") / F.sum("used")).alias("z"), (F.sum("n") / F.sum("used")).alias("n")).toArrow()
        codes = change["code"].to_numpy()
        model.z[codes] += change["z"].to_numpy()
        model.n[codes] += change["n"].to_numpy()
    return model.weights()


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = 1 << 17, id_col: str = "doc_id") -> np.ndarray:
    """Weights from the texts of ``docs`` whose ``quality`` in ``labels`` is known.

    About ``most`` labelled rows are learned from at most, picked by a hash of the id. Null labels
    and null ids are left out.
    """
    known = labels.where("quality is not null").select(F.col(id_col).alias("id"), (F.col("quality") == 1).alias("label"))
    steps = 1 << 20
    share = min(1.0, most / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("id"), F.lit(steps)) < int(share * steps))
    texts = docs.select(F.col(id_col).alias("id"), "text").where("text is not null")
    return fit(texts.join(F.broadcast(picked), "id"))


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chance that each text is good: the id and ``score`` from 0 to 1. A null text is an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            codes, owner = word_grams(part.column("text"))
            sums = np.bincount(owner, shared.value[codes], len(part)) * _scales(owner, len(part))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(1 / (1 + np.exp(-sums)))], names=["id", "score"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)


def held_out() -> Column:
    """Documents whose labels are never learned from: a quarter, by a check sum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, data_dir: str, least: float = 0.7) -> DataFrame:
    """The quality of every document under a model of the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scored = score_quality(docs, fit_on_labels(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
