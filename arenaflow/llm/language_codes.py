"""Language identification with error-correcting output codes over byte trigrams.

Each language has a codeword. One binary classifier per bit sums the evidence of a text's
trigrams for that bit; the language whose codeword the bits contradict least wins.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.tokens import slices, text_buffers

_BINS = 1 << 14
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[0x41:0x5B] += 32
# Digits, marks and white space all count as one separator.
_LOWER[[b for b in range(128) if not chr(b).isalpha()]] = 0


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each trigram that holds a letter, and the number of its text."""
    data, offsets = text_buffers(texts)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    b = _LOWER[data]
    if len(b) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    code = (b[:-2] * np.uint32(0x9E3779B1)) ^ (b[1:-1] * np.uint32(0x85EBCA77)) ^ (b[2:] * np.uint32(0xC2B2AE3D))
    good = (owner[2:] == owner[:-2]) & ((b[:-2] | b[1:-1] | b[2:]) > 0)
    return ((code * np.uint32(0x27D4EB2F)) >> np.uint32(18))[good].astype(np.int64), owner[2:][good]


def codewords(count: int) -> np.ndarray:
    """``count`` rows of bits, 0 or 1, that differ in as many places as a short search finds."""
    rng = np.random.default_rng(0)
    width = max(7, 6 * int(np.ceil(np.log2(max(count, 2)))))
    best, least = np.zeros((count, width), np.int64), -1
    for _ in range(200):
        bits = rng.permuted(np.tile(np.arange(count) % 2, (width, 1)), axis=1).T
        apart = min(((a != b).sum() for i, a in enumerate(bits) for b in bits[:i]), default=0) if count < 40 else 0
        if apart > least:
            best, least = bits, apart
    return best


@dataclass
class LanguageModel:
    """Languages, their codewords, and per bit the evidence of each trigram bin."""

    languages: list[str]
    codes: np.ndarray
    evidence: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Per text: the language, a score from 0 to 1, and whether the runner-up comes close."""
        lettered = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool)
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        bins, owner = _trigrams(texts)
        margins = np.stack([np.bincount(owner, row[bins], len(texts)) for row in self.evidence], axis=1)
        # Each bit's loss grows with how strongly it contradicts the codeword.
        signs = 2 * self.codes - 1
        loss = np.logaddexp(0, -margins[:, None, :] * signs[None]).sum(axis=2)
        order = np.argsort(loss, axis=1, kind="stable")
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        score = np.where(lettered, share.max(axis=1) / share.sum(axis=1), 0.0)
        names = [self.languages[i] if known else "und" for i, known in zip(order[:, 0], lettered)]
        return names, score, ~lettered | (score < 0.9)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the trigrams of all texts with a language. The driver gets one row per language and bin."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_BINS, np.int64))
        for part in slices(batches, "text"):
            bins, owner = _trigrams(part.column("text"))
            coded = part.column("lang").dictionary_encode()
            lang = coded.indices.to_numpy()[owner]
            for i, name in enumerate(coded.dictionary.to_pylist()):
                totals[name] += np.bincount(bins[lang == i], minlength=_BINS)
        for name, total in totals.items():
            used = np.flatnonzero(total)
            columns = [pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(total[used])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "bin", "n"])

    known = docs.select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").cast("string").alias("lang"))
    counted = known.dropna().mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.full((len(languages), _BINS), 0.5)
    np.add.at(counts, (np.searchsorted(languages, table["lang"].to_numpy(str)), table["bin"].to_numpy(int)), table["n"].to_numpy(float))
    shares = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, codes, np.zeros((codes.shape[1], _BINS)))
    # Languages count alike on either side of a bit, however many texts they have.
    evidence = [np.log(shares[bit == 1].mean(axis=0) / shares[bit == 0].mean(axis=0)) for bit in codes.T]
    return LanguageModel(languages, codes, np.stack(evidence))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``lang_pred``, ``score`` and ``ambiguous`` of each row.

    Null texts and those without a letter are ``und`` with score 0. Other columns are left out.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            names, score, unsure = model.predict(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(names, pa.string()), pa.array(score), pa.array(unsure)],
                names=["id", "lang_pred", "score", "ambiguous"],
            )

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(label, f"id {kind}, lang_pred string, score double, ambiguous boolean").withColumnRenamed("id", id_col)


def held_out() -> Column:
    """Documents that are never learned from: a fifth, by a check sum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from those that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
