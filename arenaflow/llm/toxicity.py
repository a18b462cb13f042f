"""Toxicity by compression: does a text get shorter with a dictionary of toxic language?

Two zstandard dictionaries share a background of ordinary text. One adds the beginnings of
words that are far denser in toxic texts than in others. A window that it compresses better is
a sign of toxic language. How strong a sign each saving is, and how much of a text must hold
them, is measured on texts the dictionaries have not seen.

Ordinary words may hold the same letters further in, so the first letters of each word are
written in an alphabet of their own before anything is compressed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.tokens import slices, word_tokens

# Bytes that tell words apart, with the space before them, and the most that a dictionary takes of one.
_HEAD, _LONGEST = 6, 32
# A long text counts a word up to this many times, so that no single text decides.
_REPEATS = 4
# Savings in bytes are told apart from the least to the most of these.
_LEAST, _MOST = -2, 8
# The alphabet of word beginnings: a to z, moved out of ASCII.
_MARKED = bytes(b + 128 if 97 <= b <= 122 else b for b in range(256))


def _words(text: bytes) -> list[bytes]:
    """The text's words in lower case, each with a marked beginning."""
    return [w[:_HEAD].translate(_MARKED) + w[_HEAD:] for w in text.lower().split()]


def _heads(texts: list[bytes], least_new: float = 0) -> Counter:
    """How often words begin in each way, counting places where the two words before differ.

    Copies and passages that many texts share thus count about once. Edited copies bring some
    new neighbours: a beginning that has them in less than ``least_new`` of its places is left out.
    """
    found: Counter = Counter()
    new: Counter = Counter()
    seen: set[int] = set()
    for text in texts:
        own: Counter = Counter()
        before: tuple[bytes, ...] = (b"", b"")
        for word in _words(text):
            head = (b" " + word + b" ")[:_HEAD]
            own[head] += 1
            if own[head] <= _REPEATS:
                company = hash((*before, word))
                found[head] += 1
                new[head] += company not in seen
                seen.add(company)
            before = (before[1], word)
    return Counter({head: n for head, n in new.items() if n >= least_new * found[head]})


def _common_start(words: Counter) -> bytes:
    """The longest beginning that at least half of the words share."""
    start, half = b"", words.total() / 2
    while True:
        longer: Counter = Counter()
        for word, n in words.items():
            if word.startswith(start) and len(word) > len(start):
                longer[word[: len(start) + 1]] += n
        best = max(longer, key=lambda s: (longer[s], s), default=b"")
        if not best or longer[best] < half:
            return start
        start = best


def _telling_strings(toxic: list[bytes], ordinary: list[bytes], denser: float = 15, chance: float = 1e-6) -> list[bytes]:
    """Beginnings of words that tell toxic texts from ordinary ones, the most common last.

    They are at least ``denser`` times as common among the words of toxic texts, by a margin
    that luck would give less often than about ``chance``. Ordinary texts may have them too.
    """
    bad, good = _heads(toxic, 0.2), _heads(ordinary)
    sizes = bad.total() + 1, good.total() + 1
    share = sizes[0] / sum(sizes)
    telling = {}
    for head, n in bad.items():
        other = good[head]
        margin = n * np.log(n / ((n + other) * share))
        if other:
            margin += other * np.log(other / ((n + other) * (1 - share)))
        if n / sizes[0] > denser * other / sizes[1] and margin > -np.log(chance):
            telling[head] = n
    words: dict[bytes, Counter] = {head: Counter() for head in sorted(telling, key=lambda h: (telling[h], h))}
    for text in toxic:
        for word in _words(text):
            whole = b" " + word[:_LONGEST] + b" "
            if whole[:_HEAD] in words:
                words[whole[:_HEAD]][whole] += 1
    return [_common_start(found) for found in words.values()]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    entry = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    kind = zstandard.ZstdCompressionParameters.from_level(
        13, write_content_size=False, write_checksum=False, write_dict_id=False
    )
    entry.precompute_compress(compression_params=kind)
    return zstandard.ZstdCompressor(dict_data=entry, compression_params=kind)


def savings(texts: pa.Array, ordinary: bytes, toxic: bytes, window_bytes: int) -> np.ndarray:
    """Per text, how many of its windows save how many bytes with the toxic dictionary."""
    tokens = word_tokens(texts)
    owner = tokens.text_of()
    if not len(owner):
        return np.zeros((len(texts), _MOST - _LEAST + 1))
    data = np.frombuffer(bytearray(tokens.data.tobytes().lower()), np.uint8)
    marked = np.frombuffer(_MARKED, np.uint8)
    for i in range(_HEAD):
        at = tokens.starts + i
        at = at[at < tokens.ends]
        data[at] = marked[data[at]]
    data = data.tobytes()
    # A window holds the words that start in one stretch of window_bytes of a text.
    stretch = (tokens.starts - tokens.starts[tokens.bounds[owner]]) // window_bytes
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (stretch[1:] != stretch[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(owner)) - 1
    windows = [b" " + data[a:b] for a, b in zip(tokens.starts[first], tokens.ends[last])]
    plain, other = (
        np.fromiter(map(len, map(_compressor(d).compress, windows)), np.int64, len(windows)) for d in (ordinary, toxic)
    )
    saved = np.clip(plain - other, _LEAST, _MOST) - _LEAST
    width = _MOST - _LEAST + 1
    return np.bincount(owner[first] * width + saved, minlength=len(texts) * width).reshape(-1, width)


@dataclass
class ToxicityModel:
    """Two dictionaries, the evidence of each saving, and a logistic curve over their sum."""

    ordinary: bytes
    toxic: bytes
    evidence: np.ndarray
    curve: np.ndarray
    window_bytes: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """A score from 0 to 1 per text; all of each text counts."""
        counts = savings(texts, self.ordinary, self.toxic, self.window_bytes)
        return _curve(_signs(counts, self.evidence), self.curve)


def _signs(counts: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """What speaks for toxicity in each text: windows that save anything and those that save much,
    by number and as a share of all windows, and the text's length."""
    saved, gain, windows = np.arange(_LEAST, _MOST + 1), np.maximum(evidence, 0), counts.sum(axis=1)
    numbers = [np.log1p(counts @ np.where(saved >= least, gain, 0)) for least in (1, 4)]
    # Four windows more keep one find in a short text from being a high share.
    shares = [counts[:, saved >= least].sum(axis=1) / (windows + 4) for least in (1, 4)]
    return np.column_stack([np.ones(len(counts)), *numbers, np.log1p(windows), *shares])


def _curve(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a slight pull to zero."""
    weights, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * 0.01
    for _ in range(50):
        p = _curve(x, weights)
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ weights)
    return weights


def fit(
    toxic: list[bytes], ordinary: list[bytes], window_bytes: int = 64, dictionary: int = 16_000, odds: float | None = None
) -> ToxicityModel:
    """Train both dictionaries on all texts, and calibrate on halves that judge each other.

    ``odds`` is how many toxic texts there are for each ordinary one where the model will be
    used; without it, as many as in the sample.
    """

    def train(bad: list[bytes], good: list[bytes]) -> tuple[bytes, bytes]:
        # The most common words show in any thousand texts.
        counts = Counter(w for t in good[:1000] for w in _words(t))
        shared = b" ".join(w for w, _ in sorted(counts.items(), key=lambda x: (x[1], x[0])))[-dictionary:] or b" "
        return shared, b"".join(_telling_strings(bad, good))[-dictionary:] + shared

    halves = [(toxic[i::2], ordinary[i::2]) for i in (0, 1)]
    counts, labels = [], []
    for (bad, good), seen in zip(halves, halves[::-1]):
        texts = pa.RecordBatch.from_arrays([pa.array(bad + good, pa.binary())], names=["text"])
        dictionaries = train(*seen)
        counts += [savings(part.column("text"), *dictionaries, window_bytes) for part in slices(iter([texts]), "text")]
        labels += [1.0] * len(bad) + [0.0] * len(good)
    counts = np.concatenate([np.zeros((0, _MOST - _LEAST + 1)), *counts])
    labels = np.array(labels)
    # One window in each bin keeps rare savings from counting as proof.
    shares = [counts[labels == y].sum(axis=0) + 1.0 for y in (1, 0)]
    evidence = np.log(shares[0] / shares[0].sum()) - np.log(shares[1] / shares[1].sum())
    curve = _fit_curve(_signs(counts, evidence), labels)
    if odds and toxic and ordinary:
        curve[0] += np.log(odds * len(ordinary) / len(toxic))
    return ToxicityModel(*train(toxic, ordinary), evidence, curve, window_bytes)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: tuple[int, int]) -> tuple[list[bytes], list[bytes]]:
    """Whole texts of at most so many toxic and ordinary rows, picked by a hash of the id."""
    out = []
    for label, most in zip((1, 0), per_class):
        # Ids first, so that only the picked texts leave the executors.
        picked = labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        texts = docs.join(F.broadcast(picked.select("doc_id")), "doc_id").where("text is not null").orderBy("doc_id")
        out.append([r.text.encode() for r in texts.select("text").toLocalIterator()])
    return tuple(out)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and score of each row; a null text counts as empty. Other columns are left out."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            scores = pa.array(model.score(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("id"), scores], names=["id", "score"])

    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """``docs`` without the rows whose text scores ``least`` or more. Needs no shuffle."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            yield part.filter(pa.array(model.score(part.column(text_col)) < least))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """Rows whose labels are never learned from: a quarter, by a check sum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_class: tuple[int, int] = (2000, 4000)) -> ToxicityModel:
    """Fit on a bounded sample of labelled rows that are not held out, with the odds of all of them."""
    known = labels.where(~held_out())
    toxic, ordinary = known.agg(*[F.count_if(F.col("toxic") == label) for label in (1, 0)]).first()
    return fit(*labelled_sample(docs, known, per_class), odds=toxic / ordinary if ordinary else None)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, and say which scores mark it as toxic."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_toxicity(docs, fit_on_labels(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
