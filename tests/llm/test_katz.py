"""The language model against a plain count, and its probabilities against their sum."""

from __future__ import annotations

import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from arenaflow.llm import katz


def test_base_scores_and_better_scores(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text.encode().lower().split() for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    out = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, ws in texts.items() if i not in out for w in [*ws, None])
    total, distinct = sum(counts.values()), len(counts)
    rows = katz.document_scores(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        tokens = [*texts[r.doc_id], None]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in out, len(tokens), total)
        assert r.n_known == sum(t in counts for t in tokens)
        # (c + 1) / (N + V + 1) for each token
        want = sum(math.log10((counts[t] + 1) / (total + 1 * (distinct + 1))) for t in tokens)
        assert r.base_score == pytest.approx(want)
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def plain_model(texts: list[list[str]]):
    """The probability of each word after each other one, from counts in dictionaries."""
    words = Counter(w for t in texts for w in [*t, None])
    pairs = Counter(p for t in texts for p in zip(t, [*t[1:], None]))
    total = sum(words.values())
    single, double = (katz.discounts(Counter(c.values())) for c in (words, pairs))

    def kept(n, factors):
        return n * (factors[n] if n <= 5 else 1)

    p = {w: kept(n, single) / total for w, n in words.items()}
    after = {w: {} for w in words}
    for (context, word), n in pairs.items():
        after[context][word] = kept(n, double) / words[context]
    for context, seen in after.items():
        if (left := 1 - sum(seen.values())) < 1e-6:
            seen.update({w: x * (1 - 1e-6) / (1 - left) for w, x in seen.items()})
    alpha = {c: (1 - sum(seen.values())) / (1 - sum(p[w] for w in seen)) for c, seen in after.items()}
    unseen = 1 - sum(p.values())
    return p, unseen, lambda context, word: after.get(context, {}).get(word) or alpha.get(context, 1) * p.get(word, unseen)


@pytest.mark.parametrize("frequent", [(1 << 18, 1 << 20), (50, 40), (0, 0)])
def test_all_pairs_count_and_add_up_to_one(spark, frequent):
    rng = np.random.default_rng(0)
    texts = [[f"w{x}" for x in np.minimum(rng.zipf(1.3, 60), 9000)] for _ in range(300)]
    p, unseen, after = plain_model(texts[:250])
    for context in list(p)[:50]:
        assert sum(after(context, w) for w in p) + after(context, "new") == pytest.approx(1)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in katz.score_texts(docs, katz.F.col("doc_id") < 250, frequent=frequent[0], frequent_pairs=frequent[1]).collect():
        t = texts[r.doc_id]
        want = math.log10(p.get(t[0], unseen)) + sum(math.log10(after(*x)) for x in zip(t, [*t[1:], None]))
        assert r.score == pytest.approx(want)


def test_odd_rows(spark, prose):
    rows = [(1, None, 1), (2, "", 1), (3, "a A b", 1), (3, "a A b", 1), (None, prose(1, 5000), 1), (4, "new words", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    for learned in ("true", "doc_id = 3", "false"):
        found = katz.score_texts(docs, katz.F.expr(learned)).collect()
        assert sorted(r.n_tokens for r in found) == [1, 1, 3, 4, 4, 5001]
        assert all(math.isfinite(r.score) and r.score <= 0 for r in found)
    assert katz.score_texts(docs.limit(0), katz.F.lit(True)).count() == 0


def test_blocks_hold_every_row_once():
    rng = np.random.default_rng(1)
    columns = [rng.integers(-(1 << 63), 1 << 63, 5000), rng.integers(0, 9, 5000), np.arange(5000)]
    blocks = list(katz._blocks(6, *columns))
    assert len({bucket for bucket, _ in blocks}) == len(blocks) <= 64
    found = katz._rows(katz.pa.array([data for _, data in blocks]), 3)
    order = np.argsort(found[2])
    assert all((a[order] == b).all() for a, b in zip(found, columns))
    assert not list(katz._blocks(6, *np.zeros((2, 0), np.int64)))


def test_an_answer_is_one_row_however_many_texts_ask():
    frequent = katz.Frequent(*np.zeros((3, 0)))
    context, word, n = np.full(9, katz._ALONE), np.arange(9), np.ones(9, np.int64)
    table = next(katz._blocks(0, context, word, n, np.ones(9).view(np.int64)))[1]
    texts = 500
    asked = next(katz._blocks(0, context[:1].repeat(texts), word[:1].repeat(texts), n[:1].repeat(texts), np.arange(texts)))[1]
    none = [None, None]
    rows = {"bucket": [0, 0], "data": [table, asked], "asked": [False, True], "slice": [None, 0], "id": none, "key": none}
    batch = katz.pa.RecordBatch.from_pydict({**rows, **dict.fromkeys(katz._SUMS, none)})
    answers = [b for b in katz._answer(type("Shared", (), {"value": frequent}))(iter([batch])) if len(b)]
    assert sum(map(len, answers)) == 1
    key, known, plain, gain = katz._rows(answers[0].column("data"), 4)
    assert (key == np.arange(texts)).all() and (known.view(float) == 1).all() and (gain.view(float) == 1).all()
    assert plain.view(float) == pytest.approx(np.full(texts, math.log10(2)))


def test_hashing_words_takes_bounded_memory(prose):
    texts = katz.pa.array([prose(i, 5000) for i in range(200)])
    tracemalloc.start()
    tokens, bounds = katz._tokens(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert texts.nbytes > 4 << 20 and peak < 120 << 20
    for i in (0, 77, 199):
        assert (tokens[bounds[i] : bounds[i + 1]] == katz._tokens(texts[i : i + 1])[0]).all()
    assert len(bounds) == 201 and bounds[-1] == len(tokens) == 200 * 5001
