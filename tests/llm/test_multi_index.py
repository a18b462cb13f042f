"""Linked vectors against a comparison of all pairs."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from arenaflow.llm import multi_index


def expected(rows, cosine=0.9):
    good = [v is not None and len(v) and None not in v and np.isfinite(v).all() and any(v) for _, v in rows]
    near = [
        [j for j, (_, w) in enumerate(rows) if i != j and good[i] and good[j] and len(v) == len(w)
         and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= cosine]
        for i, (_, v) in enumerate(rows)
    ]
    out = Counter()
    for i, (name, _) in enumerate(rows):
        stack, seen = [i], {i}
        while stack:
            new = set(near[stack.pop()]) - seen
            seen |= new
            stack += new
        out[name, len(near[i]), min(rows[j][0] for j in seen)] += 1
    return out


@pytest.mark.parametrize(("block", "recall"), [(2000, 1.0), (9, 1.0), (2000, 0.9999)])
def test_links_equal_all_pairs(spark, monkeypatch, block, recall):
    monkeypatch.setattr(multi_index, "_BLOCK", block)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * 0.25).tolist() for i in range(300)]
    vectors += [vectors[0]] * 9 + [[2 * x for x in vectors[0]], None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7]
    vectors += [[float("inf")] + [1.0] * 7, [1.0, 0.0, 0.0], [1.0, 0.1, 0.0]]
    rows = list(enumerate(vectors))
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, print int")
    assert Counter(tuple(r) for r in multi_index.near_vectors(table, words=5, recall=recall).collect()) == expected(rows)


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert sorted(tuple(r) for r in multi_index.near_vectors(table).collect()) == [(1, 0, 1), (2, 0, 2)]
    assert multi_index.near_vectors(table.limit(0)).count() == 0
