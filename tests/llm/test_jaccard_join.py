"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from arenaflow.llm import jaccard_join
from arenaflow.llm.components import components


def shingles(text):
    ws = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(ws[i : i + 5]) for i in range(max(len(ws) - 4, 1))} if ws else set()


def expected(rows):
    sets = [shingles(t) for _, t in rows]
    near = [
        [j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)
    ]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        stack, seen = [i], {i}
        while stack:
            for j in near[stack.pop()]:
                if j not in seen:
                    seen.add(j)
                    stack.append(j)
        group[i] = min(rows[j][0] for j in seen)
    return Counter((i, len(n), g, i == g) for (i, _), n, g in zip(rows, near, group))


def edited(text, seed, changes):
    rng, ws = random.Random(seed), text.split()
    for _ in range(changes):
        ws[rng.randrange(len(ws))] = f"edit{rng.randrange(1000)}"
    return " ".join(ws)


def table(prose):
    base, long = prose(1, 300), prose(2, 8000)
    texts = [None, "", "?!", "one", "ONE.", "one two", base, base, base.upper().replace(" ", ", ")]
    texts += [edited(base, i, i % 7) for i in range(60)]
    texts += [long, edited(long, 1, 100), edited(long, 2, 1500), "la " * 50, "la " * 90]
    texts += [prose(3, 40) + " " + prose(100 + i, 60) for i in range(40)]
    return [(i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("small", "block"), [(200, 4000), (3, 7)])
def test_groups_and_links_equal_all_pairs(spark, prose, monkeypatch, small, block):
    monkeypatch.setattr(jaccard_join, "_SMALL", small)
    monkeypatch.setattr(jaccard_join, "_BLOCK", block)
    rows = table(prose)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, print int").repartition(3)
    got = Counter(tuple(r) for r in jaccard_join.near_duplicates(docs).collect())
    assert got == expected(rows)


def test_repeated_rows_and_empty_table(spark, prose):
    rows = [(1, prose(1, 50)), (1, prose(1, 50)), (2, prose(2, 50)), (None, None)]
    got = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(tuple(r) for r in got) == Counter({(1, 1, 1, True): 2, (2, 0, 2, True): 1, (None, 0, None, True): 1})
    assert jaccard_join.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_large_buckets_link_texts_that_drift(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK", 3)
    # Each sketch is close to the next one only.
    sketches, sketch = [], bytearray(128)
    for i in range(30):
        for j in range(30):
            sketch[(30 * i + j) % 128] = i + 1
        sketches.append(bytearray(sketch))
    members = spark.createDataFrame([(i, 7, 30, s) for i, s in enumerate(sketches)], "print long, bucket long, n long, sketch binary")
    group = list(range(30))
    for a, b in jaccard_join._candidate_links(members, 0.8).collect():
        group = [group[a] if g == group[b] else g for g in group]
    assert len(set(group)) == 1


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 9)] + [(203, 201), (201, 202), (202, 203), (7, 7), (300, 300)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 109), 100), **dict.fromkeys((201, 202, 203), 201)}


def test_similar_pairs_at_the_threshold():
    sets = [np.arange(0, 9, dtype=np.uint64), np.arange(1, 10, dtype=np.uint64), np.arange(2, 11, dtype=np.uint64)]
    assert jaccard_join.similar_pairs(sets, 3, 0.8).tolist() == [[True, True, False], [True, True, True], [False, True, True]]
