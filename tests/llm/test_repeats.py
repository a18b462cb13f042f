"""Repeated strings and passages against a count of every window."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from arenaflow.llm import substring_dedup, suffix_dedup
from arenaflow.llm.repeats import WindowRule, keyed_texts, repeated_ranges
from arenaflow.llm.run_index import RunIndex
from arenaflow.llm.tokens import word_tokens


def rows(prose) -> list[tuple]:
    passage, long = prose(1, 60), prose(2, 3000)
    return [
        (1, None, "x"),
        (2, "", "x"),
        (3, " \t\n ", "x"),
        (4, prose(3, 50) + "\n" + passage + "  " + prose(4, 40), "x"),
        (5, passage, "x"),
        (6, prose(5, 20) + " " + passage.replace(" ", "\t", 5), "x"),
        (7, long, "x"),
        (8, long[:9000] + " é\x00ü " + long[9000:], "x"),
        (9, "same " * 500, "x"),
        (10, "a\x00b\xa0c " * 30, "x"),
        (11, prose(6, 35), "x"),
        (12, prose(6, 35), None),
        (12, prose(6, 35), None),
        (12, prose(7, 90), None),
        (None, prose(7, 90) + " end", None),
        *((100 + i, prose(8, 100 + i) + prose(9 + i, 60), "x") for i in range(12)),
    ]


def expected(texts: list[list | bytes], size: int) -> list[tuple[int, list[bool]]]:
    """Per text, the tokens covered by a window that starts more than once."""
    keys = [[bytes(t[i : i + size]) if isinstance(t, bytes) else tuple(t[i : i + size]) for i in range(len(t) - size + 1)] for t in texts]
    seen = Counter(k for ks in keys for k in ks)
    out = []
    for text, ks in zip(texts, keys):
        gone = [False] * len(text)
        for i, k in enumerate(ks):
            if seen[k] > 1:
                gone[i : i + size] = [True] * size
        out.append(gone)
    return out


SCHEMA = "doc_id long, text string, removed string"


def test_repeated_strings_equal_a_count_of_every_window(spark, prose):
    data = rows(prose)
    raw = [(t or "").encode() for _, t, _ in data]
    want = Counter()
    for (i, _, _), text, gone in zip(data, raw, expected(raw, 400)):
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        want[(i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g))] += 1
    got = suffix_dedup.drop_repeated_strings(spark.createDataFrame(data, SCHEMA).repartition(3)).collect()
    assert Counter((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in got) == want


def test_repeated_passages_equal_a_count_of_every_window(spark, prose):
    data = rows(prose)
    words = [(t or "").encode().split() for _, t, _ in data]
    want = Counter(
        (i, len(ws), sum(gone), b" ".join(w for w, g in zip(ws, gone) if not g).decode())
        for (i, _, _), ws, gone in zip(data, words, expected(words, 35))
    )
    got = substring_dedup.drop_repeated_passages(spark.createDataFrame(data, SCHEMA).repartition(3)).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == want


def test_crowded_anchors_give_the_same_ranges(spark, prose):
    texts = keyed_texts(spark.createDataFrame(rows(prose), SCHEMA), "doc_id", "text")

    def ranges(bucket_bytes: int) -> dict:
        rule = WindowRule(word_tokens, 35, 10, lambda s, c: substring_dedup._mark(35, s, c), bucket_bytes=bucket_bytes)
        covers = {}
        for row in repeated_ranges(texts, rule).collect():
            covers[row.id, row.tag] = {i for r in row.ranges for i in range(r.first, r.end)}
        return covers

    assert ranges(100) == ranges(1 << 20) != {}


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert suffix_dedup.drop_repeated_strings(none).count() == 0
    assert substring_dedup.drop_repeated_passages(none).count() == 0


@pytest.mark.parametrize("seed", range(40))
def test_matching_statistics_find_every_second_occurrence(seed):
    rng = np.random.default_rng(seed)
    base = rng.integers(1, 3, 80, dtype=np.uint8).tobytes()
    strings = []
    for _ in range(rng.integers(1, 7)):
        a, b = sorted(rng.integers(0, 80, 2))
        strings.append(base[a : b + 1].replace(b"\x01\x02\x01", b"\x03", int(rng.integers(0, 2))))
    text = b"\0".join(strings) + b"\0"
    found = RunIndex.build(np.frombuffer(text, np.uint8)).matching_statistics()
    for length in (1, 4, 9):
        windows = [text[i : i + length] for i in range(len(text) - length + 1)]
        seen = Counter(windows)
        for i, window in enumerate(windows):
            if 0 not in window:
                assert (found[i] >= length) == (seen[window] > 1)


def test_reports_have_their_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = substring_dedup.repeated_word_report(spark, folder)
    assert found.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    empty = hashlib.sha256(b"").hexdigest()
    assert all(r.kept_sha256 == empty for r in found.collect() if r.n_words == r.n_removed)
