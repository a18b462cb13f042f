"""Benchmark passages against a search for every window in every document."""

from __future__ import annotations

import re
from collections import Counter

from arenaflow.llm import decontaminate


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items, size):
    windows = {}
    for item, text in items:
        ws = words(text)
        for i in range(max(len(ws) - size + 1, 1) if ws else 0):
            windows.setdefault(tuple(ws[i : i + size]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = Counter()
    for i, text in docs:
        ws, hit, found = words(text), set(), set()
        for n in lengths:
            for a in range(len(ws) - n + 1):
                if (key := tuple(ws[a : a + n])) in windows:
                    hit.update(range(a, a + n))
                    found |= windows[key]
        out[i, len(ws), len(hit), tuple(sorted(str(x) for x in found if x is not None))] += 1
    return out


def test_hits_equal_a_search_for_every_window(spark, prose):
    item = prose(1, 30)
    items = [
        (1, item),
        (2, item),
        (10, "x! " + item),
        (3, "Short ÉTÉ, item"),
        (4, ""),
        (5, None),
        (6, "..."),
        (7, "zz"),
        (None, prose(2, 12)),
        (8, "la " * 12),
        (8, prose(3, 11)),
    ]
    docs = [
        (1, None),
        (2, ""),
        (3, " .,;"),
        (4, prose(4, 50) + " -- " + item.upper().replace(" ", "...\n") + "; " + prose(5, 9000)),
        (5, " ".join(item.split()[5:16])),
        (6, " ".join(item.split()[5:14])),
        (7, "(short ÉTÉ item) short étÉ item short ÉTÉ, item"),
        (8, "la la " * 40),
        (9, "ZZ zz zzz"),
        (10, prose(2, 12)),
        (10, prose(2, 12)),
        (10, prose(3, 11) + " tail"),
        (None, item),
    ]
    got = decontaminate.find_benchmark_words(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, window string"),
        spark.createDataFrame([(*i, 0) for i in items], "item_id int, text string, words int"),
    )
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got.collect()) == expected(docs, items, 10)


def test_blocks_change_nothing(spark, prose, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i, 40)) for i in range(9)], "doc_id long, text string")
    items = docs.selectExpr("doc_id as item_id", "text").where("doc_id % 2 = 0")
    whole = decontaminate.find_benchmark_words(docs, items).collect()
    monkeypatch.setattr(decontaminate, "_BLOCK_BYTES", 2000)
    assert sorted(decontaminate.find_benchmark_words(docs, items).collect()) == sorted(whole)
    assert sum(r.n_hit == 40 for r in whole) == 5


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = none.withColumnRenamed("doc_id", "item_id")
    assert decontaminate.find_benchmark_words(none, items).count() == 0
    assert [tuple(r) for r in decontaminate.find_benchmark_words(one, items).collect()] == [(1, 2, 0, [])]


def test_no_python_runs_in_the_plan(spark, prose):
    docs = spark.createDataFrame([(1, prose(1, 20))], "doc_id long, text string")
    found = decontaminate.find_benchmark_words(docs, docs.withColumnRenamed("doc_id", "item_id"))
    assert "Python" not in found._jdf.queryExecution().toString()


def test_line_ends_outside_ascii_are_words(spark):
    texts = ["foo\u2028", "\u2028", "\u0085 a", "a \u0085", "a\n", "\na\r\n", "\n", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "other words")], "item_id int, text string")
    found = {r.doc_id: r.n_words for r in decontaminate.find_benchmark_words(docs, items).collect()}
    assert found == dict(enumerate([1, 1, 2, 2, 1, 1, 0, 0, 0]))
