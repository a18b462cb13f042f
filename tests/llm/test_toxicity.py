"""Toxicity scores on documents whose labels the model has not seen."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from arenaflow.llm import toxicity


def made_up(prose, count: int) -> tuple[list[bytes], list[bytes]]:
    """Invented texts; the toxic ones hold invented insults."""
    good = [prose(i, 20 + i % 200).encode() for i in range(count)]
    bad = [prose(10_000 + i, 60).replace("a", "you zorgface ", 4).encode() for i in range(count // 5)]
    return bad, good


def test_insults_are_found_in_unseen_texts(prose):
    bad, good = made_up(prose, 400)
    model = toxicity.fit(bad[::2], good[::2])
    scores = [model.score(pa.array(x[1::2], pa.binary())) for x in (bad, good)]
    assert np.mean(scores[0] >= 0.5) > 0.9 > 0.1 > np.mean(scores[1] >= 0.3)


def test_short_insults_and_edited_copies(prose):
    """Words of three letters count; words that only copies of one toxic text share don't."""
    good = [prose(i, 80).encode() for i in range(300)]
    bad = [prose(10_000 + i, 60).replace("a", " zog ", 4).encode() for i in range(60)]
    # Made-up copies of one text, each with another word changed.
    words = [f"only{i}here" for i in range(50)]
    copies = [" ".join(["zog"] + words[:i] + ["edit"] + words[i + 1 :]).encode() for i in range(50)]
    found = toxicity._telling_strings(bad + copies, good)
    beginning = b" zog".translate(toxicity._MARKED)
    assert any(beginning in s for s in found)
    assert not any(b" only".translate(toxicity._MARKED) in s for s in found)


def test_held_out_documents_in_every_language(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels, docs = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("labels", "documents"))
    scored = toxicity.toxicity_scores(spark, folder).where("held_out")
    rows = scored.join(labels, "doc_id").join(docs.select("doc_id", "lang"), "doc_id").where("toxic is not null").collect()
    for lang in ("en", "de", "fr", "es"):
        toxic = [r.predicted for r in rows if r.lang == lang and r.toxic]
        called = [r.toxic for r in rows if r.lang == lang and r.predicted]
        assert sum(toxic) > 0.7 * len(toxic) and sum(called) > 0.7 * len(called), lang


def test_odd_rows_and_no_labels(spark, prose):
    rows = [(1, None, 0.5), (1, "", 0.5), (None, " \n", 0.5), (2, "x" * 200_000, 0.5), (3, prose(1, 9), 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    for examples in (([], []), ([b"only bad"], []), ([], [b"only good"]), ([b""], [b""])):
        model = toxicity.fit(*examples)
        scores = [r.score for r in toxicity.score_toxicity(docs, model).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
        assert toxicity.drop_toxic(docs, model, least=1.1).count() == 5
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0
