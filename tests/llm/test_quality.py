"""Quality scores on held-out labels and on odd texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from arenaflow.llm.quality import fit_on_labels, held_out, quality_scores, score_quality, word_grams


def test_terms_equal_a_plain_count():
    texts = ["a b, a", "", None, "x x", "&&a", "b"]
    codes, owner = word_grams(pa.array(texts))
    assert np.bincount(owner, minlength=6).tolist() == [4 + 3 + 1, 1, 1, 2 + 1 + 1 + 1, 2 + 1 + 1, 1 + 1]
    word = {t: codes[i] for i, t in enumerate(["a", "b", ",", "a"])}
    assert codes[3] == word["a"] and word["b"] in codes[owner == 5]


def test_held_out_labels_are_found(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality_scores(spark, folder).join(labels, "doc_id").where("held_out")
    counts = {(r.quality, r.predicted): r["count"] for r in scored.groupBy("quality", "predicted").count().collect()}
    good, bad = (counts.get((q, q), 0) / (counts.get((q, 0), 0) + counts.get((q, 1), 0)) for q in (1, 0))
    assert good > 0.98 and bad > 0.9


def test_odd_tables(spark):
    docs = spark.createDataFrame(
        [(1, "good words here", 0.5), (1, "good words here", 0.1), (2, "#### ??? ####", 0.0), (3, None, 0.0), (4, "", 0.0), (None, "x " * 300_000, 0.0)],
        "doc_id long, text string, score double",
    )
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (None, 0), (5, None)], "doc_id long, quality int")
    found = score_quality(docs, fit_on_labels(docs, labels)).collect()
    assert len(found) == 6 and all(0 < r.score < 1 for r in found)
    by_id = {r.doc_id: r.score for r in found}
    assert by_id[1] > by_id[2] and by_id[3] == by_id[4]
    nothing = score_quality(docs, fit_on_labels(docs.limit(0), labels.limit(0)))
    assert {r.score for r in nothing.collect()} == {0.5}
    assert score_quality(docs.limit(0), fit_on_labels(docs, labels)).isEmpty()


def test_labels_of_held_out_documents_change_nothing(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.001/labels.parquet")
    turned = labels.withColumn("quality", F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    first, second = (fit_on_labels(docs, t.where(~held_out())) for t in (labels, turned))
    assert np.allclose(first, second)
