"""Languages of documents that were not learned from."""

from __future__ import annotations

from arenaflow.llm import language_codes


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language_codes.document_languages(spark, folder).join(langs, "doc_id").where("held_out and lang_pred <> 'und'").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows) > 0


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", 1), (2, "der hund und die katze", "de", 1), (3, None, "en", 1), (4, "12 ?!", None, 1), (4, "é", "fr", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = language_codes.fit(docs)
    found = {(r.doc_id, r.lang_pred) for r in language_codes.identify(docs, model).collect()}
    assert {(1, "en"), (2, "de"), (3, "und"), (4, "und")} <= found
    empty = docs.limit(0)
    assert language_codes.identify(empty, model).count() == 0
    assert {r.lang_pred for r in language_codes.identify(docs, language_codes.fit(empty)).collect()} == {"und"}
