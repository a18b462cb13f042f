"""The stages in order, with documents made for each of them."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_takes_effect(spark, prose, tmp_path):
    item, passage = prose(1, 30), prose(2, 50)
    insult = " you zorgface"
    toxic = {i: prose(i, 40) + insult + prose(i + 1, 9) + insult for i in range(1000, 1100)}
    clean = {i: prose(i, 60 + i % 50) for i in range(2000, 2300)}
    special = {
        1: prose(11, 200),
        2: prose(11, 200),
        3: prose(11, 200) + " more",
        4: prose(12, 80) + " " + passage,
        5: passage + " " + prose(13, 80),
        6: prose(14, 80) + " " + item + " " + prose(15, 20),
        7: None,
        8: "",
    }
    texts = {**toxic, **clean, **special}
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in texts if i > 10]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    assert len(set(toxic) & set(kept[0])) < 10 and len(set(clean) - set(kept[0])) < 10
    assert set(special) <= set(kept[0])
    assert set(kept[0]) - set(kept[1]) == {2, 3}
    assert (kept[2][4], kept[2][5]) == (special[4][: -len(passage) - 1], special[5][len(passage) + 1 :])
    assert {i for i in kept[1] if kept[1][i] != kept[2][i]} == {4, 5}
    assert set(kept[2]) - set(kept[3]) == {6}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(kept[3])


def test_rows_that_share_an_id(spark, prose, tmp_path):
    copied = prose(23, 90)
    rows = [(1, prose(21, 90)), (1, prose(21, 90)), (2, copied), (3, copied), (3, prose(24, 90)), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(25, 30))], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # Without labels nothing can be told to be toxic, so the stages after that one are run.
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), name)
    got = sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert got == sorted([(1, prose(21, 90)), (2, copied), (3, prose(24, 90)), (4, ""), (5, "")])


def test_leaks_are_dropped_by_row(spark, prose, tmp_path):
    # A leaked and a clean text under one id, a leaked one without an id, and a column of the caller's own.
    item = prose(31, 30)
    texts = [(1, prose(32, 60)), (1, f"{prose(33, 20)} {item}"), (None, item), (None, prose(34, 60)), (2, None)]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(texts)], "doc_id long, text string, row_key long")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.drop_benchmark_documents):
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "row_key"]
    assert sorted(r.row_key for r in docs.collect()) == [0, 3, 4]


def test_an_empty_table_goes_through_all_stages(spark, tmp_path):
    for name, kind in {
        "documents": "doc_id long, text string, lang string, source string, n_chars long",
        "labels": "doc_id long, quality int, toxic int",
        "benchmark": "item_id int, text string",
    }.items():
        spark.createDataFrame([], kind).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
