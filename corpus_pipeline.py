"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``: ``docs`` holds what the stage before
it kept, and ``sf_dir`` the other tables. :func:`run` applies them in order and writes each
result, so a stage starts from a table and not from the work behind it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow.llm import decontaminate, jaccard_join, packing, substring_dedup, toxicity
from arenaflow.llm.tables import written


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the labelled ones calls toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit_on_labels(docs, labels))


def _with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column, named unlike all others, that tells rows apart by id and text."""
    name = "row_key"
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return docs.withColumn(name, F.struct("doc_id", F.xxhash64("text").alias("print"))), name


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id.

    An id may stand on several rows. Rows are told apart by id and text, and of rows that
    repeat both, one is kept.
    """
    keyed, key = _with_key(docs)
    dropped = jaccard_join.near_duplicates(keyed, key).where("not kept").select(key)
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    first = F.row_number().over(Window.partitionBy(key).orderBy(*[F.col(f"`{c}`") for c in others], "doc_id")) == 1
    kept = keyed.join(dropped, key, "left_anti")
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns], first.alias(key)).where(key).drop(key)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 or more words that stand more than once in what is left."""
    return substring_dedup.clean_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    keyed, key = _with_key(docs)
    leaked = decontaminate.find_benchmark_words(keyed, items, key).where("n_hit > 0").select(key)
    return keyed.join(leaked, key, "left_anti").drop(key)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token pieces of each document in sequences of 4096."""
    return packing.packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_documents),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents table through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
