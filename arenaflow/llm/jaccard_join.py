"""Similarity join on word shingles along chosen paths.

Texts with the same set of shingles form one class. In each of several runs a class follows a
path of sampled shingles: similar sets mostly sample the same ones. Buckets split on the next
sampled shingle while they are large, and small ones are compared by brute force on
sketches. That joins classes into groups; within each group all pairs are then verified on
the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow.llm.components import components, connecting
from arenaflow.llm.repeats import keyed_texts, same_text
from arenaflow.llm.tables import consecutive, written
from arenaflow.llm.tokens import RangeHash, mix, slices, word_tokens

_DEPTH = 3
_SKETCH = 128
# Buckets of up to this many classes are not split further.
_SMALL = 200
# Classes compared at once; larger buckets and groups are worked through in blocks of this size.
_BLOCK = 4000
# Sketches estimate a similarity to within about 0.035, so candidates may look this much less similar.
_SLACK = 0.13


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingle hashes of each text, sorted, and where each text's begin."""
    tokens = word_tokens(texts, plain=True)
    words = np.diff(tokens.bounds)
    # A text of fewer words, but not none, is one shingle.
    count = np.where(words > 0, np.maximum(words - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(words)), count)
    first = tokens.bounds[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    hashes = RangeHash(tokens.values)(first, np.minimum(first + size, tokens.bounds[owner + 1]))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.append(0, np.cumsum(np.bincount(owner[new], minlength=len(words))))


def _prints(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each whole set, so that equal sets have equal prints."""
    return RangeHash(hashes)(bounds[:-1], bounds[1:]).view(np.int64)


def _smallest(hashes: np.ndarray, bounds: np.ndarray, seed: int) -> np.ndarray:
    """For each set that isn't empty, the smallest hash under one of many hash functions."""
    factor, shift = mix(np.array([2 * seed + 1, 2 * seed + 2], np.uint64))
    # The high half of an odd multiple is random enough to sample by.
    return np.minimum.reduceat(((hashes ^ shift) * (factor | np.uint64(1))) >> np.uint64(32), bounds)


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which two sets just similar enough have met, at full depth, with this chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**_DEPTH))


def _classes(texts: DataFrame, size: int, runs: int) -> DataFrame:
    """Per row: its set's print, its path in each run, and its sketch. Texts without words drop out."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            hashes, bounds = shingle_sets(part.column("text"), size)
            full = np.flatnonzero(np.diff(bounds))
            if not len(full):
                continue
            least = np.column_stack([_smallest(hashes, bounds[full], s) for s in range(max(_SKETCH, runs * _DEPTH))])
            steps = least[:, : runs * _DEPTH].reshape(len(full), runs, _DEPTH)
            path = np.broadcast_to(np.arange(1, runs + 1, dtype=np.uint64), steps.shape[:2])
            paths = []
            for level in range(_DEPTH):
                path = mix(path ^ (steps[:, :, level] << np.uint64(8)))
                paths.append(path)
            steps_ = [pa.array(p.view(np.int64).reshape(-1)) for p in paths]
            each = pa.StructArray.from_arrays(steps_, names=[f"p{i}" for i in range(_DEPTH)])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * runs), each)
            sketch = [row.tobytes() for row in (least[:, :_SKETCH] & np.uint64(255)).astype(np.uint8)]
            taken = part.take(pa.array(full))
            yield pa.RecordBatch.from_arrays(
                [
                    taken.column("id"),
                    taken.column("tag"),
                    pa.array(_prints(hashes, bounds)[full]),
                    lists,
                    pa.array(sketch, pa.binary()),
                ],
                names=["id", "tag", "print", "paths", "sketch"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    path_kind = ", ".join(f"p{i}: long" for i in range(_DEPTH))
    return texts.mapInArrow(
        sample, f"id {kind}, tag int, print long, paths array<struct<{path_kind}>>, sketch binary"
    )


def _buckets(classes: DataFrame) -> DataFrame:
    """Follow each path until its bucket is small, and drop buckets that hold one class.

    Returns ``print, bucket, n``, where ``n`` is the bucket's size.
    """
    open_ = classes.select("print", F.inline("paths"))
    done = []
    for i in range(_DEPTH):
        sizes = open_.groupBy(f"p{i}").agg(F.count("*").alias("n")).where("n > 1")
        sized = open_.join(sizes, f"p{i}")
        last = i == _DEPTH - 1
        done.append(sized.where(F.lit(last) | (F.col("n") <= _SMALL)).select("print", F.col(f"p{i}").alias("bucket"), "n"))
        if not last:
            open_ = written(sized.where(F.col("n") > _SMALL).drop("n"), "jaccard")
    return done[0].unionByName(done[1]).unionByName(done[2])


def _link_batch(links: list[np.ndarray]) -> pa.RecordBatch:
    a, b = np.concatenate(links).T
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def _candidate_links(members: DataFrame, similarity: float) -> DataFrame:
    """Brute force on sketches: link the classes of a bucket that look similar, one link per class.

    Each class that joins a group leaves the rest to compare, so a bucket of near copies
    takes one pass. A bucket beyond one block is compared in pairs of blocks, each in a
    group of its own, so that every two classes meet.
    """
    least = int((similarity - _SLACK) * _SKETCH)
    blocks = F.ceil(F.col("n") / _BLOCK).cast("long")
    placed = members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.hash("print"), "blocks"))
    others = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pair = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("pair")
    # Each block is compared within itself wherever it meets another one.
    pairs = others.where("blocks = 1 or block <> other").select("print", "sketch", pair)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[np.ndarray] = []
        for group in consecutive(batches, "pair"):
            prints = group.column("print").to_numpy()
            sketches = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(-1, _SKETCH)
            rest = np.arange(len(prints))
            while len(rest):
                head, rest = rest[0], rest[1:]
                near = [head]
                while near and len(rest):
                    close = (sketches[rest] == sketches[near.pop()]).sum(axis=1) >= least
                    near += rest[close].tolist()
                    links.append(np.column_stack([np.full(close.sum(), prints[head]), prints[rest[close]]]))
                    rest = rest[~close]
            if len(links) > 10_000:
                yield _link_batch(links)
                links = []
        if links:
            yield _link_batch(links)

    return pairs.repartition("pair").sortWithinPartitions("pair").mapInArrow(link, "a long, b long")


def _group_sets(texts: DataFrame, places: DataFrame, size: int) -> DataFrame:
    """Fetch the text of one row per class and give back its whole shingle set."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            hashes, bounds = shingle_sets(part.column("text"), size)
            sets = [hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            columns = [part.column(c) for c in ("print", "component", "copies")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sets, pa.binary())], names=["print", "component", "copies", "shingles"])

    rows = texts.join(places, same_text(texts, places)).select("print", "component", "copies", "text")
    return rows.mapInArrow(read, "print long, component long, copies long, shingles binary").dropDuplicates(["print"])


def similar_pairs(sets: list[np.ndarray], split: int, similarity: float) -> np.ndarray:
    """Which of the first ``split`` sets are similar to which of the others (all, if there are no others)."""
    flat = np.concatenate(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, counts = np.unique(flat, return_inverse=True, return_counts=True)
    # Shingles of one set alone are in no intersection.
    shared = counts > 1
    token, owner = (np.cumsum(shared) - 1)[token[shared[token]]], owner[shared[token]]
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    right = split if split < len(sets) else 0
    common = np.zeros((split, len(sets) - right), np.float32)
    width = max(64, (8 << 20) // len(sets))
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(token, [start, start + width])
        table = np.zeros((len(sets), width), np.float32)
        table[owner[a:b], token[a:b] - start] = 1
        common += table[:split] @ table[right:].T
    return common >= similarity * (sizes[:split, None] + sizes[None, right:] - common) - 1e-3


def _verified_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Compare all pairs in each group, in pairs of blocks.

    Returns ``a, b, links``: rows with ``b`` null add ``links`` to class ``a``; the others are
    links that connect what the pairs connect, one per class and pair of blocks.
    """
    sizes = sets.groupBy("component").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / _BLOCK).cast("long")
    placed = sets.join(sizes, "component").select("*", blocks.alias("blocks"), F.pmod(F.hash("print"), blocks).alias("block"))
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    pairs = placed.withColumn("other", F.explode(others)).select(
        "print",
        "copies",
        "shingles",
        (F.col("other") != F.col("block")).alias("mixed"),
        "block",
        F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("pair"),
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in consecutive(batches, "pair"):
            group = group.sort_by([("block", "ascending"), ("print", "ascending")])
            prints, copies, block = (group.column(c).to_numpy() for c in ("print", "copies", "block"))
            split = int(np.searchsorted(block, block[0], "right"))
            if group.column("mixed")[0].as_py() and split == len(prints):
                continue
            sets_ = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
            similar = similar_pairs(sets_, split, similarity)
            if split == len(prints):
                np.fill_diagonal(similar, False)
                links = similar @ copies
                left = right = np.arange(split)
            else:
                links = np.concatenate([similar @ copies[split:], similar.T @ copies[:split]])
                left, right = np.arange(split), np.arange(split, len(prints))
            joined = np.concatenate([np.zeros((0, 2), np.int64), *connecting(similar)])
            a = np.concatenate([prints, prints[left[joined[:, 0]]]])
            b = pa.concat_arrays([pa.nulls(len(prints), pa.int64()), pa.array(prints[right[joined[:, 1]]])])
            counts = np.concatenate([links, np.zeros(len(joined), np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array(a), b, pa.array(counts)], names=["a", "b", "links"])

    return pairs.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "a long, b long, links long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 5,
    similarity: float = 0.8,
    recall: float = 0.99,
) -> DataFrame:
    """Group texts whose sets of ``size``-word shingles have a Jaccard similarity of ``similarity`` or more.

    Words are ASCII letters and digits without case, and non-ASCII characters. Returns one
    row per input row: the id, ``n_links`` (other rows linked directly, copies included),
    ``group_id`` (the smallest id linked directly or through others) and ``kept`` (whether
    this is the row the group keeps: that with the smallest id). Null and wordless texts link
    with nothing. Of rows that repeat a kept id, each is kept. Other columns are left out.
    """
    texts = keyed_texts(docs, id_col, text_col)
    runs = runs_for(recall, similarity)
    rows = written(_classes(texts, size, runs), "jaccard")
    place = F.struct("id", "tag")
    # All rows of a class have the same paths, so any row stands for them.
    classes = written(rows.groupBy("print").agg(F.count("*").alias("copies"), F.min(place).alias("place")), "jaccard")
    distinct = written(rows.select("print", "paths", "sketch").dropDuplicates(["print"]), "jaccard")
    members = _buckets(distinct).join(distinct.select("print", "sketch"), "print")
    groups = components(_candidate_links(members, similarity))

    places = classes.join(groups.withColumnRenamed("node", "print"), "print").select("print", "component", "copies", "place.*")
    sets = written(_group_sets(texts, places, size), "jaccard")
    links = written(_verified_links(sets, similarity), "jaccard")
    linked = components(links.where("b is not null").select("a", "b")).withColumnRenamed("node", "print")
    counts = links.groupBy(F.col("a").alias("print")).agg(F.sum("links").alias("links"))

    found = classes.join(counts, "print", "left").join(linked, "print", "left").select(
        "print", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "print").alias("component"), "place"
    )
    least = found.groupBy("component").agg(F.min("place.id").alias("group_id"))
    found = found.join(least, "component").select("print", (F.col("links") + F.col("copies") - 1).alias("n_links"), "group_id")
    named = rows.select("id", "tag", "print").join(found, "print").select("id", "tag", "n_links", "group_id").distinct()
    named = named.withColumnsRenamed({"id": "side_id", "tag": "side_tag"})
    same = F.col("id").eqNullSafe(F.col("side_id")) & (F.col("tag") == F.col("side_tag"))
    group = F.when(F.col("side_tag").isNull(), F.col("id")).otherwise(F.col("group_id"))
    return (
        texts.select("id", "tag")
        .join(named, same, "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            group.alias("group_id"),
            group.eqNullSafe(F.col("id")).alias("kept"),
        )
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents, and the one to keep of each."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
