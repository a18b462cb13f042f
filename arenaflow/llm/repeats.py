"""Exact search for token windows that occur more than once in a table of texts.

Each window of ``size`` tokens has a minimiser: the ``gram``-token string within it with
the smallest hash. Consecutive windows with the same minimiser form one piece. Equal windows
have equal minimisers, so only pieces whose minimiser occurs again can hold a repeat, and
all candidates for one window meet under one key. Pieces travel as hashes first; text is
fetched once for each different piece that remains.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.llm.tables import written
from arenaflow.llm.tokens import RangeHash, Tokens, slices

# One text of the input, with nulls as empty texts. The tag tells apart rows that share an id.
_TEXT = "id {id}, tag int, text string"
# Windows [start, start + windows) of a text share the minimiser hashed to ``anchor``.
_PIECE = "anchor long, print long, id {id}, tag int, start int, windows int"


@dataclass(frozen=True)
class WindowRule:
    """What a window is, and how a bucket of pieces finds the windows that repeat.

    ``mark`` gets the texts of different pieces, with the number of copies of each, and
    returns for each piece which of its windows occur elsewhere. ``settled`` leaves out
    pieces without a variant: their copies alone say whether their windows repeat.
    """

    tokens: Callable[[pa.Array], Tokens]
    size: int
    gram: int
    mark: Callable[[list[bytes], np.ndarray], list[np.ndarray]]
    settled: bool = False
    bucket_bytes: int = 2 << 20


def keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The id, a tag and the text of each row; other columns stay behind."""
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.hash(text).alias("tag"), text.alias("text"))


def same_text(left: DataFrame, right: DataFrame) -> Column:
    return left.id.eqNullSafe(right.id) & (left.tag == right.tag)


def smallest_in(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` consecutive values."""
    done = 1
    while done * 2 <= size:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = size - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def cut_pieces(tokens: Tokens, size: int, gram: int) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows, anchor and hash of each piece."""
    count = len(tokens.values)
    if count < size:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = RangeHash(tokens.values)
    grams = hashes.every(gram)
    # The high bits order the grams; the low bits carry the position of the smallest.
    bits = np.uint64(max(20, count.bit_length()))
    ranked = ((grams >> bits) << bits) | np.arange(len(grams), dtype=np.uint64)
    at = (smallest_in(ranked, size - gram + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    owner = tokens.text_of()
    whole = owner[: count - size + 1] == owner[size - 1 :]
    new = whole.copy()
    new[1:] &= (at[1:] != at[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new)
    until = np.append(first[1:], len(whole))[: len(first)]
    total = np.append(0, np.cumsum(whole))
    windows = total[until] - total[first]
    return owner[first], first, windows, grams[at[first]], hashes(first, first + windows - 1 + size)


def _pieces(texts: DataFrame, rule: WindowRule) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            tokens = rule.tokens(part.column("text"))
            text, first, windows, anchor, hashed = cut_pieces(tokens, rule.size, rule.gram)
            owner = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(anchor.view(np.int64)),
                    pa.array(hashed.view(np.int64)),
                    part.column("id").take(owner),
                    part.column("tag").take(owner),
                    pa.array((first - tokens.bounds[text]).astype(np.int32)),
                    pa.array(windows.astype(np.int32)),
                ],
                names=["anchor", "print", "id", "tag", "start", "windows"],
            )

    return texts.mapInArrow(cut, _PIECE.format(id=texts.schema["id"].dataType.simpleString()))


def _fetch(texts: DataFrame, wanted: DataFrame, rule: WindowRule) -> DataFrame:
    """Add the bytes of each wanted piece. One row per text lists the pieces taken from it."""
    lists = wanted.groupBy("id", "tag").agg(
        F.collect_list(F.struct("anchor", "print", "copies", "start", "windows")).alias("pieces")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            tokens = rule.tokens(part.column("text"))
            pieces = part.column("pieces")
            owner = np.repeat(np.arange(len(part)), pieces.value_lengths().to_numpy())
            fields = dict(zip(("anchor", "print", "copies", "start", "windows"), pieces.flatten().flatten()))
            first = tokens.bounds[owner] + fields["start"].to_numpy()
            last = first + fields["windows"].to_numpy() + rule.size - 2
            data = tokens.data.tobytes()
            texts_ = [data[a:b] for a, b in zip(tokens.starts[first], tokens.ends[last])]
            yield pa.RecordBatch.from_arrays(
                [fields["anchor"], fields["print"], fields["copies"], pa.array(texts_, pa.binary())],
                names=["anchor", "print", "copies", "piece"],
            )

    joined = texts.join(lists, same_text(texts, lists)).select("text", "pieces")
    # Rows that repeat an id and a text bring the same pieces again.
    return joined.mapInArrow(read, "anchor long, print long, copies long, piece binary")


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.concatenate([[0], marks.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _mark_buckets(pieces: DataFrame, rule: WindowRule) -> DataFrame:
    """Gather whole anchor groups into buckets and mark the windows that repeat in each."""

    def mark(group: list[tuple]) -> pa.RecordBatch:
        rows = {(a, h): (c, t) for a, h, c, t in group}
        found = rule.mark([t for _, t in rows.values()], np.array([c for c, _ in rows.values()]))
        out: list[tuple] = []
        for (anchor, hashed), marks in zip(rows, found):
            out += [(anchor, hashed, int(a), int(b)) for a, b in zip(*_runs(marks))]
        columns = list(zip(*out)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)], names=["anchor", "print", "from", "until"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        held = 0
        for part in slices(batches, "piece"):
            for row in zip(*(part.column(c).to_pylist() for c in ("anchor", "print", "copies", "piece"))):
                if held >= rule.bucket_bytes and row[0] != group[-1][0]:
                    yield mark(group)
                    group, held = [], 0
                group.append(row)
                held += len(row[3])
        if group:
            yield mark(group)

    ordered = pieces.repartition("anchor").sortWithinPartitions("anchor")
    return ordered.mapInArrow(run, "anchor long, print long, `from` int, until int")


def _mark_crowds(pieces: DataFrame, rule: WindowRule) -> DataFrame:
    """Mark repeats under anchors with too many variants for a bucket: every window is a key."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "piece", 1 << 18):
            tokens = rule.tokens(part.column("piece"))
            count = np.diff(tokens.bounds) - rule.size + 1
            owner = np.repeat(np.arange(len(part)), count)
            at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            first = tokens.bounds[owner] + at
            hashed = RangeHash(tokens.values)(first, first + rule.size).view(np.int64)
            taken = [part.column(c).take(pa.array(owner)) for c in ("anchor", "print", "copies")]
            yield pa.RecordBatch.from_arrays(
                [*taken, pa.array(at.astype(np.int32)), pa.array(hashed)],
                names=["anchor", "print", "copies", "from", "window"],
            )

    each = pieces.dropDuplicates(["anchor", "print"]).mapInArrow(
        windows, "anchor long, print long, copies long, `from` int, window long"
    )
    again = each.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    return each.join(again, ["anchor", "window"]).select("anchor", "print", "from", (F.col("from") + 1).alias("until"))


def repeated_ranges(texts: DataFrame, rule: WindowRule) -> DataFrame:
    """Token ranges covered by windows that start more than once: ``id, tag, ranges``.

    ``texts`` comes from :func:`keyed_texts`. Texts without a repeat have no row. Ranges may
    overlap and are unordered.
    """
    pieces = written(_pieces(texts, rule), "repeats")
    again = pieces.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = written(pieces.join(again, "anchor"), "repeats")

    place = F.struct("id", "tag", "start", "windows")
    wanted = shared.groupBy("anchor", "print").agg(F.count("*").alias("copies"), F.min(place).alias("place"))
    wanted = wanted.select("anchor", "print", "copies", "place.*")
    varied = shared.groupBy("anchor").agg((F.min("print") != F.max("print")).alias("varied"))
    if rule.settled:
        wanted = wanted.join(varied.where("varied"), "anchor")
    texts_of = written(_fetch(texts, wanted, rule), "repeats")
    crowded = (
        texts_of.groupBy("anchor")
        .agg(F.sum(F.length("piece")).alias("bytes"))
        .where(F.col("bytes") > 2 * rule.bucket_bytes)
        .select("anchor")
    )
    marks = _mark_buckets(texts_of.join(crowded, "anchor", "left_anti"), rule).unionByName(
        _mark_crowds(texts_of.join(crowded, "anchor", "left_semi"), rule)
    )
    found = shared.join(marks, ["anchor", "print"]).select(
        "id", "tag", (F.col("start") + F.col("from")).alias("a"), (F.col("start") + F.col("until") - 1).alias("b")
    )
    if rule.settled:
        alone = shared.join(varied.where("not varied"), "anchor")
        found = found.unionByName(
            alone.select("id", "tag", F.col("start").alias("a"), (F.col("start") + F.col("windows") - 1).alias("b"))
        )
    return found.groupBy("id", "tag").agg(
        F.collect_list(F.struct(F.col("a").alias("first"), (F.col("b") + rule.size).alias("end"))).alias("ranges")
    )


def with_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each text with its ranges, or null."""
    rest = [texts[c] for c in texts.columns if c != "tag"]
    return texts.join(ranges, same_text(texts, ranges), "left").select(*rest, "ranges")


def covered(bounds: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Which tokens of a slice lie in a range; ``lists`` has each text's ranges, or null."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    owner = np.repeat(np.arange(len(lengths)), lengths)
    first, end = (np.asarray(x) for x in lists.flatten().flatten())
    change = np.zeros(int(bounds[-1]) + 1, np.int64)
    np.add.at(change, bounds[owner] + first, 1)
    np.add.at(change, bounds[owner] + end, -1)
    return np.cumsum(change)[:-1] > 0
