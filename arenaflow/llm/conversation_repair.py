"""Repair of conversations whose turns are lost, repeated, cut off or given to the wrong speaker.

A conversation should be an optional system turn, then pairs of a user's and an assistant's
turn. The cheapest edits that make it so are found by dynamic programming over runs: turns that
look alike (same role, same fault) are collapsed, and a run of any length is crossed with a few
min-plus powers of its one-turn transition.

Turns are sorted across the cluster, so a conversation that holds much of the table is packed by
many tasks. Only its runs, at most two bytes a turn, come together in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow.llm.tables import written

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
FAULTS = ["blank", "duplicate", "truncated"]
_ROLES = "sua"
_NAMES = {"u": "user", "a": "assistant"}
# States: nothing yet, after the system turn, after a user's turn, after an assistant's turn.
_FOLLOWING = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_TURN_OF = {0: "u", 1: "u", 2: "a", 3: "u"}
_STATES = range(4)
# What it takes to end well from each state, in inserted turns.
_INSERTS_AT_END = (0, 2, 1, 0)
_END = tuple(INSERT * n for n in _INSERTS_AT_END)


def _edits(symbol: int, state: int) -> list[tuple[str, float, int]]:
    """What can be done at a turn, in the order of the letters: letter, cost, next state.

    A symbol is a role (s, u, a, any other) times four plus a fault (none, or its place in
    ``FAULTS`` plus one).
    """
    role, fault = divmod(symbol, 4)
    found = [("D", DELETE, state), ("I", INSERT, _FOLLOWING[state, _TURN_OF[state]])]
    if fault in (0, 3):
        extra = CUT_OFF if fault else 0
        kept = _FOLLOWING.get((state, _ROLES[role])) if role < 3 else None
        if kept is not None:
            found.append(("K", KEEP + extra, kept))
        found.append(("R", REROLE + extra, _FOLLOWING[state, _TURN_OF[state]]))
    return found


@lru_cache(None)
def _crossing(symbol: int, power: int) -> tuple[tuple[float, ...], ...]:
    """The least cost of crossing ``2**power`` turns of one symbol, from state to state."""
    if power:
        half = _crossing(symbol, power - 1)
        return tuple(tuple(min(half[a][b] + half[b][c] for b in _STATES) for c in _STATES) for a in _STATES)
    costs = [[inf] * 4 for _ in _STATES]
    for start in _STATES:
        state, spent = start, 0
        for _ in _STATES:
            for edit, cost, following in _edits(symbol, state):
                if edit != "I":
                    costs[start][following] = min(costs[start][following], spent + cost)
            state, spent = _FOLLOWING[state, _TURN_OF[state]], spent + INSERT
    return tuple(map(tuple, costs))


def _through(crossing, after: tuple) -> tuple:
    return tuple(min(crossing[a][b] + after[b] for b in _STATES) for a in _STATES)


@lru_cache(1 << 14)
def _before(symbol: int, count: int, after: tuple) -> tuple[int, tuple]:
    """The cost from each state before a run, given that after it: the least one, and what others take more."""
    for power in range(count.bit_length()):
        if count >> power & 1:
            after = _through(_crossing(symbol, power), after)
    return min(after), tuple(cost - min(after) for cost in after)


@lru_cache(1 << 14)
def _first_edits(symbol: int, state: int, after: tuple) -> tuple[str, int]:
    """The cheapest edits of one turn, the first in the alphabet if several are, and the state they lead to."""
    best, made = _through(_crossing(symbol, 0), after), ""
    while not made or made[-1] == "I":
        made, state = next(
            (made + edit, following)
            for edit, cost, following in _edits(symbol, state)
            if cost + (best if edit == "I" else after)[following] == best[state]
        )
    return made, state


def _unrolled(symbol: int, count: int, state: int, after: tuple) -> Iterator[tuple[str, int]]:
    """The edits of a run in order, each with the state that it leads to."""
    if count == 1:
        yield _first_edits(symbol, state, after)
        return
    last = count // 2
    for made, state in _unrolled(symbol, count - last, state, _before(symbol, last, after)[1]):
        yield made, state
    yield from _unrolled(symbol, last, state, after)


def cheapest_edits(runs: list[tuple[int, int]]) -> tuple[int, str]:
    """The least cost of repairing runs of ``symbol, count``, and one letter for each edit."""
    after, cost = [_END], 0
    for symbol, count in reversed(runs):
        least, costs = _before(symbol, count, after[-1])
        after.append(costs)
        cost += least
    cost, state, audit = cost + after.pop()[0], 0, []
    for symbol, count in runs:
        following = after.pop()
        for made, state in _unrolled(symbol, count, state, following):
            audit.append(made)
    return cost, "".join(audit) + "I" * _INSERTS_AT_END[state]


def _merged(packed: list[bytes]) -> list[tuple[int, int]]:
    runs: list[tuple[int, int]] = []
    for data in packed:
        for symbol, count in zip(data[::2], data[1::2]):
            if runs and runs[-1][0] == symbol:
                count += runs.pop()[1]
            runs.append((symbol, count))
    return runs


def _lines(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The columns in use under own names, with each turn's place in its conversation."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
    lines = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    # Turns with one number stand in the order of role and text; the digest settles long texts.
    place = F.struct("turn", "role", F.substring("text", 1, 64).alias("head"), F.md5("text").alias("digest"))
    return lines.select("id", place.alias("place"), "role", "text")


def _symbol_parts(role: Column, text: Column) -> list[Column]:
    initial = F.substring(role, 1, 1)
    code = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    blank = ~text.rlike(r"[^\x20\x09-\x0D]")
    return [code.alias("code"), blank.alias("blank"), (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut")]


def _packed(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The runs of each conversation in a sorted part of the table.

    A turn that is the first with its role and text has a row with ``n = 0`` before its own.
    """
    current, data, first = None, bytearray(), False
    distinct, low, high = 0, None, None

    def finished() -> pa.RecordBatch:
        row = {"id": current[0], "start": current[1], "runs": bytes(data), "distinct": distinct, "low": low, "high": high}
        return pa.RecordBatch.from_pylist([row], schema)

    def add(symbol: int, count: int) -> None:
        if data and data[-2] == symbol:
            count += data[-1]
            del data[-2:]
        full, rest = divmod(count, 255)
        data.extend(bytes((symbol, 255)) * full + (bytes((symbol, rest)) if rest else b""))

    for batch in batches:
        ids, places = batch.column("id").to_pylist(), batch.column("place")
        numbers = places.field("turn").to_pylist()
        rest = [batch.column(c).to_pylist() for c in ("n", "code", "blank", "cut")]
        for i, (key, number, n, code, blank, cut) in enumerate(zip(ids, numbers, *rest)):
            if current is None or current[0] != key:
                if current is not None:
                    yield finished()
                current, data = (key, places[i].as_py()), bytearray()
                distinct, low, high = 0, None, None
            if n == 0:
                first = True
                continue
            if number != high:
                distinct, low, high = distinct + 1, number if low is None else low, number
            if blank:
                add(code * 4 + 1, n)
            else:
                if first:
                    add(code * 4 + (3 if cut else 0), 1)
                if n > first:
                    add(code * 4 + 2, n - first)
            first = False
    if current is not None:
        yield finished()


_PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def plan_repairs(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The faults of each conversation and its cheapest repair, one row per conversation.

    Turns are taken by number, those without one first. Each has one fault at most: ``blank``,
    ``duplicate`` (role and text seen earlier) or ``truncated`` (no full stop, exclamation or
    question mark at the end). ``gaps`` counts missing turn numbers, ``illegal`` neighbours
    whose roles can't follow each other. ``audit`` has a letter for each edit: K keeps a turn,
    R gives it to the other speaker, D deletes it, I inserts an empty one. A missing role or text
    counts as one space. Other columns are left out; a table without rows gives none.
    """
    lines = _lines(turns, id_col, turn_col, role_col, text_col)
    rows = lines.select("id", "place", *_symbol_parts(F.col("role"), F.col("text")))
    rows = written(rows.groupBy("id", "place", "code", "blank", "cut").agg(F.count("*").alias("n")), "conversation-turns")
    firsts = rows.groupBy("id", "place.role", "place.digest").agg(F.min("place").alias("place"))
    marks = firsts.select("id", "place", F.lit(0).alias("code"), F.lit(False).alias("blank"), F.lit(False).alias("cut"), F.lit(0).cast("long").alias("n"))
    ordered = rows.unionByName(marks).repartitionByRange("id", "place").sortWithinPartitions("id", "place", "n")

    place = rows.schema["place"].dataType
    number = place["turn"].dataType.simpleString()
    kind = f"id {rows.schema['id'].dataType.simpleString()}, start {place.simpleString()}, runs binary, distinct long, low {number}, high {number}"
    arrow = rows.sparkSession.createDataFrame([], kind).toArrow().schema
    parts = ordered.mapInArrow(lambda batches: _packed(batches, arrow), kind)
    whole = parts.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "runs", "distinct", "low", "high"))).alias("parts"))
    # A number on both sides of a cut between two parts was counted twice.
    shared = F.aggregate(
        F.sequence(F.lit(1), F.size("parts")),
        F.lit(0).cast("long"),
        lambda n, i: n + F.when((i > 1) & (F.get("parts", i - 1)["low"] == F.get("parts", i - 2)["high"]), 1).otherwise(0),
    )
    distinct = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["distinct"]) - shared
    gaps = F.array_max("parts.high") - F.array_min("parts.low") + 1 - distinct
    whole = whole.select("id", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), F.col("parts.runs").alias("runs"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for packed in batch.column("runs"):
                runs = _merged(packed.as_py())
                faults = [sum(n for symbol, n in runs if symbol % 4 == f) for f in (1, 2, 3)]
                legal = sum((a // 4, b // 4) in ((0, 1), (1, 2), (2, 1)) for (a, _), (b, _) in zip(runs, runs[1:]))
                found.append((*faults, sum(n for _, n in runs) - 1 - legal, *cheapest_edits(runs)))
            columns = [pa.array(c, pa.string() if i == 5 else pa.int64()) for i, c in enumerate(zip(*found))]
            if found:
                names = ["id", "gaps", *FAULTS, "illegal", "cost", "audit"]
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("gaps"), *columns], names=names)

    plans = whole.mapInArrow(plan, f"id {rows.schema['id'].dataType.simpleString()}, {_PLAN}")
    return written(plans.withColumnRenamed("id", id_col), "conversation-plans")


def repaired_turns(
    turns: DataFrame,
    plans: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The turns that the edits of ``plan_repairs`` leave: id, position from 1, role and text.

    The rows of a conversation follow each other in one partition, in order. They are streamed,
    never held, whatever their number.
    """
    lines = _lines(turns, id_col, turn_col, role_col, text_col).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select(F.col(id_col).alias("id"), "audit")
    both = lines.unionByName(heads, allowMissingColumns=True)
    both = both.repartition("id").sortWithinPartitions("id", F.col("place").asc_nulls_first())

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, position = "", 0, 0, 0
        for batch in batches:
            out: list[tuple] = []
            columns = [batch.column(c).to_pylist() for c in ("id", "role", "text", "audit")]
            for i, (key, role, text, plan) in enumerate(zip(*columns)):
                if plan is not None:
                    audit, at, state, position = plan, 0, 0, 0
                    continue
                # The inserts before a turn, its own edit and, after the last turn, those at the end.
                letter = "I"
                while letter == "I" or (at < len(audit) <= at + 2 and not audit[at:].strip("I")):
                    letter = audit[at]
                    at += 1
                    if letter != "D":
                        own = role[0] if letter == "K" else _TURN_OF[state]
                        state, position = _FOLLOWING[state, own], position + 1
                        out.append((i, position, role if letter == "K" else _NAMES[own], "" if letter == "I" else text))
                    if at == len(audit):
                        break
            if out:
                rows, positions, roles, texts = zip(*out)
                ids = batch.column("id").take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(positions, pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string())],
                    names=["id", "position", "role", "text"],
                )

    kind = lines.schema["id"].dataType.simpleString()
    return both.select("id", "role", "text", "audit").mapInArrow(edit, f"id {kind}, position long, role string, text string").withColumnRenamed("id", id_col)


def conversation_digests(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The SHA-256 of each conversation of ``repaired_turns``, as lines of ``role:text``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done = []
            ids = batch.column("id")
            columns = [batch.column(c).to_pylist() for c in ("position", "role", "text")]
            for i, (position, role, text) in enumerate(zip(*columns)):
                if position == 1:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = ids[i].as_py(), hashlib.sha256()
                running.update(f"{'' if position == 1 else chr(10)}{role}:{text}".encode())
            if done:
                keys, digests = zip(*done)
                yield pa.RecordBatch.from_arrays([pa.array(keys, ids.type), pa.array(digests)], names=["id", "digest"])
            kind = ids.type
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([running.hexdigest()])], names=["id", "digest"])

    kind = repaired.schema[id_col].dataType.simpleString()
    return repaired.withColumnRenamed(id_col, "id").mapInArrow(digest, f"id {kind}, digest string").withColumnRenamed("id", id_col)


def repair_report(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, edits and the digest of the repaired text for every conversation in ``ids``.

    ``turns`` has ``conv_id, turn, role, text``. A conversation without turns has no faults, no
    edits and the digest of an empty text.
    """
    plans = plan_repairs(turns)
    digests = conversation_digests(repaired_turns(turns, plans)).withColumnRenamed("conv_id", "digest_id")
    plans = plans.withColumnRenamed("conv_id", "plan_id")
    every = ids.select("conv_id").distinct()
    joined = every.join(plans, every.conv_id.eqNullSafe(plans.plan_id), "left")
    joined = joined.join(digests, joined.conv_id.eqNullSafe(digests.digest_id), "left")
    numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ["gaps", *FAULTS, "illegal", "cost"]]
    empty = hashlib.sha256().hexdigest()
    return joined.select(
        "conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("digest", F.lit(empty)).alias("repaired_sha256")
    )
