"""Repair of conversations against a search through all edits."""

import hashlib
import random
from collections import Counter
from heapq import heappop, heappush

from arenaflow.llm.conversation_repair import cheapest_edits, repair_report

FOLLOWING = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def searched(rows):
    """Cheapest cost and first edits of rows ``role, must go, cut off``, cheapest paths first."""
    queue = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, last, said = heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, audit, said
        for own in "ua":
            if own in FOLLOWING[last]:
                heappush(queue, (cost + 3, audit + "I", at, own, (*said, (own, None))))
        if at == len(rows):
            continue
        role, gone, cut = rows[at]
        heappush(queue, (cost + 4, audit + "D", at + 1, last, said))
        if not gone:
            for own in "ua":
                if own in FOLLOWING[last]:
                    heappush(queue, (cost + 3 + 3 * cut, audit + "R", at + 1, own, (*said, (own, at))))
            if role in FOLLOWING[last]:
                heappush(queue, (cost + 3 * cut, audit + "K", at + 1, role, (*said, (role, at))))


def test_edits_equal_those_of_a_search():
    rng = random.Random(4)
    for _ in range(300):
        rows = [(rng.choice("suax"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randrange(1, 8))]
        rows = [row for row in rows for _ in range(rng.choice([1, 1, 2]))][:9]
        runs = [("suax".index(role) * 4 + (1 if gone else 3 if cut else 0), 1) for role, gone, cut in rows]
        merged = []
        for symbol, n in runs:
            if merged and merged[-1][0] == symbol:
                n += merged.pop()[1]
            merged.append((symbol, n))
        assert cheapest_edits(merged) == searched(rows)[:2]


def test_long_runs_are_crossed_whole():
    cost, audit = cheapest_edits([(4, 1), (8, 100_000), (4, 3)])
    assert len(audit.replace("I", "")) == 100_004
    assert Counter(audit)["D"] * 4 + (Counter(audit)["R"] + Counter(audit)["I"]) * 3 == cost


def brute(turns):
    """The report of one conversation's rows ``turn, role, text``, by its definition."""
    turns = [(n, role if role is not None else " ", text if text is not None else " ") for n, role, text in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, faults, rows = set(), Counter(), []
    for _, role, text in turns:
        bare = text.strip(" \t\n\r\v\f")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        faults[fault] += 1
        rows.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {n for n, _, _ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, said = searched(rows)
    own = {"u": "user", "a": "assistant"}
    lines = []
    kept = iter(said)
    at = 0
    for edit in audit:
        if edit == "D":
            at += 1
            continue
        role, source = next(kept)
        if edit == "I":
            lines.append(f"{own[role]}:")
        else:
            lines.append(f"{turns[source][1] if edit == 'K' else own[role]}:{turns[source][2]}")
            at += 1
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit, digest)


def test_report_equals_the_definition(spark):
    # Made-up chat turns.
    rng = random.Random(5)
    texts = ["Hello.", "Yes", "", " \t", "Why?", "Long " * 30 + ".", "No!  ", None, " ", "Fine."]
    groups = {
        key: [
            (rng.choice([None, 1, 2, 3, 4, 7, 9]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]), rng.choice(texts))
            for _ in range(rng.randrange(1, 8))
        ]
        for key in [*range(60), None]
    }
    rows = [(key, *turn, "x") for key, turns in groups.items() for turn in turns]
    kind = "conv_id long, turn long, role string, text string, audit string"
    ids = spark.createDataFrame([(key,) for key in [*groups, 999]], "conv_id long")
    found = {row[0]: tuple(row[1:]) for row in repair_report(spark.createDataFrame(rows, kind).repartition(5), ids).collect()}
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {key: brute(turns) for key, turns in groups.items()}


def test_one_conversation_over_many_parts(spark):
    # Made-up chat turns: one conversation that many tasks sort, and a table without rows.
    turns = spark.range(20_000).selectExpr(
        "1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text"
    )
    row = repair_report(turns.repartition(7), turns).first()
    text = "\n".join(f"{'assistant' if i % 2 else 'user'}:Turn {i}." for i in range(20_000))
    assert row.audit == "K" * 20_000 and row.cost == row.gaps == row.illegal == 0
    assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert repair_report(turns.limit(0), turns.limit(0)).isEmpty()
