"""Repairs against a search through all edits.  All turns are made up, many of
them deliberately broken."""

import hashlib
import heapq
import random

import pytest

from cadenza.llm import conversation_repair as repair

ROLES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """``(cost, edits, repaired lines)`` of ``(role, text, fault)`` rows."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, state, lines = heapq.heappop(heap)
        if at == len(rows) and state in ("", "a"):
            return cost, edits, list(lines)
        if (at, state) in done:
            continue
        done.add((at, state))
        then = "a" if state == "u" else "u"
        heapq.heappush(heap, (cost + 3, edits + "I", at, then, (*lines, f"{ROLES[then]}:")))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, state, lines))
            if fault not in ("blank", "duplicate"):
                fee = cost + 3 * (fault == "truncated")
                if role[:1] == then or (role[:1] == "s" and not state):
                    heapq.heappush(heap, (fee, edits + "K", at + 1, role[:1], (*lines, f"{role}:{text}")))
                heapq.heappush(heap, (fee + 3, edits + "R", at + 1, then, (*lines, f"{ROLES[then]}:{text}")))


def judged(turns):
    rows, seen = [], set()
    for _, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or "")):
        role, text = role or "", text or ""
        body = text.strip(" \t\n\v\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    return rows


def expected(conv, turns):
    rows, numbers = judged(turns), {t[0] for t in turns} - {None}
    cost, edits, lines = cheapest(rows)
    faults = [sum(r[2] == f for r in rows) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return conv, gaps, *faults, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def some_turns(draw, n, texts):
    return [(draw.choice([None, *range(12)]), draw.choice(["user", "assistant", "system", "tool", None]), draw.choice(texts))
            for _ in range(n)]


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_equal_to_a_search_through_all_edits(spark, partitions):
    draw = random.Random(4)
    texts = ["Yes.", "No!", "So", "", " \t", None, "Why? ", *[f"w{i}." for i in range(30)], *[f"w{i}" for i in range(9)]]
    talks = {i: some_turns(draw, draw.randint(1, 9), texts) for i in range(150)}
    # One conversation holds a third of all rows and spans partitions; one row is repeated many times.
    talks[None] = some_turns(draw, 300, texts) + [(5, "user", "Yes.")] * 90
    rows = [(c, *t, 0) for c, turns in talks.items() for t in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place long").repartition(3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        edits = repair.repair(table)
        assert partitions == "1" or edits.where("conv_id is null").select("part").distinct().count() > 1
        found = {tuple(r) for r in repair.report(edits).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == {expected(c, turns) for c, turns in talks.items()}


def test_empty_table(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.report(repair.repair(table)).count() == 0
