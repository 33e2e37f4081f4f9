"""Repairing the structure of conversations by the cheapest edits.

A repaired conversation is empty or holds pairs of a user and an assistant
turn, after at most one system turn.  Every row is kept, given another role or
deleted, and turns with an empty text may be inserted.  What may follow depends
only on the turn before, so four states (nothing yet, after a system, a user,
an assistant turn) describe any place in a conversation.

The edits are found by divide and conquer in linear space: costs for the four
states are carried forward from the start and backward from the end to the
middle, the best state to cross it in is chosen, and both halves are solved the
same way.  Of equally cheap repairs the one whose edits read least in ASCII
order wins; for that, the forward costs carry the order of their edits along.

The same step works on whole blocks of rows.  A conversation that spans
partitions is crossed between them first, from one small summary for each
partition, so no conversation has to fit into one task."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import small, written

#: States by the turn before: none, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLE, INSERT, DELETE, TRUNCATED = 3, 3, 4, 3
#: Text bytes that one partition of rows aims at.
PART_BYTES = 64_000_000

#: ``table[before][after]`` is None or the cheapest ``(cost, edits)`` that
#: lead from one state to the other.
Table = tuple[tuple[tuple | None, ...], ...]


def _next(state: int) -> int:
    """The state after the next turn that is not a system turn."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def row_table(initial: str, truncated: bool) -> Table:
    """The ways past one row that need not be deleted."""
    own = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(initial)
    table = []
    for before in range(4):
        ways = defaultdict(list)
        # An insertion before a deletion costs no less than one after it and reads later.
        ways[before].append((DELETE, "D"))
        state = before
        for inserted in range(3):
            fee, edits = INSERT * inserted + TRUNCATED * truncated, "I" * inserted
            if own == _next(state) or (own == SYSTEM and state == START):
                ways[own].append((fee, edits + "K"))
            ways[_next(state)].append((fee + ROLE, edits + "R"))
            state = _next(state)
        table.append(tuple(min(ways[after]) if ways[after] else None for after in range(4)))
    return tuple(table)


#: ``(cost, order)`` for each state, None where it can't be reached.
Costs = tuple[tuple[int, int] | None, ...]
AT = tuple(tuple((0, 0) if s == state else None for s in range(4)) for state in range(4))
#: What completes a conversation that ends in a state.
ENDING = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))


@lru_cache(maxsize=100_000)
def forward(costs: Costs, table: Table) -> tuple[int, Costs]:
    """Costs behind a row or block, as the least of them and the differences
    to it: few such differences exist, so most steps are remembered."""
    reached = {}
    for before, held in enumerate(costs):
        if held:
            for after, way in enumerate(table[before]):
                if way:
                    found = (held[0] + way[0], held[1], way[1])
                    reached[after] = min(found, reached.get(after, found))
    least = min(found[0] for found in reached.values())
    order = sorted(reached, key=lambda s: reached[s][1:])
    return least, tuple((reached[s][0] - least, order.index(s)) if s in reached else None for s in range(4))


@lru_cache(maxsize=100_000)
def backward(costs: tuple, table: Table) -> tuple:
    """Costs to the end from before a row or block, less the least of them."""
    found = [min((way[0] + costs[after] for after, way in enumerate(ways) if way), default=float("inf")) for ways in table]
    return tuple(cost - min(found) for cost in found)


def crossings(tables: Sequence[Table], first: int, last: int) -> list[int]:
    """The state behind each row or block on the best way between two states."""
    if len(tables) < 2:
        return [last] * len(tables)
    half = len(tables) // 2
    ahead, behind = AT[first], tuple(0 if s == last else float("inf") for s in range(4))
    for table in tables[:half]:
        ahead = forward(ahead, table)[1]
    for table in reversed(tables[half:]):
        behind = backward(behind, table)
    middle = min((held[0] + behind[s], held[1], s) for s, held in enumerate(ahead) if held)[2]
    return crossings(tables[:half], first, middle) + crossings(tables[half:], middle, last)


def summary(tables: Sequence[Table]) -> Table:
    """All rows of a block as one table; ``order`` stands for the edits."""
    table = []
    for start in AT:
        total, costs = 0, start
        for step in tables:
            more, costs = forward(costs, step)
            total += more
        table.append(tuple(held and (total + held[0], held[1]) for held in costs))
    return tuple(table)


def last_state(tables: Sequence[Table]) -> int:
    """The state in which the rows of a whole conversation are best left."""
    costs = AT[START]
    for table in tables:
        costs = forward(costs, table)[1]
    return min((held[0] + ENDING[s][0], held[1], s) for s, held in enumerate(costs) if held)[2]


# ------------------------------------------------------------------- rows --
LAST_SIGN = r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*+\z"


#: Stands for a turn without a number, before all others.
UNNUMBERED = -2 ** 63


def _judged(turns: DataFrame) -> DataFrame:
    """Equal rows of a turn once, with their number ``times`` and the ``fault``
    of the first of them; ``prefix`` orders texts without holding them whole."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    place, line = F.coalesce("turn", F.lit(UNNUMBERED)), F.md5(F.concat_ws(":", "role", "text"))
    lines = (rows.groupBy("conv_id", line.alias("line"))
             .agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last").drop("last"))
    again = small(written(lines, "repeated-lines"))
    last = F.regexp_extract("text", LAST_SIGN, 1)
    fault = (F.when(last == "", "blank").when(F.col("first") < place, "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("times")).withColumn("line", line)
    same = rows["conv_id"].eqNullSafe(again["conv_id"]) & (rows["line"] == again["line"])
    return rows.join(again, same, "left").select(
        rows["conv_id"], "turn", "role", "text", "times", fault.alias("fault"),
        F.substring("text", 1, 32).alias("prefix"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, list[dict]]]:
    """The rows of each conversation in turn, under ``(part, conv_id)``."""
    held, now = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if held and (row["part"], row["conv_id"]) != now:
                yield now, held
                held = []
            now = row["part"], row["conv_id"]
            held.append(row)
    if held:
        yield now, held


def _tables(rows: list[dict]) -> list[Table]:
    """The rows that may stay; the others change no state."""
    return [row_table(r["role"][:1], r["fault"] == "truncated") for r in rows if r["fault"] in (None, "truncated")]


SUMMARY = "part int, conv_id long, costs array<array<struct<cost:long,order:int>>>, role string, turn long"


def _ends(ordered: DataFrame) -> dict[tuple, tuple]:
    """For each part of a conversation that spans partitions: the states at
    its start and end, whether it is the last one, and the role and turn before
    it.  The driver gets two rows from each partition."""
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for run in _runs(batches):
            first, last = first or run, run
        found = [] if last is None else [last] if first is last else [first, last]
        rows = [{"part": part, "conv_id": conv, "role": rows[-1]["role"], "turn": rows[-1]["turn"],
                 "costs": [[way and dict(zip(("cost", "order"), way)) for way in ways] for ways in summary(_tables(rows))]}
                for (part, conv), rows in found]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("part", pa.int32()), ("conv_id", pa.int64()),
            ("costs", pa.list_(pa.list_(pa.struct([("cost", pa.int64()), ("order", pa.int32())])))),
            ("role", pa.string()), ("turn", pa.int64())]))

    parts = defaultdict(list)
    slim = ordered.select("part", "conv_id", "turn", F.substring("role", 1, 1).alias("role"), "fault")
    for row in sorted(slim.mapInArrow(ends, SUMMARY).collect(), key=lambda r: r["part"]):
        parts[row["conv_id"]].append(row)
    found = {}
    for conv, rows in parts.items():
        if len(rows) > 1:
            tables = [tuple(tuple(way and tuple(way) for way in ways) for ways in r["costs"]) for r in rows]
            states = [START, *crossings(tables, START, last_state(tables))]
            for i, row in enumerate(rows):
                before = rows[i - 1] if i else None
                found[row["part"], conv] = (states[i], states[i + 1], i + 1 == len(rows),
                                            before and before["role"], before and before["turn"])
    return found


EDITS = ("conv_id long, part int, place long, edit string, times long, turn long, role string, text string, "
         "fault string, cost long, illegal long, missing long")
_EDITS = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("place", pa.int64()), ("edit", pa.string()),
                    ("times", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                    ("fault", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64()), ("missing", pa.int64())])
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_LEGAL = {"su", "ua", "au"}


def _edited(rows: list[dict], first: int, last: int, ends: bool, role: str | None, turn: int | None) -> Iterator[dict]:
    """The edits of one run of rows, entered and left in the given states."""
    tables = _tables(rows)
    states, state, at = crossings(tables, first, last), first, 0
    blank = {"times": 1, "turn": None, "text": "", "fault": None, "illegal": 0, "missing": 0}

    def insert() -> dict:
        nonlocal state
        state = _next(state)
        return {**blank, "edit": "I", "role": _ROLES[state], "cost": INSERT}

    for row in rows:
        fault, times = row["fault"], row["times"]
        pair = None if role is None else role[:1] + row["role"][:1]
        seen = {**row, "illegal": times - 1 + (pair is not None and pair not in _LEGAL), "missing": 0}
        if turn is not None and row["turn"] is not None:
            seen["missing"] = max(0, row["turn"] - turn - 1)
        role, turn = row["role"], row["turn"]
        if fault in ("blank", "duplicate"):
            yield {**seen, "edit": "D", "cost": DELETE * times}
            continue
        edits = tables[at][state][states[at]][1]
        for _ in edits[:-1]:
            yield insert()
        edit, state, at = edits[-1], states[at], at + 1
        cost = {"K": 0, "R": ROLE, "D": DELETE}[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        yield {**seen, "edit": edit, "times": 1, "cost": cost, "role": _ROLES[state] if edit == "R" else row["role"]}
        if times > 1:
            yield {**row, "edit": "D", "times": times - 1, "fault": "duplicate", "cost": DELETE * (times - 1),
                   "illegal": 0, "missing": 0}
    if ends:
        for _ in ENDING[state][1]:
            yield insert()


def repair(turns: DataFrame) -> DataFrame:
    """One row for each edit, in the order ``conv_id, part, place``.

    ``edit`` is K (kept), R (given another role), D (deleted) or I (inserted),
    ``times`` counts equal rows deleted together, and ``role`` and ``text`` are
    the repaired ones, or the old ones of deleted rows; rows other than D are
    the repaired conversation.  ``fault`` is the first that a row has: ``blank``
    (no text), ``duplicate`` (role and text occur earlier) or ``truncated`` (no
    final mark).  ``cost`` is the price of the edit, ``missing`` the number of
    turn numbers left out before the row, and ``illegal`` counts roles that may
    not follow each other.

    Rows go by ``turn``, nulls first; rows of the same turn by role and text.
    Null roles and texts count as empty; rows without a conversation id make up
    one conversation; other columns take no part."""
    size = turns.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    # Both passes must see the same partitions, also after an executor is lost.
    ordered = (_judged(turns).repartitionByRange(parts, "conv_id", "turn", "role", "prefix")
               .sortWithinPartitions("conv_id", "turn", "role", "text").drop("prefix")
               .withColumn("part", F.spark_partition_id()).checkpoint())
    spanning = _ends(ordered)

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for (part, conv), rows in _runs(batches):
            ends = spanning.get((part, conv)) or (START, last_state(_tables(rows)), True, None, None)
            for place, row in enumerate(_edited(rows, *ends)):
                held.append({**row, "conv_id": conv, "part": part, "place": place})
                size += len(row["text"])
                if size > 1_000_000 or len(held) == 10_000:
                    yield pa.RecordBatch.from_pylist(held, _EDITS)
                    held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, _EDITS)

    return ordered.mapInArrow(edit, EDITS)


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = f"conv_id long, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string"
_REPORT = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in COUNTS],
                     ("audit", pa.string()), ("repaired_sha256", pa.string())])


def report(edits: DataFrame) -> DataFrame:
    """What was wrong with each conversation, its edits in order, and a digest
    of the repaired ``role:text`` lines.  Rows stream past: only counts, the
    running digest and one letter for each edit are held."""
    def close(conv, done) -> dict:
        return {"conv_id": conv, **done["counts"], "audit": "".join(done["audit"]), "repaired_sha256": done["digest"].hexdigest()}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, None
        for batch in batches:
            closed = []
            for row in batch.to_pylist():
                if done is None or row["conv_id"] != now:
                    if done is not None:
                        closed.append(close(now, done))
                    now, done = row["conv_id"], {"counts": dict.fromkeys(COUNTS, 0), "audit": [], "digest": hashlib.sha256(), "lines": 0}
                counts = done["counts"]
                counts["gaps"] += row["missing"]
                counts["illegal"] += row["illegal"]
                counts["cost"] += row["cost"]
                if row["fault"]:
                    counts[row["fault"]] += row["times"]
                done["audit"].append(row["edit"] * row["times"])
                if row["edit"] != "D":
                    done["digest"].update(f"{chr(10) if done['lines'] else ''}{row['role']}:{row['text']}".encode())
                    done["lines"] += 1
            yield pa.RecordBatch.from_pylist(closed, _REPORT)
        if done is not None:
            yield pa.RecordBatch.from_pylist([close(now, done)], _REPORT)

    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place").mapInArrow(describe, REPORT)
