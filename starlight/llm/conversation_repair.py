"""Conversations brought into the form ``system? (user assistant)+`` by the cheapest edits.

Each row becomes a symbol of its role and fault, and equal symbols in a row become one run.  What an
edit of one row costs, from each state of the form to each other, is a 4 x 4 matrix under minimum and
sum.  A run of any length is crossed by the binary powers of its matrix, which are kept for all
conversations.  Going backwards over the runs gives the cost of the rest from every state; going
forwards, the edits follow from it.

Rows are read in order and only counted, so a long conversation takes memory for its runs and its
list of edits.  A second ordered pass applies the edits to the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlight.session import work_root

BLANKS = " \t\n\x0b\f\r"
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs; keeping a row is free
NEVER = 1 << 40
BLANK, DUPLICATE, CUT = 1, 2, 3  # faults, the first that a row has

#: States are the role initial written last: none yet, s, u or a.  After each, the next in turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
STATE = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
END = (0, 2 * INSERT, INSERT, 0)  # what completing the form costs after the last row

Symbol = tuple[str, int]  # a role's initial and a fault
SHORT = 64  # rows whose costs are computed one after the other


def choices(symbol: Symbol, state: int) -> list[tuple[str, int, int]]:
    """The edits that use up a row: initial, cost and next state, in the order of their initials."""
    initial, fault = symbol
    found = [("D", DELETE, state)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED * (fault == CUT)
        if state in KEPT.get(initial, ()):
            found.append(("K", extra, KEPT[initial][state]))
        found.append(("R", REROLE + extra, NEXT[state]))
    return found


@lru_cache(maxsize=4096)
def power(symbol: Symbol, k: int) -> tuple[tuple[int, ...], ...]:
    """Least costs between states over ``2 ** k`` rows of ``symbol``, insertions before rows included."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(row[m] + half[m][t] for m in range(4)) for t in range(4)) for row in half)
    cost = [[NEVER] * 4 for _ in range(4)]
    for start in range(4):
        state = start
        for inserted in range(3):
            for _, price, to in choices(symbol, state):
                cost[start][to] = min(cost[start][to], inserted * INSERT + price)
            state = NEXT[state]
    return tuple(map(tuple, cost))


def before(symbol: Symbol, count: int, rest: tuple[int, ...]) -> tuple[int, ...]:
    """The cost of ``count`` rows and all after them from each state, given ``rest`` after them."""
    k = 0
    while count >> k:
        if count >> k & 1:
            rest = tuple(min(c + r for c, r in zip(row, rest)) for row in power(symbol, k))
        k += 1
    return rest


def unroll(symbol: Symbol, count: int, rest: tuple[int, ...], state: int, edits: list[str]) -> int:
    """Append the edits of a run to ``edits`` and return the state after it.

    Of equally cheap edits the one with the smallest initial is taken.
    """
    if count > SHORT:  # halves, so that few costs are held at a time
        half = count // 2
        state = unroll(symbol, count - half, before(symbol, half, rest), state, edits)
        return unroll(symbol, half, rest, state, edits)
    costs = [rest]
    for _ in range(count):
        costs.append(before(symbol, 1, costs[-1]))
    for now, after in zip(costs[:0:-1], costs[-2::-1]):
        used = False
        while not used:
            options = [(edit, price + after[to], to) for edit, price, to in choices(symbol, state)]
            options.append(("I", INSERT + now[NEXT[state]], NEXT[state]))
            edit, _, state = min(o for o in options if o[1] == now[state])
            edits.append(edit)
            used = edit != "I"
    return state


def cheapest_edits(runs: list[tuple[Symbol, int]]) -> tuple[int, str]:
    """Cost and initials (Delete, Insert, Keep, Rerole) of the edits that repair the rows of ``runs``."""
    rests = [END]
    for symbol, count in reversed(runs):
        rests.append(before(symbol, count, rests[-1]))
    state, edits = START, []
    for (symbol, count), rest in zip(runs, rests[-2::-1]):
        state = unroll(symbol, count, rest, state, edits)
    return rests[-1][START], "".join(edits) + "I" * (END[state] // INSERT)


class Counts:
    """What one conversation's rows add up to, row by row in order."""

    def __init__(self, conv_id: int):
        self.conv_id, self.runs, self.faults = conv_id, [], [0, 0, 0, 0]
        self.illegal = self.turns = 0
        self.first = self.last = self.role = None

    def add(self, turn: int | None, initial: str, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
        self.role = initial
        self.faults[fault] += 1
        if self.runs and self.runs[-1][0] == (initial, fault):
            self.runs[-1][1] += 1
        else:
            self.runs.append([(initial, fault), 1])

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults[1:], self.illegal, *cheapest_edits(self.runs))


PLAN = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
PLAN_TYPES = pa.schema([("conv_id", pa.int64())] + [(n.split()[0], pa.int64()) for n in PLAN.split(", ")[1:-1]] + [("audit", pa.string())])


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None
    for batch in batches:
        done = []
        for conv_id, *row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault"))):
            if now is None or now.conv_id != conv_id:
                done += [now.row()] if now else []
                now = Counts(conv_id)
            now.add(*row)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), PLAN_TYPES)], schema=PLAN_TYPES)
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(now.row(), PLAN_TYPES)], schema=PLAN_TYPES)


def _rows(conversations: DataFrame) -> DataFrame:
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
    )


def _in_order(rows: DataFrame, *first: Column) -> DataFrame:
    """Each conversation's rows together and by turn, NULL first; rows of one turn by role and text."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "role", "text")


def repair_plans(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation of ``conversations`` (``conv_id, turn, role, text``).

    ``gaps`` are turns missing between the first and last; ``blank, duplicate, truncated`` count rows
    by their first fault: no text, role and text of an earlier row, or an end without one of ``.!?``.
    ``illegal`` counts neighbours whose roles may not follow each other.  ``audit`` lists the edits by
    their initials: Delete, Insert, Keep, Rerole; of equally cheap lists the least in ASCII.

    NULL roles and texts count as one space, rows without a ``conv_id`` are left out, other columns
    are ignored, and an empty table gives no rows.
    """
    rows = _rows(conversations)
    stripped = F.rtrim("text", F.lit(BLANKS))
    same = [F.xxhash64(F.lit(k), "role", "text").alias(f"h{k}") for k in range(2)]
    rows = rows.select("*", *same, F.right(stripped, F.lit(1)).alias("end"))
    earlier = Window.partitionBy("conv_id", "h0", "h1").orderBy(F.col("turn").asc_nulls_first())
    fault = (
        F.when(F.col("end") == "", BLANK)
        .when(F.row_number().over(earlier) > 1, DUPLICATE)
        .when(~F.col("end").isin(".", "!", "?"), CUT)
        .otherwise(0)
    )
    # Of equal rows in one turn, the first comes first whichever it is.
    rows = rows.select("conv_id", "turn", "role", "text", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    ordered = rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text", F.col("fault") == DUPLICATE
    )
    return ordered.select("conv_id", "turn", "initial", "fault").mapInArrow(_plans, PLAN)


REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])


class Repair:
    """Applies the edits of one conversation to its rows as they come."""

    def __init__(self, conv_id: int, audit: str):
        self.conv_id, self.audit, self.at, self.place, self.state = conv_id, audit, 0, 0, START

    def _write(self, role: str | None, text: str, edit: str) -> tuple:
        self.state = NEXT[self.state] if role is None else STATE[role[0]]
        role = role or ("user" if self.state == USER else "assistant")
        self.place += 1
        return self.conv_id, self.place - 1, role, text, edit

    def insertions(self) -> Iterator[tuple]:
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._write(None, "", "I")

    def apply(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.insertions()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            yield self._write(role if edit == "K" else None, text, edit)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), REPAIRED)], schema=REPAIRED)

    now = None
    for batch in batches:
        out = []
        for conv_id, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
            if audit is None:
                out += now.apply(role, text)
            else:  # the conversation's edits come before its rows
                out += now.insertions() if now else ()
                now = Repair(conv_id, audit)
        if out:
            yield batch_of(out)
    out = list(now.insertions()) if now else []
    if out:
        yield batch_of(out)


def repaired(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, place, role, text, edit``: the rows after the edits of :func:`repair_plans`.

    Each conversation's rows are in one partition, in order.
    """
    rows = _rows(conversations).withColumn("audit", F.lit(None).cast("string"))
    edits = plans.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    ordered = _in_order(rows.unionByName(edits), F.col("audit").isNull())
    return ordered.mapInArrow(_repaired, "conv_id bigint, place bigint, role string, text string, edit string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest = None, None
    for batch in batches:
        ids, digests = [], []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if conv_id != now:
                if digest:
                    ids.append(now)
                    digests.append(digest.hexdigest())
                now, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "repaired_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])


def repair_report(conversations: DataFrame) -> DataFrame:
    """:func:`repair_plans` with ``repaired_sha256``, a digest of the repaired ``role:text`` lines."""
    work_root(conversations.sparkSession)  # the checkpoint goes to the shared folder
    plans = repair_plans(conversations).checkpoint()
    digests = repaired(conversations, plans).mapInArrow(_digests, "conv_id bigint, repaired_sha256 string")
    empty = F.lit(hashlib.sha256().hexdigest())
    return plans.join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", empty))
