"""Repaired conversations against a search over all edits; the chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random

from starlight.llm import conversation_repair as repair


def cheapest(rows):
    """Cost and edits by a shortest path over rows and states; ``rows`` are role initials and faults."""
    queue, seen = [(0, "", 0, repair.START)], set()
    while True:
        cost, edits, at, state = heapq.heappop(queue)
        if (at, state) in seen:
            continue
        seen.add((at, state))
        if at > len(rows):
            return cost, edits
        if at == len(rows):
            if state in (repair.START, repair.ASSISTANT):
                heapq.heappush(queue, (cost, edits, at + 1, state))
        else:
            initial, fault = rows[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, state))
            if fault not in (repair.BLANK, repair.DUPLICATE):
                more = fault == repair.CUT
                legal = {"s": (0,), "u": (0, 1, 3), "a": (2,)}.get(initial, ())
                if state in legal:
                    heapq.heappush(queue, (cost + more, edits + "K", at + 1, "sua".index(initial) + 1))
                heapq.heappush(queue, (cost + 2 + more, edits + "R", at + 1, 3 if state == 2 else 2))
        heapq.heappush(queue, (cost + 2, edits + "I", at, 3 if state == 2 else 2))


def runs_of(rows):
    runs = []
    for row in rows:
        if runs and runs[-1][0] == row:
            runs[-1][1] += 1
        else:
            runs.append([row, 1])
    return runs


def test_edits_are_the_cheapest_and_the_least_of_equals(monkeypatch):
    monkeypatch.setattr(repair, "SHORT", 3)  # so that runs are halved
    chance = random.Random(0)
    for _ in range(400):
        rows = []
        for _ in range(chance.randint(0, 6)):
            rows += [(chance.choice("suat"), chance.randint(0, 3))] * chance.choice([1, 1, 2, 9])
        assert repair.cheapest_edits(runs_of(rows)) == cheapest(rows)


def test_a_very_long_run_is_crossed_by_powers():
    cost, edits = repair.cheapest_edits([(("u", 0), 100_001)])
    assert cost == 50_000 * repair.REROLE + repair.INSERT and len(edits) == 100_002


def test_repaired_rows_and_odd_input(spark):
    rows = [
        (1, 0, "user", "Hello there.", 7), (1, 1, "user", "Hello there.", 7), (1, 2, "assistant", " ", 7),
        (1, 5, "user", "An unfinished", 7), (2, None, None, None, 7), (3, 1, "assistant", "Fine!", 7), (None, 1, "user", "Lost.", 7),
    ]
    chats = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit int")
    plans = repair.repair_plans(chats)
    assert sorted(tuple(r) for r in plans.collect()) == [
        (1, 2, 1, 1, 1, 1, 9, "KDDR"), (2, 0, 1, 0, 0, 0, 3, "D"), (3, 0, 0, 0, 0, 0, 2, "IK")
    ]
    found = repair.repaired(chats, plans).orderBy("conv_id", "place").collect()
    assert [tuple(r)[2:] for r in found] == [
        ("user", "Hello there.", "K"), ("assistant", "An unfinished", "R"), ("user", "", "I"), ("assistant", "Fine!", "K")
    ]
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repair.repair_report(chats).collect()}
    assert digests[3] == hashlib.sha256(b"user:\nassistant:Fine!").hexdigest()
    assert digests[2] == hashlib.sha256().hexdigest()
    assert repair.repair_report(chats.where("false")).count() == 0
