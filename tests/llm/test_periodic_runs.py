"""Periodic runs against a search that compares every word with every earlier one."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from starlight.llm import periodic_runs


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(6, 4 * period):
                found.setdefault((at, end + period - at), period)
            at = max(end, at + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def text(random):
    """Made-up letters, some of which repeat with a period."""
    words, letters = [], "abcdefghijklmnopqrstuvwxyz"[: random.choice([1, 2, 3, 26])]
    for _ in range(random.randint(0, 5)):
        period = random.choices(letters, k=random.randint(1, random.choice([3, 12, 40])))
        words += (period * 7)[: random.randint(1, 7 * len(period))]
    return words


@pytest.mark.parametrize("direct", [2, 4, 32])
def test_runs_are_those_of_a_full_comparison(monkeypatch, direct):
    monkeypatch.setattr(periodic_runs, "DIRECT", direct)
    chance = random.Random(direct)
    for _ in range(60):
        texts = [text(chance) for _ in range(4)]
        words, runs = periodic_runs.text_runs(pa.array([" ".join(t) for t in texts]))
        for t, first, end in zip(texts, words.first, words.first[1:]):
            own = [(int(s - first), int(e - s), int(q)) for s, e, q in runs if first <= s < end]
            assert own == all_runs(t)


def test_transform_convolves_exactly():
    import numpy as np

    chance = np.random.default_rng(0)
    a, b = (chance.integers(0, periodic_runs.PRIME, (3, 16), np.uint64) for _ in range(2))
    product = periodic_runs.transform(a) * periodic_runs.transform(b) % np.uint64(periodic_runs.PRIME)
    found = periodic_runs.transform(product, inverse=True)
    expected = [
        [sum(int(x[i]) * int(y[(k - i) % 16]) for i in range(16)) % periodic_runs.PRIME for k in range(16)] for x, y in zip(a, b)
    ]
    assert found.tolist() == expected


def test_odd_rows(spark):
    long = "x y z\n" * 30_000
    rows = [(1, None, 1), (2, "", 1), (2, "", 1), (None, " a\ta a  a a a ", 1), (3, long, 1), (4, "a a a a a", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    found = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert [found[i]["collapsed"] for i in (1, 2, None, 3, 4)] == ["", "", "a", "x y z", "a a a a a"]
    assert found[3]["runs"] == [(0, 90_000, 3)] and found[None]["runs"] == [(0, 6, 1)] and found[4]["runs"] == []
    assert periodic_runs.periodic_runs(docs.where("false")).count() == 0
    digests = {r["doc_id"]: r for r in periodic_runs.run_digests(periodic_runs.periodic_runs(docs)).collect()}
    assert digests[3][1:6] == (1, 0, 90_000, 3, 30_000_000)
    assert digests[3]["runs_sha256"] == hashlib.sha256(b"0,90000,3\n").hexdigest()
    assert digests[1][1:6] == (0, None, None, None, None) and digests[1]["runs_sha256"] == hashlib.sha256().hexdigest()
