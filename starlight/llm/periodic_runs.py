"""Stretches of text that repeat with a period, such as looping model output or copied rows.

A run is a stretch of words with smallest period q (words q apart are equal) that holds the period
at least four times, and that no neighbouring word continues.

Periods are searched at dyadic scales.  For periods of B to 2B - 1 words, every aligned block of B
words is compared with all places in the window after it at once: the sums of squared differences
of their word numbers come from a convolution, computed exactly modulo a prime by a number-theoretic
transform.  A run always holds a whole block and its copy one period on, where that sum is 0.  Each
such distance is then checked word by word and extended both ways.  Short periods need no blocks:
the text is compared with itself.

Every word of a run occurs at least four times in it.  So words that a stretch has less often cut
it in two, which leaves next to nothing of ordinary prose to search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlight.llm import buffers

REPEATS = 4  # a run holds its period at least so many times
SHORTEST = 6  # words of a run
DIRECT = 32  # shorter periods are compared directly
PRIME, ROOT = 998_244_353, 3  # 119 * 2^23 + 1 and a generator of its units
CELLS = 1 << 20  # numbers that one transform works on


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base^2, ... modulo the prime."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), PRIME)) % np.uint64(PRIME)])
    return out[:count]


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row, whose length is a power of two.

    The transform leaves its values in bit-reversed order, and the inverse takes them so.
    """
    count, size = rows.shape
    p, x = np.uint64(PRIME), rows.astype(np.uint64)
    widths = [size >> k for k in range(1, size.bit_length())]
    for half in reversed(widths) if inverse else widths:
        root = pow(ROOT, (PRIME - 1) // (2 * half), PRIME)
        turn = _powers(pow(root, -1, PRIME) if inverse else root, half)
        pairs = x.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        if inverse:
            b = b * turn % p
            x = np.stack([(a + b) % p, (a + p - b) % p], 2)
        else:
            x = np.stack([(a + b) % p, (a + p - b) * turn % p], 2)
    x = x.reshape(count, size)
    return x * np.uint64(pow(size, -1, PRIME)) % p if inverse else x


def block_matches(x: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks of ``width`` numbers from ``starts`` occur again, 1 to 2 widths later.

    Returns starts and distances.  The sums of squared differences are taken modulo a prime, so no
    occurrence is missed, and a very rare one may be false.
    """
    p = np.uint64(PRIME)
    padded = np.concatenate([x, np.zeros(3 * width, np.int64)]).astype(np.uint64) % p
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(padded * padded % p)])
    found = []
    for at in range(0, len(starts), max(1, CELLS // (2 * width))):
        some = starts[at : at + max(1, CELLS // (2 * width))]
        block = np.zeros((len(some), 2 * width), np.uint64)
        block[:, :width] = padded[some[:, None] + np.arange(width)[::-1]]
        window = padded[some[:, None] + np.arange(width, 3 * width)]
        # The reversed block times the window: from place width - 1 on, one sum for each distance.
        products = transform(transform(block) * transform(window) % p, inverse=True)[:, width - 1 : 2 * width - 1]
        place = some[:, None] + np.arange(width, 2 * width)
        both = squares[place + width] - squares[place] + (squares[some + width] - squares[some])[:, None]
        row, distance = np.nonzero((both % p + 2 * (p - products)) % p == 0)
        found.append((some[row], distance + width))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


class Stretches:
    """The numbers of equal stretches of 1, 2, 4, ... places, to see how far two places agree."""

    def __init__(self, x: np.ndarray):
        self.names = [np.unique(x, return_inverse=True)[1]]
        while 1 << len(self.names) <= len(x):
            names, step = self.names[-1], 1 << (len(self.names) - 1)
            pairs = names[:-step] * (int(names.max()) + 1) + names[step:]
            self.names.append(np.unique(pairs, return_inverse=True)[1])

    def agree(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many places from ``a`` and ``b`` on (or before them) are equal; ``b`` lies after ``a``."""
        done = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.names))):
            names, step = self.names[k], 1 << k
            i, j = (a - done - step, b - done - step) if back else (a + done, b + done)
            inside = (i >= 0) & (j < len(names))
            same = inside & (names[np.where(inside, i, 0)] == names[np.where(inside, j, 0)])
            done += same * step
        return done


def find_runs(x: np.ndarray, longest: int) -> np.ndarray:
    """All runs of ``x`` as rows ``start, end, period``; none is over ``longest`` places long."""
    runs = np.zeros((0, 3), np.int64)
    for period in range(1, min(DIRECT, longest // REPEATS + 1)):
        same = np.concatenate([[False], x[:-period] == x[period:], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        edges = edges[edges[:, 1] - edges[:, 0] + period >= max(SHORTEST, REPEATS * period)]
        runs = np.vstack([runs, np.column_stack([edges[:, 0], edges[:, 1] + period, np.full(len(edges), period)])])
    width, stretches = DIRECT, None
    while REPEATS * width <= longest:
        starts, distance = block_matches(x, np.arange(0, len(x) - width + 1, width), width)
        # Within a run of a shorter period, copies of a block say nothing new.
        reach = np.zeros(len(x) + 1, np.int64)
        np.maximum.at(reach, runs[:, 0], runs[:, 1])
        new = np.maximum.accumulate(reach)[starts] < starts + distance + width
        starts, distance = starts[new], distance[new]
        if len(starts):
            stretches = stretches or Stretches(x)
            ahead = stretches.agree(starts, starts + distance)
            first = starts - stretches.agree(starts, starts + distance, back=True)
            end = starts + ahead + distance
            good = (ahead >= width) & (end - first >= REPEATS * distance)
            runs = np.vstack([runs, np.column_stack([first, end, distance])[good]])
        width *= 2
    # A multiple of a run's period gives the same stretch.
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    return runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(1)])[: len(runs)]]


def repeating_parts(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of words that may belong to a run, and the number of the stretch each is in."""
    place, part = np.arange(len(hashes)), text
    while len(place):
        key = buffers.mixed(hashes[place] + buffers.mixed(part.astype(np.uint64)))
        _, number, count = np.unique(key, return_inverse=True, return_counts=True)
        often = count[number] >= REPEATS
        kept, within = place[often], part[often]
        begins = np.ones(len(kept), bool)
        begins[1:] = (np.diff(kept) > 1) | (within[1:] != within[:-1])
        stretch = np.cumsum(begins) - 1
        long_enough = np.bincount(stretch)[stretch] >= SHORTEST if len(kept) else begins
        kept, stretch = kept[long_enough], stretch[long_enough]
        if len(kept) == len(place):
            return kept, stretch
        place, part = kept, stretch
    return place, part


def text_runs(texts: pa.Array) -> tuple[buffers.Words, np.ndarray]:
    """The words of all texts, and their runs as rows ``first word, end, period`` over all of them."""
    words = buffers.blank_words(*buffers.text_bytes(texts))
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    hashes = buffers.word_hashes(words)
    place, part = repeating_parts(hashes, text)
    if not len(place):
        return words, np.zeros((0, 3), np.int64)
    # One array of word numbers, with a number of its own between stretches.
    number = np.unique(hashes[place], return_inverse=True)[1]
    gap = np.concatenate([[0], (np.diff(part) != 0).astype(np.int64)])
    at = np.arange(len(place)) + np.cumsum(gap)
    x = np.arange(at[-1] + 1) + len(place)
    x[at] = number
    runs = find_runs(x, int(np.unique(part, return_counts=True)[1].max()))
    runs[:, 1] -= runs[:, 0]
    runs[:, 0] = place[np.searchsorted(at, runs[:, 0])]
    runs[:, 1] += runs[:, 0]
    return words, runs


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in buffers.small_batches(batches):
        words, runs = text_runs(batch.column("text"))
        change = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        kept = np.cumsum(change[:-1]) == 0
        data = words.data.tobytes()
        of_text = np.searchsorted(runs[:, 0], words.first)
        found, collapsed = [], []
        for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            own = runs[of_text[i] : of_text[i + 1]]
            found.append([{"start": s - a, "length": e - s, "period": q} for s, e, q in own.tolist()])
            parts = data[words.start[a] : words.end[b - 1]].split() if b > a else []
            if len(own):
                parts = [w for w, k in zip(parts, kept[a:b].tolist()) if k]
            collapsed.append(b" ".join(parts).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(found, RUNS), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"]
        )


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    ``runs`` are all runs of the text as ``start, length, period`` in words, by start, then period.
    ``collapsed`` is the text with one period left of each run and single spaces between words.
    NULL and empty texts have no runs and collapse to an empty text; repeated rows stay, and other
    columns are left out.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return texts.mapInArrow(_collapse, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """One row of numbers and digests for each row of :func:`periodic_runs`, for comparing results.

    ``start, length, period`` and ``exponent_milli`` are those of the longest run, the first of equals.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    line = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.concat(F.array_join(line, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    rows = found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.col("_longest.start").alias("start"),
        (-F.col("_longest.less")).alias("length"),
        F.col("_longest.period").alias("period"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    exponent = F.floor(F.lit(1000) * F.col("length") / F.col("period"))
    return rows.withColumn("exponent_milli", exponent).select(
        "doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"
    )
