"""Words of many texts at once, as numpy arrays over one buffer of UTF-8 bytes.

Tasks that need every word of every text would spend most of their time creating Python
strings.  These helpers work on the bytes of a whole Arrow batch instead.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = b" \t\n\x0b\x0c\r"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """``start`` and ``end`` of each word in ``data``; ``first[i]:first[i + 1]`` are the words of text i."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def parts(texts: pa.Array, size: int, rows: int = 2_000) -> Iterator[tuple[int, int]]:
    """Start and length of parts of ``texts`` with at most ``rows`` rows and about ``size`` bytes.

    So a task takes little more memory for long texts than for short ones; one text is never cut.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        limit = (ends[at - 1] if at else 0) + size
        to = min(at + rows, max(at + 1, int(np.searchsorted(ends, limit, "right"))))
        yield at, to - at
        at = to


def small_batches(batches: Iterable[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in the :func:`parts` of their column ``text``, none of them empty."""
    for batch in batches:
        for at, length in parts(batch.column("text"), size):
            yield batch.slice(at, length)
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system, where the C library can.

    Python workers live on after a task, and would otherwise keep the most that any task has taken.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and where each begins; NULL is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(offsets) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def blank_words(data: np.ndarray, offsets: np.ndarray, blanks: bytes = BLANKS) -> Words:
    """The words of each text, which the bytes ``blanks`` separate (ASCII white space)."""
    blank = np.zeros(256, bool)
    blank[list(blanks)] = True
    inside = ~blank[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    # A word never runs on into the next text.
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(30))) * _MIX1
    h = (h ^ (h >> np.uint64(27))) * _MIX2
    return h ^ (h >> np.uint64(31))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every task.

    Words are summed eight bytes at a time, each group of eight mixed with its place in the word.
    """
    length = words.end - words.start
    out = mixed(length.astype(np.uint64) + _BASE)
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    # Every eight bytes from any place on, as one number.
    eights = np.ndarray(len(words.data) + 1, "<u8", padded.data, strides=(1,)) if len(words.data) else np.zeros(1, np.uint64)
    left = np.arange(len(length))
    at = 0
    while len(left):
        rest = length[left] - at
        chunk = eights[words.start[left] + at]
        short = rest < 8
        keep = np.where(short, rest, 0).astype(np.uint64) * np.uint64(8)
        chunk = np.where(short, chunk & ((np.uint64(1) << keep) - np.uint64(1)), chunk)
        out[left] = mixed((out[left] ^ chunk) * _BASE + np.uint64(at + 1))
        left = left[rest > 8]
        at += 8
    return out


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words has its whole sequence as the only one; one without words none.
    """
    runs = hashes[: max(0, len(hashes) - width + 1)].copy()
    for k in range(1, width):
        runs = mixed(runs * _BASE + hashes[k : k + len(runs)])
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(runs[a : b - width + 1]))
        elif b > a:
            whole = hashes[a : a + 1]
            for k in range(a + 1, b):
                whole = mixed(whole * _BASE + hashes[k : k + 1])
            out.append(whole + np.uint64(b - a))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
