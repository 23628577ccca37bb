"""Token sequences of a fixed length with almost no room left over.

Documents are tokenized and cut only where they are longer than a sequence.  The pieces are
packed by best fit decreasing: the longest first, each into the open sequence with the least
room that still takes it.  A segment tree over the possible amounts of room finds that
sequence in logarithmic time.

Pieces are dealt at random into groups that one task packs.  A group holds thousands of
sequences and wastes room in its last few only, so the result is as good as packing all
pieces at once while no task sees more than one group.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlight.llm import buffers
from starlight.session import read_table, work_root

SEQUENCE = 2048
SEPARATOR = 0  # the id that ends every document
GROUP_TOKENS = 60_000_000  # of a group, on average
KNOWN_WORDS = 1_000_000  # whose ids a worker keeps at hand, in about 25 MB


class Room:
    """The open bins by the room left in them, under a segment tree of counts."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.bins: dict[int, list[int]] = defaultdict(list)

    def _change(self, room: int, by: int) -> None:
        at = room + self.size
        while at:
            self.count[at] += by
            at >>= 1

    def add(self, room: int, number: int) -> None:
        self.bins[room].append(number)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least room of at least ``length``."""
        at = length + self.size
        if not self.count[at]:
            # Up to the first subtree to the right that holds a bin, then down its left side.
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.size
        self._change(room, -1)
        return room, self.bins[room].pop()


def best_fit(lengths: Iterable[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin and the place in it of each length, which must be in descending order."""
    room, bins, offsets, opened = Room(capacity), [], [], 0
    for length in lengths:
        left, number = room.take(length) or (capacity, opened)
        opened += number == opened
        bins.append(number)
        offsets.append(capacity - left)
        if left > length:
            room.add(left - length, number)
    return bins, offsets


def pack(pieces: DataFrame, tokens: int, capacity: int = SEQUENCE) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to ``pieces``, which have a ``length`` of 1 to ``capacity``.

    ``tokens`` is their sum, from which the number of groups follows.
    """
    groups = 1 + tokens // GROUP_TOKENS
    columns = pieces.columns

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "_deal"], ascending=[False, True], kind="stable")
        bins, offsets = best_fit(rows["length"].tolist(), capacity)
        rows["sequence_id"] = np.array(bins, np.int64) * groups + key[0]
        rows["offset"] = np.array(offsets, np.int64)
        return rows[[*columns, "sequence_id", "offset"]]

    dealt = pieces.withColumn("_deal", F.xxhash64(*columns)).withColumn("_group", F.pmod("_deal", F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInPandas(packed, f"{schema}, sequence_id bigint, offset bigint")


#: A letter or digit, then ASCII punctuation (but no apostrophe) up to the end of a word.
MARKS = re.compile(rb"(?<=[0-9a-z])[!-&(-/:-@\[-`{-~]+$")


class WordIds:
    """Ids of texts by a tokenizer that ignores case and never joins words or punctuation marks.

    Then a text's ids are those of its words, of which most are among a few hundred thousand.
    New ones are tokenized together, in lower case and apart from the marks behind them.  They are
    kept in arrays, as a worker holds them for all its tasks: sorted ``hashes`` of words, and where in
    ``ids`` those of each ``begin`` and how many they are.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Special tokens count as written only; texts in lower case must not turn into them.
        self.tokenizer.encode_special_tokens = True
        added = self.tokenizer.get_added_tokens_decoder().items()
        self.special = {token.content.encode(): np.array([i], "<u4").tobytes() for i, token in added if token.special}
        self.cuts = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")" if self.special else b"(?!)")
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.begin, self.length = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        """The ids of each of ``words``, which hold no blanks."""
        text = b" ".join(words).decode()
        found = self.tokenizer.encode(text, add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        begins = np.array([a for a, _ in found.offsets], np.int64)
        starts = np.cumsum([0, *map(len, text.split(" "))]) + np.arange(len(words) + 1)
        cuts = (4 * np.searchsorted(begins, starts)).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of each of ``words``, which may hold special tokens."""

        def split(word: bytes) -> tuple[bytes, ...]:
            plain = word.lower()
            mark = None if plain[-1:].isalnum() else MARKS.search(plain)
            return (plain[: mark.start()], mark[0]) if mark else (plain,)

        parts = [split(w) for w in words]
        special = [w for w in words if self.cuts.search(w)] if self.cuts.search(b" ".join(words)) else []
        whole = {w: [p for p in self.cuts.split(w) if p] for w in special}
        between = [q for pieces in whole.values() for p in pieces if p not in self.special for q in split(p)]
        new = list({p for part in parts for p in part}.union(between))
        ids = dict(zip(new, self._tokenize(new)))
        return [
            b"".join([self.special.get(p) or b"".join([ids[q] for q in split(p)]) for p in whole[w]])
            if w in whole
            else ids[part[0]] if len(part) == 1 else ids[part[0]] + ids[part[1]]
            for w, part in zip(words, parts)
        ]

    def _forget(self) -> None:
        """Keep only the words learned first, half of ``KNOWN_WORDS``, which are the more frequent ones."""
        end = np.sort(self.begin)[KNOWN_WORDS // 2]
        old = self.begin < end
        self.hashes, self.begin, self.length = self.hashes[old], self.begin[old], self.length[old]
        self.ids = self.ids[:end].copy()

    def _unknown(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the sorted ``hashes`` are not of known words; both are in order, so a search finds them."""
        if not len(self.hashes):
            return np.arange(len(hashes))
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.flatnonzero(self.hashes[place] != hashes)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Add new words, by their sorted ``hashes``."""
        found = self._word_ids(words)
        length = np.array([len(x) // 4 for x in found], np.int32)
        place = np.searchsorted(self.hashes, hashes)
        self.begin = np.insert(self.begin, place, len(self.ids) + np.cumsum(length, dtype=np.int64) - length)
        self.hashes, self.length = np.insert(self.hashes, place, hashes), np.insert(self.length, place, length)
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), "<u4")])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text's begin; NULL is empty."""
        words = buffers.blank_words(*buffers.text_bytes(texts))
        hashes, at, word = np.unique(buffers.word_hashes(words), return_index=True, return_inverse=True)
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        missing = self._unknown(hashes)
        if len(missing):
            data, first = words.data.tobytes(), at[missing]
            spans = zip(words.start[first].tolist(), words.end[first].tolist())
            self._learn(hashes[missing], [data[a:b] for a, b in spans])
        place = np.searchsorted(self.hashes, hashes)[word]
        count = self.length[place]
        ends = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
        # Each word's ids, from where they are kept to its places in the texts.
        flat = self.ids[np.repeat(self.begin[place] - ends[:-1], count) + np.arange(ends[-1])]
        return flat, ends[words.first]


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """The words that this process has learned, which later tasks use too."""
    return WordIds(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (``doc_id, text``) and cut what is longer than ``capacity``.

    One row per piece: ``doc_id, piece, start, length, ids_crc32`` and, ``with_ids``, ``ids``
    (little-endian unsigned 32-bit numbers).  A document's ids end with the separator, so NULL and
    empty texts are one piece of length 1.  ``tokenizer`` is the path of a ``tokenizers`` file that
    every executor can read.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        end = np.array([SEPARATOR], "<u4").tobytes()
        for batch in buffers.small_batches(batches, 4 << 20):  # the more texts, the fewer lookups of each word
            ids, first = words.encode(batch.column("text"))
            rows = [
                (doc, at // capacity, at, piece)
                for doc, a, b in zip(batch.column("doc_id").to_pylist(), first[:-1].tolist(), first[1:].tolist())
                for at in range(0, b - a + 1, capacity)
                for piece in [ids[a + at : min(b, a + at + capacity)].tobytes() + end * (b - a < at + capacity)]
            ]
            doc, number, start, pieces = zip(*rows)
            columns = [
                pa.array(doc, pa.int64()),
                pa.array(number, pa.int32()),
                pa.array(start, pa.int64()),
                pa.array([len(p) // 4 for p in pieces], pa.int64()),
                pa.array([zlib.crc32(p) for p in pieces], pa.int64()),
            ]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns, names = [*columns, pa.array(pieces, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.mapInArrow(cut, schema + ", ids binary" * with_ids)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """:func:`token_pieces` of ``docs`` with the ``sequence_id`` and ``offset`` of each piece.

    Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    work_root(docs.sparkSession)  # the checkpoint goes to the shared folder
    pieces = token_pieces(docs, tokenizer, capacity, with_ids).checkpoint()
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    return pack(pieces, tokens, capacity)


def word_tokenizer() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`pack_documents` of the ``documents`` table."""
    return pack_documents(read_table(spark, source_dir, "documents"), word_tokenizer())
