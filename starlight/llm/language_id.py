"""Language identification by cross-parsing.

For each language a suffix automaton knows every piece of some labelled text.  A text is parsed
against it greedily: the longest piece that the language's text contains, then the next from
where that ends.  The fewer phrases a text needs, the more it is like that language.  Each
count is divided by what the language's own held-back text needs, so that the amount and variety
of the labelled text do not matter, and the smallest wins.

All texts of a batch are parsed side by side, one byte of each at a time.  Of each automaton only the
moves that exist are stored, so a language takes about half a megabyte of every worker.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlight.llm import buffers
from starlight.operators.lookups import bounded_broadcast
from starlight.session import read_table

LANGUAGES = 400  # those with the most labelled texts are learned, so that stray values cost nothing
SAMPLE_TEXTS = 60  # labelled texts that are learned from for each language
SAMPLE_CHARS = 500  # of each of them, in
SAMPLE_PIECES = 5  # pieces from all over the text
PIECE = 256  # bytes parsed as one row; longer texts are several
FOREIGN = 1.5  # times the usual count is what texts of other languages need at least
UNKNOWN = "und"


class Automata(NamedTuple):
    """A state's move for a byte is at ``base[state] + letter[byte]`` of ``to``, if ``owner`` there is the state.

    So the moves of different states fill each other's gaps.  Each language starts at its state of
    ``roots``; the last state has no moves.
    """

    languages: list[str]
    letter: np.ndarray
    base: np.ndarray
    owner: np.ndarray
    to: np.ndarray
    roots: np.ndarray
    usual: np.ndarray  # phrases a byte of the language's own text


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The moves of the smallest automaton that reads every piece of ``text``, from state 0."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
        last = new
    return moves


def interleaved(moves: list[dict[int, int]], letter: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base, owner, to`` of an automaton (see :class:`Automata`), with -1 as the owner of free places.

    States with many moves are placed first, each where all of its places are free; those with one
    move then take any place left.
    """
    base = np.zeros(len(moves), np.int32)
    taken, at, before = bytearray(width), 0, 0
    for state in sorted(range(len(moves)), key=lambda s: -len(moves[s])):
        places = sorted(int(letter[c]) for c in moves[state])
        if not places:
            break
        if len(places) != before:
            at, before = 0, len(places)
        first = places[0]
        at = max(at, first)
        while True:
            at = taken.find(0, at)
            if at < 0 or at - first + width > len(taken):
                at = len(taken) if at < 0 else at
                taken.extend(bytes(len(taken) + width))
            if not any(taken[at - first + k] for k in places):
                break
            at += 1
        base[state] = at - first
        for k in places:
            taken[at - first + k] = 1
    size = int(base.max()) + width
    owner, to = np.full(size, -1, np.int32), np.zeros(size, np.int32)
    for state, out in enumerate(moves):
        for c, target in out.items():
            place = base[state] + letter[c]
            owner[place], to[place] = state, target
    return base, owner, to


def build(samples: dict[str, list[str]]) -> Automata:
    """Automata from texts of each language; every fourth text only measures the usual count.

    Of fewer than four texts all are learned, and each is measured by an automaton of the others; of
    a single text, each half by one of the other half.  An automaton of a few words needs nearly as
    many phrases for its own language as for others, so there the usual count also stays below what
    those need by ``FOREIGN``; otherwise it would win their texts.  Equal texts count once, so that
    no text is measured by its own copy.
    """
    texts = {
        name: [buffers.lower_ascii(np.frombuffer(t.encode(), np.uint8)).tobytes() for t in dict.fromkeys(found) if t]
        for name, found in sorted(samples.items())
    }
    automata = joined({name: [t for i, t in enumerate(data) if i % 4 != 3] for name, data in texts.items()})
    held = [b"".join(data[3::4]) for data in texts.values()]
    needed = rates(automata, held)
    usual = needed.diagonal().copy()
    known = np.array([len(t) > 0 for t in held])
    for k, data in enumerate(texts.values()):
        if known[k]:
            continue
        half = len(data[0]) // 2 if len(data) == 1 else 0
        parts = [data[0][:half], data[0][half:]] if half else data
        apart = [rates(joined({"": parts[:i] + parts[i + 1 :]}), [part])[0, 0] for i, part in enumerate(parts)]
        usual[k] = np.average(apart, weights=[len(part) for part in parts]) if parts else 0.0
        if known.any():
            usual[k] = min(usual[k], needed[k, known].min() / FOREIGN)
    return automata._replace(usual=np.maximum(usual, 1e-6))


def rates(automata: Automata, texts: list[bytes]) -> np.ndarray:
    """Phrases a byte that each text (columns) needs in each language (rows)."""
    size = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    return phrases(automata, data, np.concatenate([[0], np.cumsum(size)])) / np.maximum(size, 1)


def joined(texts: dict[str, list[bytes]]) -> Automata:
    """An automaton of the texts of each language, with a usual count of 1."""
    languages = list(texts)
    learned = {name: b"\n".join(data) for name, data in texts.items()}
    used = sorted(set(b"".join(learned.values())))
    letter = np.zeros(256, np.int64)  # 0 stands for bytes that no language has
    letter[used] = np.arange(1, len(used) + 1)
    width = len(used) + 1
    bases, owners, targets, roots, states, size = [], [], [], [], 0, 0
    for name in languages:
        base, owner, to = interleaved(suffix_automaton(learned[name]), letter, width)
        roots.append(states)
        bases.append(base + size)
        owners.append(np.where(owner < 0, -1, owner + states))
        targets.append(to + states)
        states += len(base)
        size += len(owner)
    bases.append([0])  # the state between two phrases
    base, owner, to = (np.concatenate(parts).astype(np.int32) for parts in (bases, owners, targets))
    return Automata(languages, letter, base, owner, to, np.array(roots), np.ones(len(languages)))


def phrases(automata: Automata, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many phrases each text (columns) needs in each language (rows)."""
    letters = automata.letter[data]
    size = np.diff(offsets)
    pieces = -(-size // PIECE)
    text = np.repeat(np.arange(len(size)), pieces)
    start = offsets[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    length = np.minimum(PIECE, offsets[text + 1] - start)
    order = np.argsort(-length, kind="stable")
    text, start, length = text[order], start[order], length[order]
    open_rows = np.searchsorted(-length, -np.arange(PIECE), "left")  # rows longer than each place
    roots = automata.roots[:, None]
    between = len(automata.base) - 1
    state = np.full((len(roots), len(text)), between, np.int32)
    count = np.zeros(state.shape, np.int64)
    starts = automata.base[roots] + np.arange(automata.letter.max() + 1)
    begun = np.where(automata.owner[starts] == roots, automata.to[starts], between)  # after a phrase's first byte
    for k in range(PIECE):
        n = open_rows[k]
        if not n:
            break
        c = letters[start[:n] + k]
        place = automata.base[state[:, :n]] + c
        stuck = automata.owner[place] != state[:, :n]
        # The phrase ends here and the next begins with this byte.
        state[:, :n] = np.where(stuck, begun[:, c], automata.to[place])
        count[:, :n] += stuck
    return np.array([np.bincount(text, row, len(size)) for row in count])


def excerpt(text: Column, seed: Column) -> Column:
    """``SAMPLE_CHARS`` of a text: a piece from a random place of each fifth; shorter texts are whole."""
    size, part = SAMPLE_CHARS // SAMPLE_PIECES, F.floor(F.length(text) / SAMPLE_PIECES)

    def piece(i: Column) -> Column:
        at = i * part + F.pmod(F.xxhash64(seed, i), part - size + 1)
        return F.substring(text, (at + 1).cast("int"), F.lit(size))

    pieces = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_PIECES - 1)), piece)
    return F.when(F.length(text) <= SAMPLE_CHARS, text).otherwise(F.array_join(pieces, "\n"))


def learn(docs: DataFrame, usable: Column) -> Automata | None:
    """Automata from excerpts of ``SAMPLE_TEXTS`` texts for each ``lang``; None without any.

    Of more than ``LANGUAGES`` values of ``lang``, those with the most texts are learned.
    """
    known = docs.where("lang is not null and text is not null and doc_id is not null").where(usable)
    common = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES)
    known = known.join(F.broadcast(common.select("lang")), "lang", "left_semi")
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    some = known.select("doc_id", "lang").withColumn("_n", nth).where(F.col("_n") <= SAMPLE_TEXTS).select("doc_id")
    chosen = known.join(bounded_broadcast(some.distinct()), "doc_id", "left_semi")
    samples: dict[str, list[str]] = {}
    for r in chosen.select("doc_id", "lang", excerpt(F.col("text"), F.col("doc_id")).alias("text")).orderBy("doc_id").collect():
        samples.setdefault(r["lang"], []).append(r["text"])
    return build(samples) if samples else None


def identify(docs: DataFrame, automata: Automata | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every text of ``docs``.

    ``score`` is the second-best language's share of the phrases of the best two, from 0.5 (a tie)
    on; of languages that tie, the first by name wins.  Texts that are NULL or have no letter are
    ``und`` with score 0.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        "text",
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable"),
    )
    if automata is None:
        return texts.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(automata)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in buffers.small_batches(batches):
            data, offsets = buffers.text_bytes(batch.column("text"))
            needed = phrases(model, buffers.lower_ascii(data), offsets) / model.usual[:, None]
            readable = batch.column("readable").to_numpy(zero_copy_only=False)
            best = np.where(readable, needed.argmin(0), len(model.languages))
            ranked = np.sort(needed, 0)
            second = ranked[1] if len(ranked) > 1 else ranked[0]
            score = np.where(readable, second / np.maximum(ranked[0] + second, 1e-9), 0.0)
            columns = [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return texts.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every row of ``documents``, learned from three quarters of their ``lang``.

    ``doc_id, held_out`` (not learned from), ``lang_pred, score``.
    """
    docs = read_table(spark, source_dir, "documents")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    found = identify(docs, learn(docs, ~apart))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")
