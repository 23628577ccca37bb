"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Terms are learned from labelled texts: words and word stems that toxic texts have and others do
not.  They form a trie, and a word is looked up by running the trie and a Levenshtein automaton
side by side: a state is the set of trie nodes that the letters so far can reach with at most
one edit.  States are made when a word first needs them and then reused, so nearly all words are
dismissed after a few letters.

A term that is quoted speaks about abuse rather than abusing.  So the text around each match is
searched for quotation marks, and quoted matches count for a fraction.  The evidence of
different terms adds up as log-odds.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlight.llm import buffers
from starlight.operators.lookups import bounded_broadcast
from starlight.session import read_table, work_root

LABELLED_ROWS = 20_000  # about as many labelled rows are learned from
STEM = (4, 7)  # letters of the stems that are tried
FUZZY = 5  # shorter terms are only matched exactly
MISSPELLED = 0.6  # of a term's weight, for a word one edit away
QUOTED = 0.25  # of a match's weight, within quotation marks
CONTEXT = 80  # bytes on either side that are searched for them

#: Everything in ASCII that is no letter or digit separates words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
LETTERS = re.compile(r"[^\W_]+")
_OPENING, _CLOSING, _EITHER = ("“", "«", "„"), ("”", "»"), '"'


class Term(NamedTuple):
    """A word, or the start of words if ``stem``, and its log-odds for toxic texts.

    A weight of 0 marks a harmless word that is spelled almost like a term.
    """

    text: str
    stem: bool
    weight: float


class FuzzyTrie:
    """Terms, matched with at most one inserted, missing or changed letter."""

    def __init__(self, terms: Iterable[Term]):
        self.next: list[dict[str, int]] = [{}]
        self.word: dict[int, float] = {}
        self.stem: dict[int, float] = {}
        self.fuzzy = [False]  # whether a term long enough for an edit lies below
        for term in terms:
            node = 0
            fuzzy = not term.stem and len(term.text) >= FUZZY
            self.fuzzy[0] |= fuzzy
            for letter in term.text:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                    self.fuzzy.append(False)
                node = self.next[node][letter]
                self.fuzzy[node] |= fuzzy
            ends = self.stem if term.stem else self.word
            ends[node] = max(ends.get(node, 0.0), term.weight)
            if fuzzy:
                self.edited = getattr(self, "edited", set()) | {node}
        self.edited = getattr(self, "edited", set())
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.value: list[float] = []  # of a word that ends in the state
        self.start = self._state({(0, 0, 0.0)})

    def _state(self, nodes: set[tuple[int, int, float]]) -> int:
        """The number of a set of ``node, edits, weight of a stem passed``."""
        for node, edits, stem in list(nodes):  # letters missing in the word
            if not edits and self.fuzzy[node]:
                nodes |= {(n, 1, stem) for n in self.next[node].values() if self.fuzzy[n]}
        key = frozenset(nodes)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.moves.append({})
            found = [0.0]
            for node, edits, stem in key:
                found.append(stem)
                if node >= 0 and node in self.word and (not edits or node in self.edited):
                    found.append(self.word[node] * (MISSPELLED if edits else 1.0))
            self.value.append(max(found))
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        out: set[tuple[int, int, float]] = set()
        for node, edits, stem in self.members[state]:
            if node < 0:  # past a stem, anything may follow
                out.add((node, edits, stem))
                continue
            to = self.next[node].get(letter)
            if to is not None and (not edits or self.fuzzy[to]):
                out.add((to, edits, stem))
                if not edits and to in self.stem:
                    out.add((-1, 0, self.stem[to]))
            if not edits and self.fuzzy[node]:
                out.add((node, 1, stem))
                out |= {(n, 1, stem) for n in self.next[node].values() if self.fuzzy[n]}
        return self._state(out) if out else -1

    def match(self, word: str) -> float:
        """The largest weight of a term that the word matches, 0 for none."""
        state = self.start
        for letter in word:
            moves = self.moves[state]
            if letter not in moves:
                moves[letter] = self._move(state, letter)
            state = moves[letter]
            if state < 0:
                return 0.0
        return self.value[state]


def is_quoted(before: str, after: str) -> bool:
    """Whether a match between these pieces of its line stands within quotation marks."""
    before, after = before.rpartition("\n")[2], after.partition("\n")[0]
    paired = any(before.rfind(a) > max(map(before.rfind, _CLOSING)) for a in _OPENING) and any(
        c in after for c in (*_CLOSING, "“")
    )
    return paired or (before.count(_EITHER) % 2 == 1 and _EITHER in after)


def _scores(terms: list[Term], prior: float, below: float | None = None):
    """A function from batches to ``doc_id, score``, or to their own rows that score less than ``below``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = FuzzyTrie([t for t in terms if t.weight > 0])
        innocent = {t.text for t in terms if t.weight <= 0}
        known: dict[int, tuple[float, str, str]] = {}  # weight, and what stands around the term
        for batch in buffers.small_batches(batches):
            data, offsets = buffers.text_bytes(batch.column("text"))
            lower = buffers.lower_ascii(data)
            words = buffers.blank_words(lower, offsets, SEPARATORS)
            hashes, at, word = np.unique(buffers.word_hashes(words), return_index=True, return_inverse=True)
            raw = lower.tobytes()
            keys = hashes.tolist()
            if len(known) > 1_000_000:
                known = {}
            for h, a, b in zip(keys, words.start[at].tolist(), words.end[at].tolist()):
                if h not in known:
                    # Marks beyond ASCII, such as typographic quotes, may stand around a term.
                    spelled = raw[a:b].decode("utf-8", "replace").lower()
                    inside = [(m[0], spelled[: m.start()], spelled[m.end() :]) for m in LETTERS.finditer(spelled)]
                    found = [(trie.match(w), *marks) for w, *marks in [(spelled, "", ""), *inside] if w not in innocent]
                    known[h] = max(found, default=(0.0, "", ""))
            weight = np.array([known[h][0] for h in keys] or [0.0])
            hits = np.flatnonzero(weight[word] > 0) if len(word) else np.zeros(0, np.int64)
            text = np.searchsorted(words.first, hits, "right") - 1
            best: dict[tuple[int, int], float] = {}
            for i, t in zip(hits.tolist(), text.tolist()):
                a, b = int(words.start[i]), int(words.end[i])
                before = raw[max(int(offsets[t]), a - CONTEXT) : a].decode("utf-8", "ignore")
                after = raw[b : min(int(offsets[t + 1]), b + CONTEXT)].decode("utf-8", "ignore")
                _, left, right = known[keys[word[i]]]
                w = float(weight[word[i]]) * (QUOTED if is_quoted(before + left, right + after) else 1.0)
                best[t, int(word[i])] = max(best.get((t, int(word[i])), 0.0), w)
            evidence = np.full(batch.num_rows, prior)
            for (t, _), w in best.items():
                evidence[t] += w
            scores = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
            if below is None:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])
            else:
                yield batch.filter(pa.array(scores < below))

    return score


def _near_terms(terms: list[Term]):
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = FuzzyTrie(terms)
        for batch in batches:
            words = [w for w in batch.column("text").to_pylist() if trie.match(w) > 0]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string())], ["text"])

    return near


def learn_terms(docs: DataFrame, labels: DataFrame, usable: Column, rows: int = LABELLED_ROWS) -> tuple[list[Term], float]:
    """Toxic terms, and the log-odds of a text without any.

    About ``rows`` of the rows of ``labels`` (``doc_id, toxic``) that are ``usable`` are learned from.
    A term needs so many toxic texts that chance alone would hardly bring it there, and at most
    one other text for twenty of them.  A stem is a term if it has clearly more toxic texts than
    any word that begins with it, and then stands for those words.  They are terms beside it, with
    its weight, so that their misspellings are found too.
    """
    work_root(docs.sparkSession)  # the checkpoint goes to the shared folder
    marked = labels.where("toxic is not null and doc_id is not null").where(usable).select("doc_id", "toxic")
    share = rows / max(marked.count(), 1)
    some = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    some = some.groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    totals = some.agg(F.sum("toxic"), F.count("*")).first()
    bad, good = totals[0] or 0, totals[1] - (totals[0] or 0)
    if not bad or not good:
        return [], -2.0
    found_words = F.regexp_extract_all(F.lower("text"), F.lit(r"[0-9a-z\x80-\x{10FFFF}]+"), F.lit(0))
    # Near copies of a text mostly agree in the smallest hash of their words, and count once.
    words = (
        docs.join(bounded_broadcast(some), "doc_id")
        .select("toxic", F.array_distinct(found_words).alias("words"))
        .withColumn("copy", F.array_min(F.transform("words", lambda w: F.xxhash64(w))))
        .select("copy", "toxic", F.explode("words").alias("word"))
    )
    stems = F.transform(
        F.filter(F.sequence(F.lit(STEM[0]), F.lit(STEM[1])), lambda n: n < F.length("word")),
        lambda n: F.struct(F.substring("word", F.lit(1), n).alias("text"), F.lit(True).alias("stem")),
    )
    terms = F.concat(F.array(F.struct(F.col("word").alias("text"), F.lit(False).alias("stem"))), stems)
    counts = (
        words.select("copy", "toxic", F.explode(terms).alias("t"))
        .groupBy("t.text", "t.stem", "copy")
        .agg(F.max("toxic").alias("toxic"))
        .groupBy("text", "stem")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .checkpoint()
    )
    # Of 150 words a text, those in so many toxic texts and no others by chance are about one.
    need = math.ceil(math.log(150 * (bad + good)) / math.log((bad + good) / bad))
    rated = counts.where((F.col("bad") >= need) & (20 * F.col("good") <= F.col("bad")))
    found = rated.orderBy(F.desc("bad"), "text", "stem").collect()
    most: dict[str, int] = {}
    for r in found:
        if not r["stem"]:
            for n in range(STEM[0], STEM[1] + 1):
                most[r["text"][:n]] = max(most.get(r["text"][:n], 0), r["bad"])
    stems_ = {r["text"] for r in found if r["stem"] and 2 * r["bad"] >= 3 * most.get(r["text"], 0)}
    terms_ = [
        Term(r["text"], r["stem"], math.log(r["bad"] / bad / ((r["good"] + 0.5) / good)))
        for r in found
        if (r["text"] in stems_ or not r["stem"])
        and not any(r["text"][:n] in stems_ for n in range(STEM[0], len(r["text"]) + (not r["stem"])))
    ]
    weights = {t.text: t.weight for t in terms_ if t.stem}
    if weights:
        starts = [F.substring("text", 1, n).isin([t for t in weights if len(t) == n]) for n in {*map(len, weights)}]
        forms = counts.where("not stem and 20 * good <= bad").where(reduce(or_, starts)).select("text").collect()
        for text in sorted(r["text"] for r in forms):
            found_stems = [weights.get(text[:n], 0.0) for n in range(STEM[0], STEM[1] + 1)]
            terms_.append(Term(text, False, max(found_stems)))
    # Words one edit from a term that other texts have are words of their own.  There are at most
    # as many as there are ways to change a letter of the terms.
    near = counts.where("not stem and good > bad").select("text").mapInArrow(_near_terms(terms_), "text string")
    innocent = [Term(r["text"], False, 0.0) for r in near.collect()]
    return terms_ + innocent, math.log(bad / good) - 1.0


def toxicity(docs: DataFrame, terms: list[Term], prior: float) -> DataFrame:
    """``doc_id, score`` (0 to 1) for every text of ``docs``; NULL and empty texts have the lowest score."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.mapInArrow(_scores(terms, prior), "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` but those whose own text scores 0.5 or more, whatever their ids."""
    return docs.mapInArrow(_scores(*learn_terms(docs, labels, F.lit(True)), below=0.5), docs.schema)


def held_out(parts: int, part: int) -> Column:
    """Whether a row is kept from learning, by a hash of its ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every row of ``documents``, learned from four fifths of ``labels``.

    ``doc_id, held_out`` (not learned from), ``score`` and ``predicted`` (1 from a score of 0.5 on).
    """
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    scores = toxicity(docs, *learn_terms(docs, labels, ~held_out(5, 0)))
    return scores.select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
