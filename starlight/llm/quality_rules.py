"""Quality rules that are learned from labels and can be read: an ordered decision list.

Every text gets a few statistics.  Sequential covering then looks for the conjunction of
thresholds that best tells bad texts from good ones, takes away the labelled rows it covers and
looks for the next.  A conjunction grows on two thirds of the rows and is pruned on the others.
The rules become one ordered Spark expression, which judges the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlight.llm import buffers
from starlight.operators.lookups import bounded_broadcast
from starlight.session import read_table

LABELLED_ROWS = 20_000  # about as many labelled rows are learned from
MAX_RULES, MAX_TERMS, STEPS = 12, 3, 32
PRECISION = 0.9  # of a rule on the rows that it is pruned on
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")

#: What rules may test, as shares that do not depend on a text's length.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
}


class Term(NamedTuple):
    feature: str
    above: bool  # at least the threshold, or below it
    threshold: float


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[edges])


def _earlier(keys: np.ndarray) -> np.ndarray:
    """Whether an equal key stands before each."""
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], keys[order][1:] == keys[order][:-1]]) if len(keys) else np.zeros(0, bool)
    out = np.zeros(len(keys), bool)
    out[order] = same
    return out


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol, capital, mark = (np.zeros(256, bool) for _ in range(3))
    symbol[list(SYMBOLS)] = capital[65:91] = mark[list(b"!?.,;:")] = True
    for batch in buffers.small_batches(batches):
        data, offsets = buffers.text_bytes(batch.column("text"))
        words = buffers.blank_words(data, offsets)
        texts = np.arange(batch.num_rows)
        # Windows of three words within one text; the text is part of the key.
        h = buffers.word_hashes(words)
        text = np.repeat(texts, np.diff(words.first))
        triple = buffers.mixed(buffers.mixed(h[:-2] + text[:-2].astype(np.uint64)) * np.uint64(3) + h[1:-1]) * np.uint64(5) + h[2:]
        whole = np.flatnonzero(text[:-2] == text[2:])
        _, place, count = np.unique(triple[whole], return_inverse=True, return_counts=True)
        at = whole[count[place] > 1]
        repeated = np.zeros(len(h), bool)
        repeated[at] = repeated[at + 1] = repeated[at + 2] = True
        lines = buffers.blank_words(data, offsets, b"\n")
        filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
        line_text = np.repeat(texts, np.diff(lines.first))[filled]
        line = buffers.mixed(buffers.word_hashes(lines)[filled]) + buffers.mixed(line_text.astype(np.uint64))
        line_edges = np.searchsorted(line_text, np.arange(batch.num_rows + 1))
        blank = np.zeros(256, bool)
        blank[list(buffers.BLANKS)] = True
        columns = [
            np.diff(words.first),
            _per_text(~blank[data] & (data & 0xC0 != 0x80), offsets),
            _per_text(symbol[data], offsets),
            _per_text(_earlier(line), line_edges),
            _per_text(repeated, words.first),
            np.diff(line_edges),
            _per_text(capital[data], offsets),
            _per_text(mark[data], offsets),
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in columns)], ["doc_id", *COUNTS]
        )


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts ``COUNTS`` of every text of ``docs``; NULL and empty texts have zeros."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.mapInArrow(_statistics, "doc_id bigint, " + ", ".join(f"{c} bigint" for c in COUNTS))


def grow_rule(x: dict[str, np.ndarray], bad: np.ndarray) -> list[Term]:
    """The conjunction that grows by the term with the largest information gain."""
    rule: list[Term] = []
    inside = np.ones(len(bad), bool)
    while len(rule) < MAX_TERMS and (~bad[inside]).any():
        p0 = bad[inside].mean()
        best = (0.0, None, None)
        for name, values in x.items():
            for t in np.unique(np.quantile(values[inside], np.linspace(0, 1, STEPS))):
                for above in (True, False):
                    part = inside & ((values >= t) == above)
                    p = np.count_nonzero(bad & part)
                    if p:
                        gain = p * (np.log2(p / np.count_nonzero(part)) - np.log2(p0))
                        if gain > best[0] + 1e-9:
                            best = (gain, Term(name, above, float(t)), part)
        if best[1] is None:
            break
        rule.append(best[1])
        inside = best[2]
    return rule


def covered(rule: list[Term], x: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(and_, [(x[t.feature] >= t.threshold) == t.above for t in rule])


def learn_rules(x: dict[str, np.ndarray], bad: np.ndarray) -> list[list[Term]]:
    """Ordered rules for bad texts, from the features and labels of some."""
    rules: list[list[Term]] = []
    check = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    while len(rules) < MAX_RULES and (bad & left & ~check).any():
        grow = left & ~check
        rule = grow_rule({k: v[grow] for k, v in x.items()}, bad[grow])
        if not rule:
            break

        def value(terms: list[Term]) -> tuple[float, int]:
            part = covered(terms, x) & left & check
            return (bad[part].mean() if part.any() else 0.0, -len(terms))

        rule = max((rule[: k + 1] for k in range(len(rule))), key=value)
        if value(rule)[0] < PRECISION:
            break
        rules.append(rule)
        left &= ~covered(rule, x)
    return rules


def verdict(rules: list[list[Term]]) -> Column:
    """The number of the first rule that a text with ``FEATURES`` meets, from 1; NULL for none."""
    out = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        values = [F.expr(FEATURES[t.feature]) for t in rule]
        tests = [v >= t.threshold if t.above else v < t.threshold for t, v in zip(rule, values)]
        out = F.when(reduce(and_, tests), F.lit(k)).otherwise(out)
    return out


def rules_from_labels(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> list[list[Term]]:
    """:func:`learn_rules` from about ``rows`` rows of ``labels`` (``doc_id, quality``), 0 is bad.

    Rows without a label are left out; without labelled rows there are no rules.
    """
    marked = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    share = rows / max(marked.count(), 1)
    some = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    some = bounded_broadcast(some.groupBy("doc_id").agg(F.min("quality").alias("quality")))
    wanted = docs.join(some.select("doc_id"), "doc_id", "left_semi")
    found = text_statistics(wanted).join(some, "doc_id").orderBy("doc_id")
    table = found.select("quality", *[F.expr(v).alias(k) for k, v in FEATURES.items()]).toPandas()
    return learn_rules({k: table[k].to_numpy(float) for k in FEATURES}, table["quality"].to_numpy() == 0)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and a verdict for every text of ``docs``.

    ``doc_id``, ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``, ``base_failed``
    (under 50 words, or more than half of them in repeated windows of three), ``kept`` and ``rule``
    (the number of the learned rule that rejects the text, else NULL).
    """
    rules = rules_from_labels(docs, labels)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        text_statistics(docs)
        .withColumn("base_failed", failed)
        .withColumn("rule", verdict(rules))
        .select("doc_id", *COUNTS[:5], "base_failed", (~failed & F.col("rule").isNull()).alias("kept"), "rule")
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`judge` for the ``documents`` table, learned from ``labels``."""
    return judge(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
