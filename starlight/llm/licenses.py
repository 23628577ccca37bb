"""Exact search for license wording: every text block that contains enough of a template.

This is a set-similarity join of text blocks with license templates.  A block is any run
of as many words as the template has; it matches when at least ``containment`` of the
template's distinct words are in it.  No matching block is missed, and few are looked at:

* the words of each template are ordered by how often they occur in the whole corpus,
  rarest first.  A block that shares ``need`` of ``t`` words must hold one of the
  template's ``t - need + 1`` rarest, so only blocks around those are candidates
  (prefix filter);
* a text shorter than ``need`` words has no match (length filter);
* a block is compared only from the rarest template word in it, from which at least
  ``need`` words of the template must be left (positional filter).

Templates are a short list that travels with the plan, so texts are never shuffled.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlight.session import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """License wording; ``exact`` asks for its words one after the other."""

    label: str
    text: str
    containment: float = 0.8
    exact: bool = False


PHRASES = (
    Template("mit", "mit license", 1.0, True),
    Template("apache", "apache license", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
)

NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3"),
    Template("mit-notice", "released under the mit license", 1.0),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", 1.0),
    Template(
        "mit-text",
        "permission is hereby granted free of charge to any person obtaining a copy of this software"
        " and associated documentation files",
    ),
    Template(
        "bsd-text",
        "redistribution and use in source and binary forms with or without modification are permitted"
        " provided that the following conditions are met",
    ),
    Template(
        "mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"
    ),
)


def words(text: Column) -> Column:
    """The lower-cased words of a text; none for NULL."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def word_order(docs: DataFrame, templates: Sequence[Template]) -> dict[str, int]:
    """How often each word of the templates occurs in all texts."""
    vocabulary = sorted({w for t in templates for w in t.text.split()})
    counts = (
        docs.select(F.explode(words(F.col("text"))).alias("word"))
        .where(F.col("word").isin(vocabulary))
        .groupBy("word")
        .count()
    )
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counts.collect()}


def _blocks(template: Template, seen: dict[str, int]) -> tuple[list[str], Column]:
    """The template's rarest words, and its matching blocks as an array of ``start, share``.

    The expression reads the columns ``_words`` and ``_marks`` (places of any template's rarest words).
    """
    wording = template.text.split()
    ordered = sorted(set(wording), key=lambda w: (seen[w], w))
    need = math.ceil(template.containment * len(ordered) - 1e-9)
    prefix = ordered[: len(ordered) - need + 1]
    all_words, length = F.col("_words"), len(wording)
    # Texts shorter than the template are one block.
    last_start = F.greatest(F.size(all_words) - length, F.lit(0))

    def block(start: Column) -> Column:
        return F.slice(all_words, start + 1, F.lit(length))

    def around(rank: int, word: str) -> Column:
        """Blocks whose rarest template word is ``word``."""
        places = F.filter("_marks", lambda i: F.get(all_words, i) == word)
        starts = F.flatten(
            F.transform(
                places,
                lambda i: F.sequence(F.greatest(F.least(i - length + 1, last_start), F.lit(0)), F.least(i, last_start)),
            )
        )
        starts = F.array_distinct(starts)
        if rank:
            rarer = F.array(*map(F.lit, ordered[:rank]))
            starts = F.filter(starts, lambda s: ~F.arrays_overlap(block(s), rarer))
        return starts

    candidates = F.concat(*[around(k, w) for k, w in enumerate(prefix)])
    if template.exact:
        same = F.array(*map(F.lit, wording))
        found = F.transform(F.filter(candidates, lambda s: block(s) == same), lambda s: F.struct(s.alias("start"), F.lit(1.0).alias("share")))
    else:
        tokens = F.array(*map(F.lit, ordered))
        shares = F.transform(
            candidates,
            lambda s: F.struct(
                s.alias("start"), (F.size(F.array_intersect(tokens, block(s))) / F.lit(float(len(ordered)))).alias("share")
            ),
        )
        found = F.filter(shares, lambda x: x["share"] >= need / len(ordered) - 1e-9)
    return prefix, F.when(F.size(all_words) >= need, found)


def _labelled(template: Template, blocks: Column) -> Column:
    """The matching blocks of a template (NULL: none) under its label."""
    return F.transform(
        F.coalesce(blocks, F.array().cast("array<struct<start:int,share:double>>")),
        lambda b: F.struct(
            F.lit(template.label).alias("label"),
            F.lit(template.exact).alias("exact"),
            b["start"].alias("start"),
            b["share"].alias("share"),
        ),
    )


def find_blocks(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Append ``n_words`` and ``found`` to ``docs``: the matching blocks of each text.

    ``found`` is an array of ``label, exact, start, share``: the block's first word (from 0)
    and the share of the template's distinct words in it.  Texts without a match, empty and
    NULL texts have an empty array.  Own columns of ``docs`` are kept.
    """
    seen = word_order(docs, templates)
    parts = [(t, *_blocks(t, seen)) for t in templates]
    rare = F.array(*map(F.lit, sorted({w for _, prefix, _ in parts for w in prefix})))
    found = F.concat(*[_labelled(t, blocks) for t, _, blocks in parts])
    marks = F.filter(
        F.transform("_words", lambda w, i: F.when(F.array_contains(rare, w), i)), lambda i: i.isNotNull()
    )
    return (
        docs.withColumn("_words", words(F.col("text")))
        .withColumn("_marks", F.when(F.arrays_overlap("_words", rare), marks))
        .withColumn("n_words", F.size("_words").cast("bigint"))
        .withColumn("found", F.when(F.size("_marks") > 0, found))
        .withColumn("found", F.coalesce("found", F.array().cast("array<struct<label:string,exact:boolean,start:int,share:double>>")))
        .drop("_words", "_marks")
    )


def license_labels(docs: DataFrame, phrases: Sequence[Template] = PHRASES, notices: Sequence[Template] = NOTICES) -> DataFrame:
    """One row per document: which license phrases and notices its text holds.

    ``doc_id, n_words, n_base`` (places of the exact phrases), ``first_word, last_word``
    (their smallest and largest start, NULL without any), ``base_labels`` and ``labels`` (of the
    phrases; of phrases and notices; distinct, sorted, comma-joined) and ``score`` (the largest
    share of a template found, 0 without any).  NULL and empty texts have no words and labels.
    """
    rows = find_blocks(docs.select("doc_id", "text"), [*phrases, *notices])
    base = F.filter("found", lambda b: b["exact"])

    def joined(blocks: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(blocks, lambda b: b["label"]))), ",")

    starts = F.transform(base, lambda b: b["start"].cast("bigint"))
    return rows.select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda b: b["share"])), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`license_labels` of the ``documents`` table."""
    return license_labels(read_table(spark, source_dir, "documents"))
