"""Sample a corpus so that its tokens meet target shares of sources, languages and topics.

Iterative proportional fitting rakes one weight for each combination of source, language and
topic: in turn, the weights of every source (language, topic) are scaled to its target share,
until all three fit.  Then every document is drawn as many times as its weight says, on average:
one of weight 0.3 in three of ten cases, one of weight 2.3 two or three times.  So the sample has
the target shares and about as many tokens as the corpus, however small its rarest group is.

Only sums for each combination are raked, and they stay distributed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlight.llm import buffers
from starlight.operators.lookups import bounded_broadcast
from starlight.session import read_table, work_root

#: A group's target is its share of all tokens to this power: below 1, small groups gain.
FLATTEN = {"source": 0.7, "lang": 0.7, "topic": 0.9}
CLOSE = 0.001  # the largest deviation of a share from its target at which raking ends
SWEEPS = 50
ADDED = ("topic", "tokens", "weight", "probability", "copies")  # columns of a sample

#: What is counted in each text, apart from its words.
CHARACTERS = {"bars": b"|", "marks": b"#$%&*<>{}=", "capitals": bytes(range(65, 91))}


def text_counts(text: Column) -> Column:
    """A struct of the ``words`` between white space and the ``CHARACTERS`` of each text; NULL has none."""

    def count(texts: pa.Array) -> pa.Array:
        data, offsets = buffers.text_bytes(texts)
        counts = [np.diff(buffers.blank_words(data, offsets).first)]
        for characters in CHARACTERS.values():
            places = np.flatnonzero(np.isin(data, np.frombuffer(characters, np.uint8)))
            counts.append(np.diff(np.searchsorted(places, offsets)))
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in counts], ["words", *CHARACTERS])

    fields = ", ".join(f"{name}: bigint" for name in ["words", *CHARACTERS])
    return F.arrow_udf(count, f"struct<{fields}>")(text)


def text_topic(text: Column, counts: Column) -> Column:
    """What kind of text it is, for corpora that do not name topics: by its notices, marks and capitals.

    ``counts`` are the text's :func:`text_counts`.
    """
    letters = F.greatest(F.length(text), F.lit(1))
    lowered = F.lower(text)
    return (
        # The plain search spares most texts the pattern.
        F.when(lowered.contains("license") & lowered.rlike(r"licensed? under|\blicense\b"), "notice")
        .when(counts["bars"] * 40 > letters, "table")
        .when(counts["marks"] * 40 > letters, "markup")
        .when(counts["capitals"] * 3 > letters, "headline")
        .otherwise("prose")
    )


def flattened(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """``dimension, target``: target shares that are the present ones to ``power``."""
    sums = cells.groupBy(dimension).agg((F.sum("tokens") ** F.lit(power)).alias("target"))
    return sums.crossJoin(F.broadcast(sums.agg(F.sum("target").alias("_all")))).select(
        dimension, (F.col("target") / F.col("_all")).alias("target")
    )


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Append ``weight`` to ``cells`` (the dimensions and ``tokens``) so that the shares meet ``targets``.

    ``targets`` has for each dimension a table ``<dimension>, target`` whose shares sum to 1.  Groups
    without tokens or a target have weight 0.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    cells = cells.withColumn("weight", F.lit(1.0)).checkpoint()
    for _ in range(SWEEPS if total else 0):
        raked = cells.withColumn("_off", F.lit(0.0))
        for name, target in targets.items():
            now = raked.groupBy(name).agg((F.sum(F.col("tokens") * F.col("weight")) / total).alias("_now"))
            factors = now.join(target, name).select(name, "target", "_now")
            raked = raked.join(factors, name, "left").select(
                *cells.columns[:-1],
                (F.col("weight") * F.coalesce(F.try_divide("target", "_now"), F.lit(0.0))).alias("weight"),
                F.greatest("_off", F.abs(F.col("target") - F.col("_now"))).alias("_off"),
            )
        raked = raked.checkpoint()
        cells = raked.drop("_off")
        if (raked.agg(F.max("_off")).first()[0] or 0.0) <= CLOSE:
            break
    return cells


def mixed_sample(
    docs: DataFrame, flatten: dict[str, float] | None = None, seed: int = 0, rate: float = 1.0
) -> DataFrame:
    """The sampled rows of ``docs`` with ``topic, tokens, weight, probability`` and ``copies``.

    The sample has about ``rate`` times the tokens of ``docs``.  Each row comes once; ``copies`` says
    how many times it is in the sample (see :func:`repeated`): ``weight`` times ``rate``, rounded up
    or down at random.  ``probability`` is the chance that the row is in the sample at all.

    Tokens are counted as words between white space.  NULL is a source, language or topic of its
    own.  Without a column ``topic`` it is :func:`text_topic`.  Texts without words are not sampled.
    The choice depends on ``doc_id``, text and ``seed`` only, so repeated rows stay or go together.
    """
    work_root(docs.sparkSession)  # checkpoints go to the shared folder
    flatten = flatten or FLATTEN
    # Own names, so that columns of the input never clash.
    names = {d: f"_mix_{d}" for d in flatten}
    marked = docs.withColumn("_mix_counts", text_counts(F.col("text")))
    topic = F.col("topic") if "topic" in docs.columns else text_topic(F.col("text"), F.col("_mix_counts"))
    marked = marked.withColumn("_mix_tokens", F.col("_mix_counts.words"))
    for d, name in names.items():
        value = topic if d == "topic" else F.col(d)
        marked = marked.withColumn(name, F.coalesce(value.cast("string"), F.lit("\0")))
    cells = marked.groupBy(*names.values()).agg(F.sum("_mix_tokens").alias("tokens")).where("tokens > 0").checkpoint()
    targets = {name: flattened(cells, name, flatten[d]).checkpoint() for d, name in names.items()}
    weights = rake(cells, targets).drop("tokens").withColumnRenamed("weight", "_mix_weight")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    expected = F.col("_mix_weight") * F.lit(rate)
    whole = F.floor(expected)
    copies = whole + (draw < expected - whole).cast("bigint")
    # One condition over both sides: a filter on the words alone would count them a second time.
    chosen = F.when(F.col("_mix_tokens") > 0, copies).otherwise(0) > 0
    sampled = marked.join(bounded_broadcast(weights), list(names.values())).where(chosen)
    return sampled.select(
        *[F.col(c) for c in docs.columns if c not in ADDED],
        F.nullif(F.col(names["topic"]), F.lit("\0")).alias("topic"),
        F.col("_mix_tokens").alias("tokens"),
        F.col("_mix_weight").alias("weight"),
        F.least(expected, F.lit(1.0)).alias("probability"),
        copies.alias("copies"),
    )


def repeated(sample: DataFrame) -> DataFrame:
    """Every row of a :func:`mixed_sample` as many times as its ``copies`` say."""
    return sample.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`mixed_sample` of the ``documents`` table, without the texts."""
    sample = mixed_sample(read_table(spark, source_dir, "documents"))
    return sample.select("doc_id", "source", "lang", *ADDED)
