"""Passages that documents share, found by content-defined chunks.

A gear rolling hash over the last bytes before each word decides whether a chunk ends there.
So chunks depend on their own surroundings only: an insertion changes the chunks it touches,
and a passage copied into another document is cut in the same places there.  Chunks are
compared by a 64-bit digest of their words.  Where successive chunks of a document are all
known from documents with smaller ids and hold enough words together, they are a repeat.

Short repeats such as license lines or headings are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlight.llm import buffers
from starlight.llm.identity import with_own_ids
from starlight.operators.lookups import bounded_broadcast
from starlight.session import fresh_folder, read_table, work_root

CHUNK_BITS = 2  # a chunk ends before one word of four
MIN_WORDS = 25  # of successive repeated chunks; a repeat of over 50 words has nearly always more
SPANS_LIMIT = 1_000_000  # documents with repeats that may be sent to every task

_WINDOW = 16  # bytes that the 16-bit gear hash depends on
_GEAR = buffers.mixed(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_STEP = np.uint64(0xD1342543DE82EF95)  # odd, so it has an inverse modulo 2^64
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def gear_hash(data: np.ndarray) -> np.ndarray:
    """At each byte the sum of gear values of the last 16 bytes, the last but k shifted left by k."""
    h, reach = _GEAR[data], 1
    while reach < _WINDOW:
        h[reach:] += h[:-reach] << np.uint16(reach)
        reach *= 2
    return h


def _digests(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """An order-sensitive 64-bit hash of the words ``first`` to before ``last`` of each chunk."""
    powers = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(len(hashes), _STEP))])
    inverse = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(len(hashes), _BACK))])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1])])
    return buffers.mixed((sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64)).view(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in buffers.small_batches(batches):
        data, offsets = buffers.text_bytes(batch.column("text"))
        words = buffers.blank_words(data, offsets)
        if not len(words.start):
            continue
        text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
        inside = words.start - offsets[text]
        ends = gear_hash(data)[np.maximum(words.start - 1, 0)] >> np.uint16(16 - CHUNK_BITS) == 0
        cut = (ends & (inside >= _WINDOW)) | np.isin(np.arange(len(text)), words.first)
        first = np.flatnonzero(cut)
        last = np.append(first[1:], len(text))
        points = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])  # code points before each byte
        start, stop = points[words.start[first]], points[words.end[last - 1]]
        at = [
            batch.column("doc_id").take(pa.array(text[first])),
            pa.array((first - words.first[text[first]] << 32) + start - points[offsets[text[first]]]),
            pa.array((last - first << 32) + stop - start),
        ]
        digests = pa.array(_digests(buffers.word_hashes(words), first, last))
        yield pa.RecordBatch.from_arrays(
            [digests, pa.StructArray.from_arrays(at, ["doc_id", "place", "extent"])], ["digest", "at"]
        )


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Where ``docs`` (``doc_id, text``) repeat passages of documents with smaller ids.

    One row per repeat: ``doc_id, first_doc_id`` (the smallest id that has a part of it), ``start,
    length`` (code points) and ``n_words``.  Repeats within one document are left alone, as are
    NULL and empty texts and rows without an id.
    """
    # Two numbers in one each: place is the first word and its start, extent the words and their length.
    schema = "digest bigint, at struct<doc_id: bigint, place: bigint, extent: bigint>"
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    chunks = texts.mapInArrow(_chunks, schema)
    shared = (
        chunks.groupBy("digest")
        .agg(F.min("at.doc_id").alias("first_doc_id"), F.max("at.doc_id").alias("_last"))
        .where("first_doc_id < _last")
        .drop("_last")
    )
    # As a table of its own, it lets Spark split the join where very many documents have a chunk.
    path = fresh_folder(docs.sparkSession, "shared_chunks")
    shared.write.parquet(path)
    shared = docs.sparkSession.read.parquet(path)
    low = F.lit((1 << 32) - 1)
    known = (
        chunks.join(shared.hint("merge"), "digest")
        .where("first_doc_id < at.doc_id")
        .select("at.doc_id", "at.place", "at.extent", "first_doc_id")
        .distinct()
        .select(
            "doc_id",
            "first_doc_id",
            F.shiftright("place", 32).alias("word"),
            F.shiftright("extent", 32).alias("words"),
            F.col("place").bitwiseAND(low).cast("int").alias("start"),
            (F.col("place").bitwiseAND(low) + F.col("extent").bitwiseAND(low)).cast("int").alias("stop"),
        )
    )
    # Successive chunks: the words before them that are not repeated stay the same.
    before = F.sum("words").over(Window.partitionBy("doc_id").orderBy("word", "start"))
    return (
        known.withColumn("_run", F.col("word") + F.col("words") - before)
        .groupBy("doc_id", "_run")
        .agg(
            F.min("first_doc_id").alias("first_doc_id"),
            F.min("start").alias("start"),
            (F.max("stop") - F.min("start")).alias("length"),
            F.sum("words").alias("n_words"),
        )
        .where(F.col("n_words") >= min_words)
        .drop("_run")
    )


def _without(text: Column, spans: Column) -> Column:
    """``text`` without the sorted ``spans`` (``start, length``, in code points)."""
    begins = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["start"] + s["length"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    return F.array_join(F.zip_with(begins, ends, lambda a, b: F.substring(text, a + 1, b - a)), "")


def drop_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the passages that documents with smaller ids have.

    All rows and columns are kept, and texts without a repeat stay as they are; a text that is
    nothing but repeats becomes blank.  Different texts that share an id are documents of their own.
    """
    work_root(docs.sparkSession)  # the checkpoint goes to the shared folder
    known = with_own_ids(docs, "_own")
    spans = (
        repeated_passages(known.select(F.col("_own").alias("doc_id"), "text"), min_words)
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("_spans"))
        .checkpoint()
    )
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("_spans")))
    joined = known.join(bounded_broadcast(spans, SPANS_LIMIT), F.col("_own") == F.col("_id"), "left")
    return joined.select(*[text.alias("text") if c == "text" else F.col(c) for c in docs.columns])


def shared_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`repeated_passages` of the ``documents`` table."""
    return repeated_passages(read_table(spark, source_dir, "documents"))
