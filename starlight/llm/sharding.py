"""Shards of nearly equal bytes by histogram sort.

Rows are sorted by a hash of their group (equal texts), then by a hash of their id, and the
sorted sequence is cut where every shard gets its share of the bytes.  The cuts are found
without sorting: each round counts the exact bytes below candidate boundaries, which split
the range around every wanted cut into 1,024 parts, and looks closer only where no boundary
is near enough.  A table of any size takes a few rounds over narrow rows, and then the rows
are exchanged once.

The first rounds can only cut between groups, so equal texts share a shard unless their
group alone is too large for an even cut.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlight.session import read_table, work_root

SHARDS = 24
TOLERANCE = 0.002  # of a shard's bytes, how far a cut may be from its place
DIGIT = 10  # bits by which a round refines the boundaries
DEPTH = 6  # rounds within each of the two hashes
BITS = DIGIT * DEPTH
RANGE_ROWS = 500_000  # rows numbered by one task


class Cut(NamedTuple):
    """Rows with ``(group, tie)`` at or above this belong to the next shard."""

    group: int
    tie: int


def sort_hash(*columns: Column) -> Column:
    """A hash of 60 bits, never negative, by whose order rows are sorted."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - BITS)


def _within(prefixes: list[tuple[int, int]], depth: int) -> Column:
    """Whether a row's first ``depth`` digits are among ``prefixes``."""
    group, tie = F.col("_group"), F.col("_tie")
    if depth <= DEPTH:
        return F.shiftright(group, BITS - DIGIT * depth).isin(sorted({g for g, _ in prefixes}))
    shift = BITS - DIGIT * (depth - DEPTH)
    return reduce(or_, [(group == g) & (F.shiftright(tie, shift) == t) for g, t in sorted(set(prefixes))])


def find_cuts(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[Cut]:
    """The ``shards - 1`` cuts of ``rows`` (``_group, _tie, size``), in ascending order.

    A cut is the nearest boundary to its exact place once that is within ``tolerance`` of a
    shard's bytes, or the nearest one of all.  The driver sees at most 1,024 sums a cut and round.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    allowed = tolerance * total / shards
    cuts: dict[int, Cut] = {}
    # For each open cut: the digits so far as (group, tie) prefixes, the bytes below them.
    open_cuts = {k: ((0, 0), 0) for k in range(1, shards)} if total else {}
    best = {k: (total * k / shards, Cut(0, 0)) for k in open_cuts}
    for depth in range(2 * DEPTH):
        if not open_cuts:
            break
        in_group = depth < DEPTH
        shift = BITS - DIGIT * (depth % DEPTH + 1)
        digit = F.shiftright("_group" if in_group else "_tie", shift)
        keys = [digit.alias("at")] if in_group else [F.col("_group").alias("group"), digit.alias("at")]
        near = rows.where(_within([p for p, _ in open_cuts.values()], depth)) if depth else rows
        sums: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for r in near.groupBy(*keys).agg(F.sum("size").alias("size")).collect():
            prefix = (r["at"] >> DIGIT, 0) if in_group else (r["group"], r["at"] >> DIGIT)
            sums.setdefault(prefix, []).append((r["at"], r["size"]))
        still = {}
        for k, (prefix, below) in open_cuts.items():
            wanted = total * k / shards
            for at, size in sorted(sums[prefix]):
                start = Cut(at << shift, 0) if in_group else Cut(prefix[0], at << shift)
                if abs(below - wanted) < best[k][0]:
                    best[k] = (abs(below - wanted), start)
                if below + size >= wanted:
                    still[k] = ((at, 0) if in_group else (prefix[0], at), below)
                    after = Cut((at + 1) << shift, 0) if in_group else Cut(prefix[0], (at + 1) << shift)
                    if abs(below + size - wanted) < best[k][0]:
                        best[k] = (abs(below + size - wanted), after)
                    break
                below += size
        open_cuts = {k: v for k, v in still.items() if best[k][0] > allowed}
        # After the group's own digits its rows are told apart by their ids.
        if depth == DEPTH - 1:
            open_cuts = {k: ((g, 0), below) for k, ((g, _), below) in open_cuts.items()}
    cuts = {k: c for k, (_, c) in best.items()}
    return sorted(cuts.values())


def assign(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> DataFrame:
    """Append ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    ``rows`` has a ``size`` and the sort hashes ``_group`` and ``_tie``, which are dropped;
    other columns are kept.  ``rows`` is read once for each round, so hand in a stored or
    checkpointed table.  Rows equal in both hashes are not told apart by a cut.
    """
    cuts = find_cuts(rows, shards, tolerance)
    above = [(F.col("_group") > c.group) | ((F.col("_group") == c.group) & (F.col("_tie") >= c.tie)) for c in cuts]
    shard = sum((a.cast("int") for a in above), F.lit(0))
    ranges = 1 + rows.count() // (shards * RANGE_ROWS)
    placed = rows.withColumn("shard", shard).withColumn("_range", F.pmod("_tie", F.lit(ranges)))
    counts = placed.groupBy("shard", "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("shard", "_range").orderBy("_group", "_tie")
    return (
        placed.withColumn("_row", F.row_number().over(inside))
        .join(F.broadcast(offsets), ["shard", "_range"])
        .withColumn("slot", F.col("_offset") + F.col("_row") - 1)
        .drop("_group", "_tie", "_range", "_offset", "_row")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    A document counts the UTF-8 bytes of its text (NULL: none) plus 8 for its id.  One row per
    input row: ``doc_id, size, text_crc32, law`` (``bytes``: what is kept equal), ``shard, slot``
    and ``grown_shard`` (NULL: with another number of shards all rows are cut anew).  Repeated
    rows each get a slot; an empty table gives no rows.
    """
    work_root(docs.sparkSession)  # the checkpoint goes to the shared folder
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        sort_hash(text).alias("_group"),
        sort_hash(F.col("doc_id")).alias("_tie"),
    ).checkpoint()
    return assign(rows, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`shard_documents` of the ``documents`` table."""
    return shard_documents(read_table(spark, source_dir, "documents"))
