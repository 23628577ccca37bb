"""Near-duplicate groups by an exact Jaccard join over parity sketches.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at
least 0.8.  Such sets differ in at most a ninth of their summed sizes, which the join uses:

1. Documents with equal sets become one set (its size and a hash of its members).
2. A set's sketch has a fixed number of cells for its size band.  A shingle's hash picks a
   cell and is XORed into it, so a shingle that both sets hold leaves no trace in the
   difference of their sketches, and the number of cells that differ never exceeds the
   number of shingles that do.  Sets near the edge of a band are sketched for both bands.
3. With more cells than differences, two similar sets have equal cells (pigeonhole).  Cells are
   ordered by how many sets have them.  If at most ``d`` cells may differ, the rarest equal
   cell is among the ``d + 1`` rarest of either set, so only those are joined.  A set
   with more than ``d`` cells of its own has no partner, which ends the search for nearly all
   sets, also those that share a common passage.  Very common cells come late and empty ones
   last, so those are hardly ever joined.
4. Sets that meet in cells are candidates, and connected candidates form a group, which is
   compared with the whole sets.  Once a part of a group is known to be linked, comparisons
   within it are left out.  Groups with very many shingles are dealt into blocks, and every
   pair of blocks is compared.

Hashes have 64 bits; beyond their collisions the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlight.llm import buffers
from starlight.llm.components import connected_groups
from starlight.llm.identity import with_own_ids
from starlight.operators.lookups import bounded_broadcast
from starlight.session import read_table, work_root

WIDTH = 5  # words of a shingle
SMALLEST = 4  # smaller sets are only similar to equal ones
BAND = 1.7  # ratio of the sizes at a band's ends
SHINGLES_A_CELL = 3.8  # in the largest sets of a band; must be below 4
IDS_LIMIT = 4_000_000  # candidate ids that may be sent to every task
BLOCK_SHINGLES = 4_000_000  # of a group that are compared at once


def size_bands(largest: int) -> list[int]:
    """The smallest set size of each band, up to beyond ``largest``."""
    edges = [SMALLEST]
    while edges[-1] <= largest:
        edges.append(int(np.ceil(edges[-1] * BAND)))
    return edges


_EDGES = size_bands(2**40)


def sketch_plan(n: int) -> list[tuple[int, int, int]]:
    """For a set of ``n`` shingles ``band, cells, spare`` of each of its sketches.

    ``spare`` of the cells may be left out of the join: the others are more than can differ.
    """
    if n < SMALLEST:
        return []

    def cells(band: int) -> int:
        return int(np.ceil((_EDGES[band + 1] - 1) / SHINGLES_A_CELL)) + 1

    band = int(np.searchsorted(_EDGES, n, "right")) - 1
    plan = [(band, cells(band), cells(band) - n // 4 - 1)]
    below = _EDGES[band] - 1  # the largest set of the next lower band
    if band and 10 * below >= 8 * n:
        plan.append((band - 1, cells(band - 1), cells(band - 1) - (n + below) // 9 - 1))
    return plan


def _cell_numbers(shingles: np.ndarray, cells: int) -> np.ndarray:
    return ((shingles >> np.uint64(32)) * np.uint64(cells)) >> np.uint64(32)


def empty_cells(shingles: np.ndarray, cells: int) -> int:
    """How many of the ``cells`` no shingle of a sorted set falls into."""
    cell = _cell_numbers(shingles, cells)
    return cells - 1 - np.count_nonzero(cell[1:] != cell[:-1])


def sketch(shingles: np.ndarray, band: int, cells: int, spare: int) -> np.ndarray:
    """The sketch of a sorted set for a size band, as one join key for each cell.

    Empty cells are equal in very many sets.  They are the first of the ``spare`` cells to be left
    out, so that hardly any set keeps one.  The lowest bit of a key tells odd from even bands.
    """
    cell = _cell_numbers(shingles, cells)
    starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
    filled = cell[starts].astype(np.int64)
    sums = np.zeros(cells, np.uint64)
    sums[filled] = np.bitwise_xor.reduceat(shingles, starts)
    place = np.arange(cells, dtype=np.uint64) + np.uint64(band << 40)
    keys = buffers.mixed(sums ^ buffers.mixed(place)) & ~np.uint64(1) | np.uint64(band & 1)
    empty = np.sort(np.delete(keys, filled))
    return np.concatenate([keys[filled], empty[: max(0, len(empty) - spare)]])


def _shingles(batch: pa.RecordBatch) -> list[np.ndarray]:
    data, offsets = buffers.text_bytes(batch.column("text"))
    words = buffers.blank_words(buffers.lower_ascii(data), offsets)
    return buffers.shingle_hashes(buffers.word_hashes(words), words.first, WIDTH)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64))


def _identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in buffers.small_batches(batches):
        sets = _shingles(batch)
        spare = [[0, 0] for _ in sets]
        for own, s in zip(spare, sets):
            for band, cells, left_out in sketch_plan(len(s)):
                own[band & 1] = max(0, left_out - empty_cells(s, cells))
        ids = np.array([buffers.mixed(s).sum() + np.uint64(len(s)) for s in sets], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(list(map(len, sets)), pa.int64()),
                pa.array(ids),
                pa.array(spare, pa.list_(pa.int32())),
            ],
            ["doc_id", "n_shingles", "set_id", "spare"],
        )


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in buffers.small_batches(batches):
        cells = [
            np.concatenate([np.zeros(0, np.uint64), *(sketch(s, *plan) for plan in sketch_plan(len(s)))])
            for s in _shingles(batch)
        ]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(cells)], ["doc_id", "cells"])


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in buffers.small_batches(batches):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(_shingles(batch))], ["doc_id", "shingles"])


def linked_parts(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the number of its part; sets that links connect share a part.

    Each compared set is compared with all others at once.  When those not compared yet are all
    in one part, links between them change nothing.
    """
    size = np.array(list(map(len, sets)))
    codes, code = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)[np.argsort(code, kind="stable")]
    count = np.bincount(code, minlength=len(codes))
    begin = np.cumsum(count) - count
    first = np.cumsum(size) - size
    part, waiting = np.arange(len(sets)), np.ones(len(sets), bool)
    while True:
        left = np.flatnonzero(waiting)
        held = np.bincount(part[left])
        if np.count_nonzero(held) <= 1:
            return part
        i = left[0] if len(left) == len(sets) else left[part[left] != held.argmax()][0]
        waiting[i] = False
        own = code[first[i] : first[i] + size[i]]
        own = own[count[own] > 1]
        n = count[own]
        ends = np.cumsum(n)
        holders = owner[np.repeat(begin[own] - ends + n, n) + np.arange(ends[-1] if len(ends) else 0)]
        both = np.bincount(holders, minlength=len(sets))
        similar = 100 * both >= 80 * (size + size[i] - both)
        similar[i] = True
        joined = np.unique(part[similar])
        if len(joined) > 1:
            part[np.isin(part, joined)] = joined[0]


def _compare(rows: pa.Table) -> pa.Table:
    """``a, b``: every set of a block beside the smallest id of its part."""
    lists = rows.column("shingles").combine_chunks()
    flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(lists.value_lengths())])
    ids = rows.column("doc_id").to_numpy()
    part = linked_parts([flat[a:b] for a, b in zip(ends, ends[1:])])
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, part, ids)
    other = least[part] != ids
    return pa.table({"a": ids[other], "b": least[part][other]})


def _rarest_cells(sketches: DataFrame, spare: DataFrame) -> DataFrame:
    """``doc_id, cell``: the cells by which sets may meet, of ``sketches`` (``doc_id, cells``)."""
    cells = sketches.select("doc_id", F.explode("cells").alias("cell")).repartition("cell")
    shared = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = (
        cells.join(shared.hint("merge"), "cell")
        .groupBy("doc_id", F.col("cell").bitwiseAND(F.lit(1)).cast("int").alias("odd"))
        .agg(F.sort_array(F.collect_list(F.struct("n", "cell"))).alias("cells"))
    )
    left = F.size("cells") - F.get("spare", F.col("odd"))
    return (
        own.join(spare, "doc_id")
        .where(left > 0)
        .select("doc_id", F.explode(F.slice("cells", F.lit(1), left)).alias("c"))
        .select("doc_id", F.col("c.cell").alias("cell"))
    )


def _links(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (``a, b``) that connect what is similar within each of ``groups`` (``doc_id, root``)."""
    sized = members.join(groups, "doc_id")
    blocks = sized.groupBy("root").agg((1 + F.floor(F.sum(F.size("shingles")) / BLOCK_SHINGLES)).alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda k: (k != own) | (F.col("blocks") == 1))
    pairs = F.transform(others, lambda k: F.struct(F.least(k, own).alias("i"), F.greatest(k, own).alias("j")))
    return (
        sized.join(blocks, "root")
        .select("root", "doc_id", "shingles", F.explode(pairs).alias("pair"))
        .groupBy("root", "pair")
        .applyInArrow(_compare, "a bigint, b bigint")
    )


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest id that links reach, the document's own included.  Words are
    separated by ASCII white space and compared with A-Z in lower case.  A text of one to four
    words has its whole sequence as one shingle; NULL and blank texts have none and link with
    nothing.  Rows that repeat an id are texts of one document.  Rows without an id link with
    nothing and have no ``component_id``.
    """
    work_root(docs.sparkSession)  # checkpoints go to the shared folder
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "doc_id bigint, n_shingles bigint, set_id bigint, spare array<int>"
    sets = texts.mapInArrow(_identify, schema).checkpoint()
    # The smallest document of each distinct set stands for all of them.
    first = (
        sets.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "n_shingles", "spare")).alias("s"))
        .select("set_id", "s.*")
        .checkpoint()
    )

    def texts_of(ids: DataFrame) -> DataFrame:
        return texts.join(bounded_broadcast(ids.select("doc_id").distinct(), IDS_LIMIT), "doc_id", "left_semi")

    large = first.where(F.col("n_shingles") >= SMALLEST)
    sketches = texts_of(large).mapInArrow(_sketch, "doc_id bigint, cells array<bigint>")
    cells = _rarest_cells(sketches, large.select("doc_id", "spare")).checkpoint()

    least = cells.groupBy("cell").agg(F.min("doc_id").alias("b"))
    met = cells.join(least, "cell").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b")
    groups = connected_groups(met)
    groups = groups.union(groups.select("root", "root").distinct()).toDF("doc_id", "root").checkpoint()
    members = texts_of(groups).mapInArrow(_members, "doc_id bigint, shingles array<bigint>").checkpoint()
    roots = connected_groups(_links(members, groups))

    named = first.join(roots, F.col("doc_id") == F.col("node"), "left").select(
        "set_id", F.coalesce("root", "doc_id").alias("component_id")
    )
    own = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    return (
        sets.join(named, "set_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(own, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        )
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that with the smallest id.

    Different texts that share an id are documents of their own.  Of rows that repeat id and text,
    one stays, unless it is blank.  Blank texts and rows without an id stay.
    """
    known = with_own_ids(docs, "_own")
    groups = similar_groups(known.select(F.col("_own").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_own").checkpoint()
    others = groups.where("component_id <> _own").select("_own").distinct().checkpoint()
    repeated = groups.where("n_shingles > 0").groupBy("_own").count().where("count > 1").select("_own").checkpoint()
    kept = known.join(bounded_broadcast(others, IDS_LIMIT), "_own", "left_anti")
    repeated = bounded_broadcast(repeated, IDS_LIMIT)
    again = kept.join(repeated, "_own", "left_semi").dropDuplicates(["_own"])
    return kept.join(repeated, "_own", "left_anti").unionByName(again).select(*docs.columns)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`similar_groups` of the ``documents`` table."""
    return similar_groups(read_table(spark, source_dir, "documents"))
