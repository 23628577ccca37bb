"""Approximate nearest neighbours by an adaptive scan of dimensions.

Vectors are dealt into lists around centres, and a query looks only into the lists nearest to it.
There, vectors lie rotated at random and in blocks of dimensions.  After each block, a vector whose
partial distance is already too large to be that of a neighbour, by a test that errs rarely, is given
up.  So most vectors cost a few dimensions.

The centres, the rotation and the number of lists to look into are fitted on a bounded sample: as many
lists as hold :data:`AIM` of the sample's own neighbours.  All vectors are searched.

Equal vectors are one entry with their smallest ids, so a vector with very many copies is compared
once.  Large lists, and lists that many queries look into, are split over several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlight.session import read_table, work_root

NEIGHBOURS = 10
SAMPLE = 20_000  # vectors that the index is fitted on, about
FIRST = 5_000  # of them, about, that every query is compared with first
LIST = 500  # vectors of a list, as long as the sample is large enough to place its centre
AIM = 0.97  # share of the sample's neighbours that the lists looked into hold
BLOCK = 16  # dimensions
DOUBT = 2.1  # how far a partial distance may exceed its share before a vector is given up
PART_ROWS, PART_QUERIES = 20_000, 5_000  # of a list, in one task


KNOWN = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))


class Index(NamedTuple):
    rotation: np.ndarray
    centres: np.ndarray
    probes: int


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``a`` to every row of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def fit(sample: np.ndarray, vectors: int, neighbours: int = NEIGHBOURS) -> Index:
    """An index for about ``vectors`` vectors, of which ``sample`` are some."""
    random = np.random.default_rng(0)
    rotation = np.linalg.qr(random.standard_normal((sample.shape[1],) * 2))[0]
    lists = max(1, min(vectors // LIST, len(sample) // 10))
    centres = sample[random.choice(len(sample), lists, replace=False)]
    for _ in range(10):
        nearest = np.concatenate([squares(s, centres).argmin(1) for s in np.array_split(sample, 1 + len(sample) // 2_000)])
        sums, counts = np.zeros_like(centres), np.bincount(nearest, minlength=lists)
        np.add.at(sums, nearest, sample)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    # In which of its nearest lists each neighbour of some sampled vectors lies.
    some = sample[:: 1 + len(sample) // 500]
    order = squares(some, centres).argsort(1).argsort(1)
    near = squares(some, sample).argsort(1)[:, 1 : neighbours + 1]
    home = squares(sample, centres).argmin(1)
    ranks = np.sort(order[np.arange(len(some))[:, None], home[near]].ravel())
    probes = int(ranks[math.ceil(AIM * len(ranks)) - 1]) + 1 if len(ranks) else 1
    return Index(rotation, centres, probes)


def closest(x: np.ndarray, ids: list[list[int]], query: np.ndarray, count: int) -> list[tuple[float, int]]:
    """Distance and id of the ``count`` vectors nearest to ``query``, each vector with several ``ids``."""
    score = np.sqrt(((x - query) ** 2).sum(1))
    places = np.arange(len(x))
    if len(x) > count:
        places = np.flatnonzero(score <= np.partition(score, count - 1)[count - 1])
    return sorted((s, i) for s, p in zip(score[places].tolist(), places.tolist()) for i in ids[p])[:count]


def scan(blocks: list[np.ndarray], query: np.ndarray, bound: float) -> np.ndarray:
    """Places of the vectors that may be within ``bound`` (a squared distance) of ``query``.

    ``blocks`` hold some dimensions each of all rotated vectors.  A random part m of D
    dimensions has about m/D of a distance; one far above that share of the bound ends the scan.
    """
    alive, partial = np.arange(len(blocks[0])), np.zeros(len(blocks[0]))
    total, seen = len(query), 0
    for block in blocks:
        part = query[seen : seen + block.shape[1]]
        partial += ((block[alive] - part) ** 2).sum(1)
        seen += len(part)
        if seen >= total:
            return alive[partial <= bound * (1 + 1e-9)]
        near = partial <= bound * seen / total * (1 + DOUBT / math.sqrt(seen)) ** 2
        alive, partial = alive[near], partial[near]
    return alive


def matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def is_vector(column: str) -> Column:
    """Whether a vector is there, is not zero, and has only finite components."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: Column, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its nearest other vectors, nearest first.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``; rows that fulfil ``queries`` are the
    queries.  ``score`` is the Euclidean distance in double precision; ties go to the smaller id.
    Vectors that are NULL or zero, or hold a NULL or non-finite component, take no part, nor do those
    of another length than most.  A query has fewer rows only if there are fewer other vectors.
    """
    spark = vectors.sparkSession
    work_root(spark)  # checkpoints go to the shared folder
    rows = vectors.where(is_vector("embedding")).select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding", queries.alias("_query"))
    lengths = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width = lengths["width"]
    rows = rows.where(F.size("embedding") == width)

    # A query needs the smallest ids of equal vectors only, and one more in case it is among them.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    entries = rows.withColumn("_n", F.row_number().over(copies)).where(F.col("_n") <= neighbours + 1)
    entries = entries.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint()
    asked = rows.where("_query").groupBy("embedding").agg(F.min("vec_id").alias("asked")).checkpoint()
    count = entries.count()
    share = min(1.0, SAMPLE / count)
    picked = entries.where(F.pmod(F.xxhash64("embedding"), F.lit(1_000_000)) < math.ceil(1_000_000 * share))
    picked = picked.toArrow()
    sample = matrix(picked["embedding"], width)
    index = fit(sample, count, neighbours)
    # Some of them are compared with every query, for a first bound and so that none is left with too few.
    every = 1 + len(sample) // FIRST
    first, first_ids = sample[::every], picked["ids"].to_pylist()[::every]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = squares(matrix(batch.column("embedding"), width), index.centres).argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found.astype(np.int32))], [*batch.schema.names, "list"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                x = matrix(part.column("embedding"), width)
                lists = squares(x, index.centres).argsort(1)[:, : index.probes].astype(np.int32)
                seen = squares(x, first)
                near = seen.argpartition(min(2 * neighbours, seen.shape[1] - 1), 1)[:, : 2 * neighbours + 1]
                known = [closest(first[n], [first_ids[i] for i in n], q, neighbours + 1) for n, q in zip(near, x)]
                bound = [k[-1][0] ** 2 if len(k) > neighbours else math.inf for k in known]
                known = [[{"score": s, "vec_id": i} for s, i in k] for k in known]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(bound, pa.float64()), pa.array(known, KNOWN), pa.array(lists.tolist(), pa.list_(pa.int32()))],
                    [*part.schema.names, "bound", "known", "lists"],
                )

    listed = entries.mapInArrow(deal, "embedding array<float>, ids array<bigint>, list int").checkpoint()
    looked = "bound double, known array<struct<score: double, vec_id: bigint>>, lists array<int>"
    starts = asked.mapInArrow(probe, f"embedding array<float>, asked bigint, {looked}").checkpoint()
    probes = starts.select("embedding", "asked", "bound", F.explode("lists").alias("list"))
    # At most one row for each list.
    sizes = listed.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("row_parts")).join(
        probes.groupBy("list").agg(F.ceil(F.count("*") / PART_QUERIES).cast("int").alias("query_parts")), "list"
    )
    sizes = F.broadcast(sizes)
    parts = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda column, n: F.pmod(F.xxhash64(column), F.col(n)).cast("int")
    held = listed.join(sizes, "list").select("list", own("embedding", "row_parts").alias("r"), parts("query_parts").alias("q"), "embedding", "ids")
    looking = probes.join(sizes, "list").select("list", own("asked", "query_parts").alias("q"), parts("row_parts").alias("r"), "embedding", "asked", "bound")

    def search(held: pa.Table, looking: pa.Table) -> pa.Table:
        out = {"asked": [], "vec_id": [], "score": []}
        if held.num_rows and looking.num_rows:
            x, wanted = matrix(held["embedding"], width), matrix(looking["embedding"], width)
            turned, turned_wanted = x @ index.rotation, wanted @ index.rotation
            cuts = range(0, width, BLOCK)
            blocks = [np.ascontiguousarray(turned[:, c : c + BLOCK]) for c in cuts]
            ids = held["ids"].to_pylist()
            for asked, bound, q, t in zip(looking["asked"].to_pylist(), looking["bound"].to_pylist(), wanted, turned_wanted):
                places = scan(blocks, t, bound)
                found = closest(x[places], [ids[p] for p in places], q, neighbours + 1)
                out["asked"] += [asked] * len(found)
                out["vec_id"] += [i for _, i in found]
                out["score"] += [s for s, _ in found]
        return pa.table(out, schema=pa.schema([("asked", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    keys = ["list", "q", "r"]
    found = held.groupBy(*keys).cogroup(looking.groupBy(*keys)).applyInArrow(search, "asked bigint, vec_id bigint, score double")
    found = found.union(starts.select("asked", F.explode("known").alias("k")).select("asked", "k.vec_id", "k.score"))
    found = found.groupBy("asked", "vec_id").agg(F.min("score").alias("score"))
    best = Window.partitionBy("asked").orderBy("score", "vec_id")
    found = found.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= neighbours + 1).drop("_n")
    # Back to every row that asked; equal queries share their answer but for their own ids.
    who = rows.where("_query").select(F.col("vec_id").alias("query_id"), "embedding").join(asked, "embedding").drop("embedding")
    ranks = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        who.join(found, "asked")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(ranks))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest neighbours of every hundredth row of ``embeddings`` among all rows."""
    return nearest(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)
