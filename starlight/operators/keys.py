"""Reproducible dense surrogate keys.

Keys are 1, 2, ... without gaps in ascending natural-key order, NULLs last, and
do not depend on how the input is partitioned.  A global ``row_number`` would
pull every key into one task, so instead:

1. range-partition the distinct keys and sort within each range;
2. checkpoint, which pins every range's contents to reliable storage;
3. count rows per range and turn the counts into running offsets (one row per
   range, so that step is bounded by the partition count);
4. key = offset of the range + position within the range + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlight.session import work_root

_POSITION_BITS = 33  # monotonically_increasing_id packs the partition above 33 bits


def dense_ids(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """Append ``id_col``: dense ranks of ``keys`` (which must be unique in ``df``).

    Without ``partitions`` adaptive execution sizes the ranges from the data,
    so a handful of keys is one small task and billions are many.
    """
    spark = df.sparkSession
    work_root(spark)  # checkpoints need the shared folder registered
    order = [F.col(k).asc_nulls_last() for k in keys]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order).checkpoint(eager=True)
    pos = F.monotonically_increasing_id()
    located = ranged.withColumn("_pos", pos).select(
        *ranged.columns,
        F.shiftright("_pos", _POSITION_BITS).alias("_part"),
        F.col("_pos").bitwiseAND((1 << _POSITION_BITS) - 1).alias("_idx"),
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        located.join(F.broadcast(offsets), "_part")
        .select(*ranged.columns, (F.col("_offset") + F.col("_idx") + 1).cast("bigint").alias(id_col))
    )


def keys_after(
    new_members: DataFrame, keys: Sequence[str], start: int, id_col: str
) -> DataFrame:
    """Dense keys for ``new_members`` continuing after ``start`` (the current maximum)."""
    ranked = dense_ids(new_members, keys, id_col)
    return ranked.withColumn(id_col, F.col(id_col) + F.lit(start))


def distinct_by_column(df: DataFrame, columns: Sequence[str]) -> list[DataFrame]:
    """For each of ``columns`` a table of its distinct values, NULL included, from one reading of ``df``.

    Values are grouped column by column, never in combinations, so tasks hold and move few of them.
    """
    work_root(df.sparkSession)  # checkpoints need the shared folder registered
    left_out = [F.grouping(c).alias(f"_without_{c}") for c in columns]
    found = df.groupingSets([[c] for c in columns], *columns).agg(*left_out).checkpoint()
    return [found.where(F.col(f"_without_{c}") == 0).select(c) for c in columns]
