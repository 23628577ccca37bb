"""Code-to-label lookups and surrogate-key swaps.

Lookup sides (code lists, dimensions) are broadcast only after a bounded row
count proves them small; beyond the bound the join is left to the planner,
which shuffles both sides (and adaptive execution may still switch strategy).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup side shipped to every task.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def numeric_code(c: Column | str) -> Column:
    """A text code as a number, for matching numeric codes (``'101'`` vs 101.0)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.trim(x).try_cast("double")


def attach(
    df: DataFrame,
    lookup: DataFrame,
    left_key: Column,
    right_key: str,
    value: str,
    alias: str,
) -> DataFrame:
    """Left-join ``lookup[value]`` as ``alias`` where ``left_key == lookup[right_key]``.

    A NULL or unknown code gives NULL.  A code listed more than once takes its
    smallest value, so a lookup never multiplies rows.
    """
    side = bounded_broadcast(one_per_key(lookup, right_key, value, alias))
    return df.join(side, left_key == side["_lk"], "left").drop("_lk")


def one_per_key(lookup: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """``_lk, <alias>``: one row per non-NULL key with its smallest value."""
    return (
        lookup.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_lk"))
        .agg(F.min(value).alias(alias))
    )
