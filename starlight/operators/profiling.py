"""Missing-value profiles and sparse-column removal.

A profile is computed in one aggregate pass: a row count plus one conditional
count per column, so even a very wide table is scanned once.  Only the profile
(one row per column) ever reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlight.functions.missing import is_missing


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: ``column_name, missing_count, row_count, missing_ratio``.

    ``missing_ratio`` is NULL for an empty table.  Columns of any type are
    profiled; NaN is tested on floating columns only.
    """
    columns = list(columns) if columns is not None else df.columns
    aggs = [F.count(F.lit(1)).alias("row_count")]
    aggs += [F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing_count"))
                for i, c in enumerate(columns)
            ]
        )
    ).alias("p")
    return wide.select("row_count", stacked).select(
        F.col("p.column_name").alias("column_name"),
        F.col("p.missing_count").cast("bigint").alias("missing_count"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.try_divide(F.col("p.missing_count").cast("double"), F.col("row_count")).alias(
            "missing_ratio"
        ),
    )


def sparse_columns(
    df: DataFrame, threshold: float = 0.5, columns: Sequence[str] | None = None
) -> DataFrame:
    """Columns whose missing share is strictly above ``threshold``."""
    return (
        missing_profile(df, columns)
        .where(F.col("missing_ratio") > F.lit(threshold))
        .select("column_name", "missing_ratio")
    )


def sparse_column_names(
    df: DataFrame, threshold: float = 0.5, columns: Sequence[str] | None = None
) -> list[str]:
    """Names of the sparse columns, in table order (collects one row per column)."""
    found = {r["column_name"] for r in sparse_columns(df, threshold, columns).collect()}
    return [c for c in (columns if columns is not None else df.columns) if c in found]


def drop_sparse_columns(
    df: DataFrame, threshold: float = 0.5, candidates: Sequence[str] | None = None
) -> DataFrame:
    """Remove every candidate column whose missing share exceeds ``threshold``.

    Only ``candidates`` (default: all columns) are considered; other columns
    stay however sparse.  The output schema depends on the data, so this runs
    one aggregate job before returning the new plan.
    """
    return df.drop(*sparse_column_names(df, threshold, candidates))


def unpivot_as_text(
    df: DataFrame, ids: Sequence[str], name_col: str = "column_name", value_col: str = "value"
) -> DataFrame:
    """Wide to long: one row per input row and non-id column, the value as text."""
    values = [c for c in df.columns if c not in ids]
    as_text = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in values])
    return as_text.unpivot(list(ids), values, name_col, value_col)
