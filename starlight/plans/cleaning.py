"""Cleaners of the three raw sources.

* arrivals: profile 16 candidate columns on the raw rows and drop those over
  half missing (other columns stay however sparse), then rows with every
  remaining column missing, then exact repeats.  Rows that differed only in a
  dropped column become one.
* temperatures: date as ``yyyy-MM-dd`` text, Country upper-cased, both measures
  required, one reading per (dt, City, Country) -- the smallest on the measures
  and coordinates, NULLs last.
* demographics: drop sparse columns first, then incomplete rows, then keep one
  row per (city, state, state_code, race) -- the smallest on the other columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlight.operators.cleaning import (
    PLACE,
    bring_together,
    dedup_by_key,
    dedup_rows,
    drop_empty_rows,
    drop_incomplete_rows,
    require_columns,
)
from starlight.operators.profiling import missing_profile, sparse_column_names
from starlight.session import read_table

# Arrival columns eligible for sparse-column removal.
ARRIVAL_CANDIDATES = (
    "cicid", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr",
    "depdate", "i94bir", "visatype", "count", "visapost", "occup", "gender", "airline",
)
SPARSE_THRESHOLD = 0.5
TEMPERATURE_KEY = ("dt", "City", "Country")
TEMPERATURE_MEASURES = ("AverageTemperature", "AverageTemperatureUncertainty")
DEMOGRAPHICS_KEY = ("city", "state", "state_code", "race")


def arrival_columns_to_drop(
    raw: DataFrame,
    candidates: Sequence[str] = ARRIVAL_CANDIDATES,
    threshold: float = SPARSE_THRESHOLD,
) -> tuple[list[str], int]:
    """Candidates over ``threshold`` missing, profiled on all raw rows, and the number of these rows."""
    profile = missing_profile(raw, [c for c in candidates if c in raw.columns]).collect()
    sparse = [p.column_name for p in profile if p.row_count and p.missing_ratio > threshold]
    return sparse, max((p.row_count for p in profile), default=0)


def filled_arrivals_df(
    raw: DataFrame,
    candidates: Sequence[str] = ARRIVAL_CANDIDATES,
    threshold: float = SPARSE_THRESHOLD,
    keep_columns: Sequence[str] | None = None,
) -> tuple[DataFrame, int | None]:
    """Raw arrival records without sparse columns and empty rows, repeats still in.

    They hold the same values as the cleaned records, for jobs that only look for distinct values.
    Also returns the number of raw rows, which is None if ``keep_columns`` spares the profile.
    """
    if keep_columns is not None:
        return drop_empty_rows(raw.select(*keep_columns)), None
    sparse, rows = arrival_columns_to_drop(raw, candidates, threshold)
    return drop_empty_rows(raw.drop(*sparse)), rows


def clean_arrivals_df(
    raw: DataFrame,
    candidates: Sequence[str] = ARRIVAL_CANDIDATES,
    threshold: float = SPARSE_THRESHOLD,
    keep_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Clean raw arrival records.

    ``keep_columns`` pins the column set (as a monthly refresh does after its
    first load); otherwise the sparse candidates are profiled and dropped.
    """
    filled, rows = filled_arrivals_df(raw, candidates, threshold, keep_columns)
    return dedup_rows(filled, rows=rows)


def clean_temperatures_df(raw: DataFrame) -> DataFrame:
    """Clean monthly city temperatures.

    Few readings share a key, so they meet before they are sorted: a task that reads a large file
    would hold all its rows only to leave out next to none.
    """
    t = raw.withColumns({"dt": F.col("dt").cast("string"), "Country": F.upper("Country")})
    t = require_columns(t, TEMPERATURE_MEASURES)
    order = [c for c in t.columns if c not in TEMPERATURE_KEY]
    return dedup_by_key(bring_together(t, TEMPERATURE_KEY), [PLACE, *TEMPERATURE_KEY], order).drop(PLACE)


def clean_demographics_df(raw: DataFrame, threshold: float = SPARSE_THRESHOLD) -> DataFrame:
    """Clean city demographics (columns first, then rows, then keys)."""
    d = raw.drop(*sparse_column_names(raw, threshold))
    d = drop_incomplete_rows(d)
    return dedup_by_key(d, [k for k in DEMOGRAPHICS_KEY if k in d.columns])


def clean_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned arrival records."""
    return clean_arrivals_df(read_table(spark, source_dir, "arrivals"))


def clean_temperatures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned city temperatures."""
    return clean_temperatures_df(read_table(spark, source_dir, "temperatures"))


def clean_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned city demographics."""
    return clean_demographics_df(read_table(spark, source_dir, "demographics"))
