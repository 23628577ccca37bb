"""Profiling, filtering and reshaping jobs over the raw tables.

These are the building blocks applied directly to a source, as an analyst
explores it before cleaning: missing-value profiles, sparse columns, row
filters, deduplication, previews and reshapes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlight.functions.dates import calendar_parts, sas_date
from starlight.operators.cleaning import (
    dedup_by_key,
    dedup_rows,
    drop_empty_rows,
    drop_incomplete_rows,
    filter_year,
    impute_group_mean,
    require_columns,
)
from starlight.operators.keys import dense_ids
from starlight.operators.profiling import (
    drop_sparse_columns as drop_sparse,
    missing_profile as profile,
    sparse_columns as sparse,
    unpivot_as_text,
)
from starlight.plans.cleaning import (
    DEMOGRAPHICS_KEY,
    SPARSE_THRESHOLD,
    TEMPERATURE_KEY,
    TEMPERATURE_MEASURES,
)
from starlight.session import read_table

PREVIEW_ROWS = 20


def _arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "arrivals")


def missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing count and share of every arrivals column over all rows."""
    return profile(_arrivals(spark, source_dir))


def sparse_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals columns over half missing."""
    return sparse(_arrivals(spark, source_dir), SPARSE_THRESHOLD)


def drop_sparse_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports without the columns over half missing."""
    return drop_sparse(read_table(spark, source_dir, "airports"), SPARSE_THRESHOLD)


def us_airports_df(airports: DataFrame) -> DataFrame:
    return airports.where(F.col("iso_country") == F.lit("US"))


def us_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports in the United States, all columns (filter reaches the scan)."""
    return us_airports_df(read_table(spark, source_dir, "airports"))


def airports_missing_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing-value profile of the United States airports."""
    return profile(us_airports_df(read_table(spark, source_dir, "airports"))).select(
        "column_name", "missing_count", "missing_ratio"
    )


def unpivot_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airports wide to long: ``ident, column_name, value`` as text."""
    return unpivot_as_text(read_table(spark, source_dir, "airports"), ["ident"])


def drop_empty_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival records with at least one present column."""
    return drop_empty_rows(_arrivals(spark, source_dir))


def dedup_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival records without exact repeats."""
    return dedup_rows(_arrivals(spark, source_dir))


def require_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Temperature readings that carry both measures."""
    return require_columns(read_table(spark, source_dir, "temperatures"), TEMPERATURE_MEASURES)


def drop_incomplete_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demographics rows with no missing column."""
    return drop_incomplete_rows(read_table(spark, source_dir, "demographics"))


def dedup_by_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One temperature reading per date, city and country (smallest measures first)."""
    t = read_table(spark, source_dir, "temperatures")
    return dedup_by_key(t, TEMPERATURE_KEY, [c for c in t.columns if c not in TEMPERATURE_KEY])


def impute_temperature_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing temperatures filled with the mean of the same country and month."""
    return impute_group_mean(
        read_table(spark, source_dir, "temperatures"), "AverageTemperature", ["Country", "dt"]
    )


def latest_year_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Temperature readings of the latest calendar year present."""
    return filter_year(read_table(spark, source_dir, "temperatures"), "dt")


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (admission class, visa category) pairs."""
    return _arrivals(spark, source_dir).select("visatype", "i94visa").distinct()


def preview_rows(spark: SparkSession, source_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` arrival records ordered by every column, NULLs last.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n and a merge, so
    the sort never gathers the table.
    """
    a = _arrivals(spark, source_dir)
    return a.orderBy(*[F.col(c).asc_nulls_last() for c in a.columns]).limit(n)


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense, reproducible ids for distinct (city, state, state_code, race)."""
    keys = read_table(spark, source_dir, "demographics").select(*DEMOGRAPHICS_KEY).distinct()
    return dense_ids(keys, list(DEMOGRAPHICS_KEY), "id")


def sas_date_decode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct arrival or departure day count beside its date."""
    a = _arrivals(spark, source_dir)
    counts = a.select(F.col("arrdate").alias("day_count")).union(
        a.select(F.col("depdate").alias("day_count"))
    ).distinct()
    return counts.select("day_count", sas_date("day_count").alias("day_date"))


def calendar_parts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar parts of every distinct departure date."""
    d = (
        _arrivals(spark, source_dir)
        .select(sas_date("depdate").alias("dep_date"))
        .where(F.col("dep_date").isNotNull())
        .distinct()
    )
    parts = calendar_parts("dep_date")
    return d.select("dep_date", *[parts[k].alias(k) for k in
                                  ("day", "iso_week", "iso_week_year", "month", "year", "weekday")])
