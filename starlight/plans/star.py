"""Dimensions and fact of the arrivals star schema.

=====================  ==============================  =========================
table                  grain                           key
=====================  ==============================  =========================
visa                   distinct admission class        visa_type_key (dense)
immigration_arrdate    distinct decoded arrival date   id (dense), arrdate
country                distinct residence code         country_code
demographics           city, state, state code, race   id (dense)
immigration_fact       clean arrival record            none
=====================  ==============================  =========================

Dense keys run 1, 2, ... in ascending natural-key order with NULL last, so the
same input always yields the same keys however it is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlight.functions.dates import calendar_parts, sas_date
from starlight.operators.columns import rename_columns
from starlight.operators.keys import dense_ids
from starlight.operators.lookups import attach, bounded_broadcast
from starlight.plans.cleaning import (
    DEMOGRAPHICS_KEY,
    clean_arrivals_df,
    clean_demographics_df,
    clean_temperatures_df,
)
from starlight.session import read_table

# Fact columns renamed from the cleaned arrival records.
FACT_RENAMES = {"cicid": "record_id", "i94res": "country_residence_code", "i94addr": "state_code"}


def build_dim_visa(clean: DataFrame) -> DataFrame:
    """``visatype, visa_type_key``: one row per distinct class, NULL included."""
    return dense_ids(clean.select("visatype").distinct(), ["visatype"], "visa_type_key")


def arrival_dates(clean: DataFrame) -> DataFrame:
    """Distinct decoded arrival dates (NULL included) with their calendar parts;
    ``arrival_year`` is the calendar year, ``arrival_week`` the ISO week."""
    dates = clean.select(sas_date("arrdate").alias("arrdate")).distinct()
    parts = calendar_parts("arrdate")
    return dates.select(
        "arrdate",
        parts["day"].alias("arrival_day"),
        parts["iso_week"].alias("arrival_week"),
        parts["month"].alias("arrival_month"),
        parts["year"].alias("arrival_year"),
        parts["weekday"].alias("arrival_weekday"),
    )


def build_dim_arrival_date(clean: DataFrame) -> DataFrame:
    """The arrival dates with a dense ``id`` in date order, NULL last."""
    return dense_ids(arrival_dates(clean), ["arrdate"], "id")


def country_means(clean_temps: DataFrame) -> DataFrame:
    """``_country_key, average_temperature``: mean per trimmed upper-case name.

    Aggregated before any join, so only one row per country meets the codes.
    """
    return clean_temps.groupBy(F.upper(F.trim("Country")).alias("_country_key")).agg(
        F.avg("AverageTemperature").alias("average_temperature")
    )


def name_and_climate(
    codes_df: DataFrame, code_col: str, country_codes: DataFrame, clean_temps: DataFrame
) -> DataFrame:
    """Attach ``country_name`` (trailing spaces trimmed) and the country's mean
    temperature (names matched trimmed and upper-cased) to a table of codes."""
    names = country_codes.select("Code", F.rtrim("Name").alias("Name"))
    named = attach(codes_df, names, F.col(code_col), "Code", "Name", "country_name")
    # Both sides are one row per country; the planner sizes this join at run time.
    means = country_means(clean_temps)
    key = F.upper(F.trim(F.col("country_name")))
    return named.join(means, key == means["_country_key"], "left").drop("_country_key")


def build_dim_country(
    clean: DataFrame, clean_temps: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """``country_code, country_name, average_temperature`` per observed residence code."""
    codes = clean.select("i94res").distinct()
    out = name_and_climate(codes, "i94res", country_codes, clean_temps)
    return out.select(
        F.col("i94res").cast("int").alias("country_code"), "country_name", "average_temperature"
    )


def build_dim_demographics(clean_demo: DataFrame) -> DataFrame:
    """Cleaned demographics plus a dense ``id`` in natural-key order."""
    return dense_ids(clean_demo, list(DEMOGRAPHICS_KEY), "id")


def build_fact_arrivals(clean: DataFrame, dim_visa: DataFrame) -> DataFrame:
    """Cleaned records with renamed keys, ``visatype`` swapped for its key
    (NULL never matches) and ``arrdate`` decoded; ``depdate`` stays a count."""
    visa = bounded_broadcast(dim_visa.select(F.col("visatype").alias("_vt"), "visa_type_key"))
    fact = clean.join(visa, clean["visatype"] == visa["_vt"], "left").drop("visatype", "_vt")
    if "arrdate" in fact.columns:
        fact = fact.withColumn("arrdate", sas_date("arrdate"))
    return rename_columns(fact, {old: new for old, new in FACT_RENAMES.items() if old in fact.columns})


def dim_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visa dimension over cleaned arrivals."""
    return build_dim_visa(clean_arrivals_df(read_table(spark, source_dir, "arrivals")))


def dim_arrival_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival-date dimension over cleaned arrivals."""
    return build_dim_arrival_date(clean_arrivals_df(read_table(spark, source_dir, "arrivals")))


def dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country dimension: observed residence codes, names, mean temperatures."""
    return build_dim_country(
        clean_arrivals_df(read_table(spark, source_dir, "arrivals")),
        clean_temperatures_df(read_table(spark, source_dir, "temperatures")),
        read_table(spark, source_dir, "country_codes"),
    )


def dim_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demographics dimension over cleaned demographics."""
    return build_dim_demographics(clean_demographics_df(read_table(spark, source_dir, "demographics")))


def fact_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals fact over cleaned arrivals and the visa dimension."""
    clean = clean_arrivals_df(read_table(spark, source_dir, "arrivals"))
    return build_fact_arrivals(clean, build_dim_visa(clean))
