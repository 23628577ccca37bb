"""The fact joined with all its dimensions, for analysts who would rather not join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starlight.operators.cleaning import dedup_by_key
from starlight.operators.lookups import bounded_broadcast
from starlight.plans.analysis import state_summary
from starlight.plans.warehouse import FACT_LAYOUT, build_warehouse
from starlight.session import fresh_folder
from starlight.sources.files import write_table


def _attach(rows: DataFrame, key: str, dimension: DataFrame, dimension_key: str, columns: dict[str, str]) -> DataFrame:
    """Add ``columns`` (new name: dimension column); a NULL or unknown key gives NULL, and no row is added."""
    side = dimension.where(F.col(dimension_key).isNotNull()).select(
        F.col(dimension_key).alias("_key"), *[F.col(old).alias(new) for new, old in columns.items()]
    )
    side = bounded_broadcast(dedup_by_key(side, ["_key"]))
    return rows.join(side, rows[key] == side["_key"], "left").drop("_key")


def _sized(rows: DataFrame, size: Observation) -> DataFrame:
    """``rows``, whose number and arrivals are in ``size`` once they have been written."""
    return rows.observe(size, F.count(F.lit(1)).alias("rows"), F.sum("count").alias("arrivals"))


def wide_rows(spark: SparkSession, warehouse_uri: str, fact_size: Observation) -> DataFrame:
    """Every fact row with its dimensions' columns, from the five stored tables."""
    tables = {name: spark.read.parquet(f"{warehouse_uri}/{name}") for name in ("visa", "country", "demographics")}
    dates = spark.read.parquet(f"{warehouse_uri}/immigration_arrdate")
    rows = spark.read.parquet(f"{warehouse_uri}/immigration_fact")
    rows = _sized(rows, fact_size)
    rows = _attach(rows, "visa_type_key", tables["visa"], "visa_type_key", {"visatype": "visatype"})
    parts = ("arrival_year", "arrival_month", "arrival_week", "arrival_weekday")
    rows = _attach(rows, "arrdate", dates, "arrdate", {p: p for p in parts})
    names = {"country_name": "country_name", "average_temperature": "average_temperature"}
    rows = _attach(rows, "country_residence_code", tables["country"], "country_code", names)
    people = {"state_population": "population", "state_foreign_born_share": "foreign_born_share"}
    rows = _attach(rows, "state_code", state_summary(tables["demographics"]), "state_code", people)
    return rows.drop("visa_type_key")


def write_wide_table(spark: SparkSession, warehouse_uri: str) -> DataFrame:
    """Write ``arrivals_wide`` beside the star, replacing an earlier one, and return it as read back.

    Rows are written as the fact's files are read, month by month, and neither moved nor sorted; the
    file month is in ``i94yr`` and ``i94mon``.  They are counted before and after the joins as they
    pass.  Raises when the joins have added or lost a row.
    """
    uri = f"{warehouse_uri}/arrivals_wide"
    fact, wide = Observation(), Observation()
    write_table(_sized(wide_rows(spark, warehouse_uri, fact), wide).drop(*FACT_LAYOUT), uri)
    if wide.get != fact.get:
        raise RuntimeError(f"the wide table has {wide.get}, the fact {fact.get}")
    return spark.read.parquet(uri)


def arrivals_wide_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse and its wide table."""
    uri = fresh_folder(spark, "warehouse")
    build_warehouse(spark, source_dir, uri)
    return write_wide_table(spark, uri)
