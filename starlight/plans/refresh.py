"""Monthly refresh of the arrivals warehouse.

Each load takes one monthly batch of raw records and

1. cleans it like a full build, but with the column set pinned at the first
   load or full build (stored in ``load_columns``), so every month has the
   same fact schema;
2. appends visa types and arrival dates not seen before, keyed above the
   current largest key in ascending order (NULL last), and residence codes not
   seen before with their names and mean temperatures; existing rows and keys
   never change (the month each visa type arrived is kept in ``visa_loads``);
3. replaces all fact rows of that file month, also when a corrected batch has
   fewer years or no rows, taking keys from the visa table as written.

Dimensions are written before the fact, and every step is idempotent, so a load
that stopped part-way is simply run again; reloading a month changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlight.operators.keys import keys_after
from starlight.plans.cleaning import (
    arrival_columns_to_drop,
    clean_arrivals_df,
    clean_temperatures_df,
)
from starlight.plans.star import arrival_dates, build_dim_country, build_fact_arrivals
from starlight.plans.warehouse import (
    DATE_LAYOUT,
    read_fact,
    run_concurrently,
    staged_clean,
    with_file_layout,
    write_load_columns,
)
from starlight.session import fresh_folder, read_table, work_root
from starlight.sources.files import read_table_or_none, write_table


def pinned_columns(spark: SparkSession, batch: DataFrame, warehouse_uri: str) -> list[str]:
    """The arrival columns chosen at the first load (chosen now if this is it)."""
    uri = f"{warehouse_uri}/load_columns"
    if read_table_or_none(spark, uri) is None:
        dropped = set(arrival_columns_to_drop(batch)[0])
        write_load_columns(spark, warehouse_uri, [c for c in batch.columns if c not in dropped])
    stored = spark.read.parquet(uri)
    return [r["column_name"] for r in stored.orderBy("position").collect()]


def _max_key(existing: DataFrame | None, key: str) -> int:
    if existing is None:
        return 0
    return existing.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]


def _unseen(candidates: DataFrame, existing: DataFrame | None, column: str) -> DataFrame:
    if existing is None:
        return candidates
    return candidates.join(
        existing.select(F.col(column).alias("_seen")),
        candidates[column].eqNullSafe(F.col("_seen")),
        "left_anti",
    )


def append_new_visa_types(
    spark: SparkSession, clean: DataFrame, warehouse_uri: str, month: int
) -> None:
    """Key visa types not seen before above the current largest key.

    The month of the load is recorded in ``visa_loads`` first; a load that
    stops between the two writes and runs again records the month twice,
    which :func:`visa_usage` reads as one.
    """
    uri = f"{warehouse_uri}/visa"
    existing = read_table_or_none(spark, uri)
    new = _unseen(clean.select("visatype").distinct(), existing, "visatype")
    if new.isEmpty():
        return
    keyed = keys_after(new, ["visatype"], _max_key(existing, "visa_type_key"), "visa_type_key")
    write_table(new.withColumn("first_month", F.lit(month)), f"{warehouse_uri}/visa_loads", mode="append")
    write_table(keyed, uri, mode="append")


def append_new_dates(spark: SparkSession, clean: DataFrame, warehouse_uri: str) -> None:
    uri = f"{warehouse_uri}/immigration_arrdate"
    existing = read_table_or_none(spark, uri)
    dates = arrival_dates(clean)
    new = _unseen(dates, existing, "arrdate")
    if new.isEmpty():
        return
    keyed = keys_after(new, ["arrdate"], _max_key(existing, "id"), "id")
    write_table(keyed, uri, partition_by=DATE_LAYOUT, mode="append")


def append_new_countries(
    spark: SparkSession,
    clean: DataFrame,
    warehouse_uri: str,
    clean_temps: DataFrame,
    country_codes: DataFrame,
) -> None:
    uri = f"{warehouse_uri}/country"
    existing = read_table_or_none(spark, uri)
    codes = clean.select(F.col("i94res").cast("int").alias("country_code")).distinct()
    new_codes = _unseen(codes, existing, "country_code")
    if new_codes.isEmpty():
        return
    new = clean.join(new_codes, clean["i94res"].cast("int").eqNullSafe(new_codes["country_code"]), "left_semi")
    rows = build_dim_country(new, clean_temps, country_codes)
    write_table(rows, uri, mode="append")


def load_month(
    spark: SparkSession,
    batch: DataFrame,
    warehouse_uri: str,
    month: int,
    clean_temps: DataFrame | None = None,
    country_codes: DataFrame | None = None,
    year: int | None = None,
) -> None:
    """Load one monthly batch into the warehouse (idempotent).

    ``batch`` has all records of file month ``month``: those of ``year``, or of
    every year if it is None.  They take the place of the same month's fact rows.
    With cleaned temperatures and ``country_codes`` the country dimension is
    kept current too.
    """
    cols = pinned_columns(spark, batch, warehouse_uri)
    clean = staged_clean(spark, clean_arrivals_df(batch, keep_columns=cols), warehouse_uri)
    steps = [lambda: append_new_visa_types(spark, clean, warehouse_uri, month)]
    # A dimension whose source column was dropped as sparse has nothing to add.
    if "arrdate" in clean.columns:
        steps.append(lambda: append_new_dates(spark, clean, warehouse_uri))
    if clean_temps is not None and country_codes is not None and "i94res" in clean.columns:
        steps.append(lambda: append_new_countries(spark, clean, warehouse_uri, clean_temps, country_codes))
    run_concurrently(*steps)  # independent dimensions, then the fact
    visa = read_table_or_none(spark, f"{warehouse_uri}/visa")
    if visa is None:  # nothing was ever loaded, and this batch is empty
        return
    fact = with_file_layout(build_fact_arrivals(clean, visa.select("visatype", "visa_type_key"))).drop("file_month")
    month_uri = f"{warehouse_uri}/immigration_fact/file_month={month}"
    if year is None:
        write_table(fact, month_uri, partition_by=["file_year"])
    else:
        write_table(fact.drop("file_year"), f"{month_uri}/file_year={year}")


def visa_usage(spark: SparkSession, warehouse_uri: str) -> DataFrame:
    """``visatype, visa_type_key, first_month, fact_rows`` of the visa table;
    ``first_month`` is NULL for types that came with a full build."""
    visa = read_table_or_none(spark, f"{warehouse_uri}/visa")
    if visa is None:
        visa = spark.createDataFrame([], "visatype string, visa_type_key bigint")
    loads = read_table_or_none(spark, f"{warehouse_uri}/visa_loads")
    if loads is None:
        loads = spark.createDataFrame([], "visatype string, first_month int")
    first = loads.groupBy(F.col("visatype").alias("_vt")).agg(F.min("first_month").alias("first_month"))
    visa = visa.join(first, visa["visatype"].eqNullSafe(first["_vt"]), "left").drop("_vt")
    fact = read_fact(spark, warehouse_uri)
    if fact is None:
        fact = spark.createDataFrame([], "visa_type_key bigint")
    used = fact.groupBy("visa_type_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("fact_rows")
    )
    return visa.join(used, "visa_type_key", "left").select(
        "visatype",
        "visa_type_key",
        F.col("first_month").cast("int").alias("first_month"),
        F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
    )


def refresh_by_month(
    spark: SparkSession,
    arrivals: DataFrame,
    warehouse_uri: str,
    months: list[int],
    temperatures: DataFrame | None = None,
    country_codes: DataFrame | None = None,
) -> DataFrame:
    """Load each listed file month of ``arrivals`` in turn; return visa usage.

    The months are first dealt into folders of their own, so that every load reads only its rows.
    """
    wanted = arrivals.where(F.col("i94mon").isin([float(m) for m in months]))
    path = fresh_folder(spark, "months")
    write_table(wanted.withColumn("_month", F.col("i94mon").cast("int")), path, partition_by=["_month"])
    schema = T.StructType([*wanted.schema, T.StructField("_month", T.IntegerType())])
    by_month = spark.read.schema(schema).parquet(path)
    clean_temps = None
    if temperatures is not None:
        # Cleaned once for the whole run; every load looks up new countries in it.
        work_root(spark)
        clean_temps = clean_temperatures_df(temperatures).select("Country", "AverageTemperature").checkpoint()
    for m in months:
        batch = by_month.where(F.col("_month") == m).drop("_month")
        load_month(spark, batch, warehouse_uri, m, clean_temps, country_codes)
    return visa_usage(spark, warehouse_uri)


def arrivals_month_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load months 1-12 into an empty warehouse, then month 12 again."""
    months = list(range(1, 13)) + [12]
    return refresh_by_month(
        spark,
        read_table(spark, source_dir, "arrivals"),
        fresh_folder(spark, "refresh"),
        months,
        read_table(spark, source_dir, "temperatures"),
        read_table(spark, source_dir, "country_codes"),
    )
