"""Loading the arrivals star schema into Parquet tables.

Write order matters: the visa dimension is written before the fact, and the
fact takes its keys from the visa table as written, so ids in the fact always
match ids on storage.  The dimensions hold distinct values, which repeated records
do not change, so one reading of the source finds those of all three; only the fact is
cleaned of repeats, and only records that may have a copy move between tasks for that.

Tables written under ``warehouse_uri``:

* ``visa``                 -- admission classes and dense keys
* ``immigration_arrdate``  -- arrival dates, laid out by year, month and week
* ``country``              -- residence codes, names, mean temperatures
* ``immigration_fact``     -- the cleaned records, laid out by file year and month
* ``demographics``         -- cleaned city demographics with dense ids
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlight.functions.dates import EPOCH, sas_date
from starlight.operators.cleaning import dedup_in_place
from starlight.operators.keys import distinct_by_column
from starlight.operators.lookups import bounded_broadcast
from starlight.operators.quality import (
    absent_keys,
    key_violations,
    raise_on_failure,
    union_all,
)
from starlight.plans.cleaning import (
    TEMPERATURE_KEY,
    TEMPERATURE_MEASURES,
    clean_demographics_df,
    clean_temperatures_df,
    filled_arrivals_df,
)
from starlight.plans.star import (
    FACT_RENAMES,
    build_dim_arrival_date,
    build_dim_country,
    build_dim_demographics,
    build_dim_visa,
    build_fact_arrivals,
)
from starlight.session import fresh_folder, read_table
from starlight.sources.files import read_table_or_none, write_table
from starlight.sources.schemas import ARRIVALS

DATE_LAYOUT = ["arrival_year", "arrival_month", "arrival_week"]
# The fact is laid out by the month and year of the file a record came from.
FACT_LAYOUT = ["file_month", "file_year"]
STAR_TABLES = ["visa", "immigration_arrdate", "country", "immigration_fact"]


WAREHOUSE_TABLES = ["immigration_fact", "immigration_arrdate", "country", "visa", "demographics"]


class Sources(NamedTuple):
    """The raw tables that a warehouse is built from."""

    arrivals: DataFrame
    temperatures: DataFrame
    demographics: DataFrame
    country_codes: DataFrame


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(*(read_table(spark, source_dir, name) for name in Sources._fields))


def register_views(spark: SparkSession, warehouse_uri: str) -> list[str]:
    """Name the written tables as session views, so the star can be queried in
    SQL (``spark.sql("SELECT ... FROM immigration_fact JOIN visa USING ...")``).
    Returns the names registered; tables not written yet are skipped."""
    names = []
    for t in WAREHOUSE_TABLES:
        uri = f"{warehouse_uri}/{t}"
        df = read_table_or_none(spark, uri)
        if df is not None:
            if t == "immigration_fact":
                df = with_dropped_columns(df.drop(*FACT_LAYOUT))
            df.createOrReplaceTempView(t)
            names.append(t)
    return names


def run_concurrently(*steps: Callable[[], object]) -> list[object]:
    """Run independent steps as concurrent Spark jobs and wait for all of them;
    the first failure is raised."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def write_load_columns(spark: SparkSession, warehouse_uri: str, columns: list[str]) -> None:
    """Record the cleaned arrival columns the fact was built from, so later
    monthly loads keep the same fact schema."""
    pos = spark.createDataFrame(list(enumerate(columns)), "position int, column_name string")
    write_table(pos.coalesce(1), f"{warehouse_uri}/load_columns")


def with_file_layout(fact: DataFrame) -> DataFrame:
    """Add integer file year and month columns used to lay out the fact."""
    return fact.withColumns(
        {"file_year": F.col("i94yr").try_cast("int"), "file_month": F.col("i94mon").try_cast("int")}
    )


def read_fact(spark: SparkSession, warehouse_uri: str) -> DataFrame | None:
    """The fact as written, without its layout columns (None before the first load)."""
    fact = read_table_or_none(spark, f"{warehouse_uri}/immigration_fact")
    return None if fact is None else fact.drop(*FACT_LAYOUT)


def with_dropped_columns(fact: DataFrame) -> DataFrame:
    """The fact with the columns that cleaning dropped as sparse, all NULL."""
    types = {FACT_RENAMES.get(f.name, f.name): f.dataType for f in ARRIVALS if f.name != "visatype"}
    types["arrdate"] = T.DateType()
    return fact.withColumns({n: F.lit(None).cast(kind) for n, kind in types.items() if n not in fact.columns})


def clean_records(spark: SparkSession, warehouse_uri: str) -> DataFrame:
    """The cleaned arrival records as the star holds them, under their source names.

    Analyses that take cleaned arrivals (``plans.analysis``) give the same rows from these as
    from the raw table.  Arrival dates are day counts again; columns dropped as sparse are NULL.
    """
    names = {new: old for old, new in FACT_RENAMES.items()}
    fact = read_fact(spark, warehouse_uri)
    visa = bounded_broadcast(spark.read.parquet(f"{warehouse_uri}/visa"))
    records = fact.join(visa, "visa_type_key", "left").drop("visa_type_key").withColumnsRenamed(names)
    if "arrdate" in records.columns:
        records = records.withColumn("arrdate", F.datediff("arrdate", F.lit(EPOCH).cast("date")).cast("double"))
    dropped = [f for f in ARRIVALS if f.name not in records.columns]
    return records.withColumns({f.name: F.lit(None).cast(f.dataType) for f in dropped})


def staged_clean(spark: SparkSession, clean: DataFrame, warehouse_uri: str) -> DataFrame:
    """Store the cleaned records of one load on shared storage and read them back."""
    uri = f"{warehouse_uri}/staged_arrivals"
    write_table(clean, uri)
    return spark.read.parquet(uri)


def _written_rows(spark: SparkSession, uri: str, name: str) -> DataFrame:
    table = read_table_or_none(spark, uri)
    if table is None:  # a table laid out in partitions has no files when it has no rows
        return spark.createDataFrame([(name, 0)], "table_name string, row_count bigint")
    return table.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count"
    )


def load_arrivals_star(
    spark: SparkSession,
    arrivals: DataFrame,
    temperatures: DataFrame,
    country_codes: DataFrame,
    warehouse_uri: str,
) -> tuple[DataFrame, int]:
    """Clean one batch of arrivals and write visa, date, country and fact tables.

    Returns ``(table_name, row_count)`` of the tables as written, and the
    number of cleaned arrival rows.
    """
    filled, rows = filled_arrivals_df(arrivals)
    write_load_columns(spark, warehouse_uri, filled.columns)
    # A country's mean needs no positions, which only decide between readings of equal measures.
    readings = clean_temperatures_df(temperatures.select(*TEMPERATURE_KEY, *TEMPERATURE_MEASURES))
    # The middle of an arrival day stands for every count within it; a count of exactly 0 is no day.
    day = F.datediff(sas_date("arrdate"), F.lit(EPOCH)) + 0.5
    classes, days, residences = distinct_by_column(
        filled.withColumn("arrdate", day), ["visatype", "arrdate", "i94res"]
    )
    # The three dimensions are independent: write them as concurrent jobs.
    run_concurrently(
        lambda: write_table(build_dim_visa(classes), f"{warehouse_uri}/visa"),
        lambda: write_table(
            build_dim_arrival_date(days), f"{warehouse_uri}/immigration_arrdate", partition_by=DATE_LAYOUT
        ),
        lambda: write_table(build_dim_country(residences, readings, country_codes), f"{warehouse_uri}/country"),
    )
    # The fact comes last, keyed from the visa table as written.
    visa_written = spark.read.parquet(f"{warehouse_uri}/visa")
    cleaned = Observation()
    clean = dedup_in_place(filled, rows).observe(cleaned, F.count(F.lit(1)).alias("rows"))
    fact = with_file_layout(build_fact_arrivals(clean, visa_written))
    write_table(fact, f"{warehouse_uri}/immigration_fact", partition_by=FACT_LAYOUT, rebalance=False)
    report = union_all(_written_rows(spark, f"{warehouse_uri}/{t}", t) for t in STAR_TABLES)
    return report, cleaned.get["rows"]


def load_demographics_dimension(
    spark: SparkSession, demographics: DataFrame, warehouse_uri: str
) -> tuple[DataFrame, int]:
    """Clean demographics and write the ``demographics`` dimension.

    Returns the table as read back and the number of cleaned rows.
    """
    clean = clean_demographics_df(demographics)
    write_table(build_dim_demographics(clean), f"{warehouse_uri}/demographics")
    clean_rows = clean.count()
    return spark.read.parquet(f"{warehouse_uri}/demographics"), clean_rows


def build_warehouse(
    spark: SparkSession, source_dir: str, warehouse_uri: str, fail_on_error: bool = True
) -> tuple[DataFrame, int, int]:
    """:func:`build_tables` from the Parquet tables in ``source_dir``."""
    return build_tables(spark, read_sources(spark, source_dir), warehouse_uri, fail_on_error)


def build_tables(
    spark: SparkSession, sources: Sources, warehouse_uri: str, fail_on_error: bool = True
) -> tuple[DataFrame, int, int]:
    """Build all five tables, check the loads, write the report, fail on a failed check.

    The report has one row per table: ``table_name, row_count, passed``;
    ``passed`` requires rows, and for the fact and demographics also the row
    count of the cleaned source.  Returns the report and the cleaned arrival
    and demographics row counts.
    """
    (star, clean_arrival_rows), (_, clean_demo_rows) = run_concurrently(
        lambda: load_arrivals_star(
            spark, sources.arrivals, sources.temperatures, sources.country_codes, warehouse_uri
        ),
        lambda: load_demographics_dimension(spark, sources.demographics, warehouse_uri),
    )
    counts = star.unionByName(_written_rows(spark, f"{warehouse_uri}/demographics", "demographics"))
    expected = F.when(F.col("table_name") == "immigration_fact", F.lit(clean_arrival_rows)).when(
        F.col("table_name") == "demographics", F.lit(clean_demo_rows)
    )
    report = counts.withColumn(
        "passed",
        (F.col("row_count") > 0) & F.coalesce(F.col("row_count") == expected, F.lit(True)),
    )
    write_table(report.coalesce(1), f"{warehouse_uri}/load_report")
    report = spark.read.parquet(f"{warehouse_uri}/load_report")
    if fail_on_error:
        raise_on_failure(report, "warehouse load")
    return report, clean_arrival_rows, clean_demo_rows


def quality_report(spark: SparkSession, warehouse_uri: str, clean_arrival_rows: int, clean_demo_rows: int) -> DataFrame:
    """``check_name, table_name, observed, expected, passed`` over a built warehouse."""
    tables = {
        "immigration_fact": read_fact(spark, warehouse_uri),
        "immigration_arrdate": spark.read.parquet(f"{warehouse_uri}/immigration_arrdate"),
        "country": spark.read.parquet(f"{warehouse_uri}/country"),
        "visa": spark.read.parquet(f"{warehouse_uri}/visa"),
        "demographics": spark.read.parquet(f"{warehouse_uri}/demographics"),
    }

    def row(check: str, table: str, observed: DataFrame, expected) -> DataFrame:
        exp = F.lit(expected).cast("bigint")
        ok = F.col("observed") > 0 if expected is None else F.col("observed") == exp
        return observed.select(
            F.lit(check).alias("check_name"),
            F.lit(table).alias("table_name"),
            F.col("observed").cast("bigint").alias("observed"),
            exp.alias("expected"),
            ok.alias("passed"),
        )

    def rows_of(df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("observed"))

    checks = [row("not_empty", name, rows_of(df), None) for name, df in tables.items()]
    checks += [
        row("count_parity", "immigration_fact", rows_of(tables["immigration_fact"]), clean_arrival_rows),
        row("count_parity", "demographics", rows_of(tables["demographics"]), clean_demo_rows),
    ]
    for table, key in [
        ("visa", "visa_type_key"),
        ("immigration_arrdate", "id"),
        ("country", "country_code"),
        ("demographics", "id"),
    ]:
        # The country dimension holds one row for residence codes that are missing.
        v = key_violations(tables[table], [key], null_is_key=table == "country").select(
            (F.col("null_keys") + F.col("repeated_rows")).alias("observed")
        )
        checks.append(row("unique_key", table, v, 0))
    checks += [
        row("foreign_key", "immigration_fact.visa_type_key",
            absent_keys(tables["immigration_fact"], "visa_type_key", tables["visa"], "visa_type_key"), 0),
        row("foreign_key", "immigration_fact.arrdate",
            absent_keys(tables["immigration_fact"], "arrdate", tables["immigration_arrdate"], "arrdate"), 0),
    ]
    return union_all(checks)


# The fact is counted by its keys first, so the dimensions meet one row for each pair of keys.
COUNTRY_CLASS_QUERY = """
SELECT f.country_code, c.country_name, v.visatype, f.records
FROM (
    SELECT try_cast(country_residence_code AS INT) AS country_code, visa_type_key, count(*) AS records
    FROM immigration_fact
    GROUP BY ALL
) f
LEFT JOIN country c ON f.country_code = c.country_code
LEFT JOIN visa v ON f.visa_type_key = v.visa_type_key
"""


# -- jobs ----------------------------------------------------------------------------

def arrivals_star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write visa, date, country and fact tables from one batch of arrivals."""
    report, _ = load_arrivals_star(
        spark,
        read_table(spark, source_dir, "arrivals"),
        read_table(spark, source_dir, "temperatures"),
        read_table(spark, source_dir, "country_codes"),
        fresh_folder(spark, "warehouse"),
    )
    return report


def demographics_dimension_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the demographics dimension and return it as read back."""
    table, _ = load_demographics_dimension(
        spark, read_table(spark, source_dir, "demographics"), fresh_folder(spark, "warehouse")
    )
    return table


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the whole star schema and return the load report."""
    report, _, _ = build_warehouse(spark, source_dir, fresh_folder(spark, "warehouse"))
    return report


def warehouse_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, then check emptiness, parity, keys and references."""
    uri = fresh_folder(spark, "warehouse")
    _, arrival_rows, demo_rows = build_warehouse(spark, source_dir, uri)
    return quality_report(spark, uri, arrival_rows, demo_rows)


def star_records_by_country_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, then count records by residence country and class of admission in SQL
    over its tables."""
    uri = fresh_folder(spark, "warehouse")
    build_warehouse(spark, source_dir, uri)
    register_views(spark, uri)
    return spark.sql(COUNTRY_CLASS_QUERY)
