"""Answers kept ready for dashboards, from the stored star alone.

* :func:`refresh_answers` keeps one table per question: arrivals by month, by date, by port and
  mode, by age band and admission class, and by residence country beside its temperature.  Sums
  for each file month are stored too, so a refresh reads the fact rows of changed months only.
* :data:`CUBE_QUERY` asks the star's views in SQL for arrivals by month, admission class and
  residence country with every subtotal.

"arrivals" is the sum of the fact's ``count``; NULL adds nothing.  Missing values are groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlight.operators.lookups import bounded_broadcast
from starlight.operators.quality import union_all
from starlight.plans.analysis import AGE_BAND_WIDTH, arrivals_sum
from starlight.plans.warehouse import load_arrivals_star, read_sources, register_views, with_dropped_columns
from starlight.session import fresh_folder
from starlight.sources.files import read_table_or_none, write_table

#: The columns that each question is answered by.
QUESTIONS = {
    "month": ["arrival_year", "arrival_month"],
    "date": ["arrdate"],
    "port_mode": ["port", "mode"],
    "age_visa": ["age_band", "visatype"],
    "origin_climate": ["country_code"],
}
#: Groups of the stored sums: months follow from dates, and classes are known by their key.
PARTIAL_GROUPS = {
    "date": ["arrdate"],
    "port_mode": ["port", "mode"],
    "age_visa": ["age_band", "visa_type_key"],
    "origin_climate": ["country_code"],
}
ANSWER_COLUMNS = (
    "question string, arrival_year int, arrival_month int, arrdate date, port string, mode int, age_band int, "
    "visatype string, country_code int, average_temperature double, arrivals bigint"
)


def _whole_number(column: str) -> F.Column:
    return F.floor(F.nullif(F.col(column), F.lit(float("nan")))).cast("int")


def partial_sums(fact: DataFrame) -> DataFrame:
    """``question``, the columns of :data:`PARTIAL_GROUPS` and ``arrivals`` per file month, in one scan."""
    width = F.lit(AGE_BAND_WIDTH)
    age = F.nullif(F.col("i94bir"), F.lit(float("nan")))
    rows = with_dropped_columns(fact).select(
        "file_month",
        "arrdate",
        F.col("i94port").alias("port"),
        _whole_number("i94mode").alias("mode"),
        (F.floor(age / width) * width).cast("int").alias("age_band"),
        "visa_type_key",
        _whole_number("country_residence_code").alias("country_code"),
        "count",
    )
    columns = [c for group in PARTIAL_GROUPS.values() for c in group]
    sets = [["file_month", *group] for group in PARTIAL_GROUPS.values()]
    question = F.coalesce(*[F.when(F.grouping(g[0]) == 0, F.lit(name)) for name, g in PARTIAL_GROUPS.items()])
    return rows.groupingSets(sets, "file_month", *columns).agg(question.alias("question"), arrivals_sum())


def refresh_answers(
    spark: SparkSession, warehouse_uri: str, answers_uri: str, months: Sequence[int] | None = None
) -> None:
    """Bring the answer tables under ``answers_uri`` up to date with the star.

    ``months`` are the file months loaded since the last refresh; without them, or at the first
    refresh, all months are read.  The answer tables are replaced, so refreshing twice changes nothing.
    """
    fact = spark.read.parquet(f"{warehouse_uri}/immigration_fact")
    sums_uri = f"{answers_uri}/monthly_sums"
    if months is None or read_table_or_none(spark, sums_uri) is None:
        write_table(partial_sums(fact), sums_uri, partition_by=["file_month"])
    else:
        for month in months:
            sums = partial_sums(fact.where(F.col("file_month") == month)).drop("file_month")
            write_table(sums, f"{sums_uri}/file_month={month}")
    sums = spark.read.parquet(sums_uri)
    for question, columns in QUESTIONS.items():
        write_table(_answer(spark, sums, question, columns, warehouse_uri), f"{answers_uri}/{question}")


def _answer(spark: SparkSession, sums: DataFrame, question: str, columns: list[str], warehouse_uri: str) -> DataFrame:
    rows = sums.where(F.col("question") == ("date" if question == "month" else question))
    if question == "month":
        rows = rows.withColumns({"arrival_year": F.year("arrdate"), "arrival_month": F.month("arrdate")})
    if question == "age_visa":
        visa = bounded_broadcast(spark.read.parquet(f"{warehouse_uri}/visa"))
        rows = rows.join(visa, "visa_type_key", "left")
    answer = rows.groupBy(*columns).agg(arrivals_sum("arrivals"))
    if question == "origin_climate":
        country = spark.read.parquet(f"{warehouse_uri}/country").where("country_code is not null")
        climate = country.groupBy("country_code").agg(F.max("average_temperature").alias("average_temperature"))
        answer = answer.join(climate, "country_code", "left")
    return answer


def answers(spark: SparkSession, answers_uri: str) -> DataFrame:
    """All answer tables as one, with NULL in columns that a question does not have."""
    wanted = spark.createDataFrame([], ANSWER_COLUMNS).schema
    tables = []
    for question in QUESTIONS:
        table = spark.read.parquet(f"{answers_uri}/{question}").withColumn("question", F.lit(question))
        columns = [F.col(f.name) if f.name in table.columns else F.lit(None) for f in wanted]
        tables.append(table.select(*[c.cast(f.dataType).alias(f.name) for c, f in zip(columns, wanted)]))
    return union_all(tables)


# The fact is summed by its keys first, so that subtotals are made from few rows.
CUBE_QUERY = """
WITH keyed AS (
    SELECT arrdate, visa_type_key, try_cast(country_residence_code AS INT) AS country_code,
           coalesce(sum(`count`), 0) AS arrivals
    FROM immigration_fact
    GROUP BY ALL
), named AS (
    SELECT year(arrdate) AS arrival_year, month(arrdate) AS arrival_month, visatype, country_code, arrivals
    FROM keyed LEFT JOIN visa ON keyed.visa_type_key = visa.visa_type_key
), cube AS (
    SELECT grouping(arrival_month) = 1 AS all_months, grouping(visatype) = 1 AS all_visas,
           grouping(country_code) = 1 AS all_countries,
           arrival_year, arrival_month, visatype, country_code, CAST(sum(arrivals) AS BIGINT) AS arrivals
    FROM named
    GROUP BY CUBE ((arrival_year, arrival_month), visatype, country_code)
), names AS (
    SELECT country_code, min(country_name) AS country_name FROM country GROUP BY country_code
)
SELECT all_months, all_visas, all_countries, arrival_year, arrival_month, visatype, cube.country_code,
       country_name, arrivals
FROM cube LEFT JOIN names ON cube.country_code = names.country_code
"""


# -- jobs ----------------------------------------------------------------------------

def _load_star(spark: SparkSession, source_dir: str) -> str:
    uri = fresh_folder(spark, "warehouse")
    sources = read_sources(spark, source_dir)
    load_arrivals_star(spark, sources.arrivals, sources.temperatures, sources.country_codes, uri)
    return uri


def arrivals_olap_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star, then ask its tables for arrivals by month, class and country with all subtotals."""
    register_views(spark, _load_star(spark, source_dir))
    return spark.sql(CUBE_QUERY)


def dashboard_tables_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star, store the answers to the dashboard's questions and return them."""
    warehouse_uri, answers_uri = _load_star(spark, source_dir), fresh_folder(spark, "answers")
    refresh_answers(spark, warehouse_uri, answers_uri)
    return answers(spark, answers_uri)
