"""What happened to the source rows, and whether a delivery looks like the one before.

* :func:`audit_sources` accounts for every raw row of the warehouse's sources: kept, or left out
  because it is incomplete or repeats another.  Rows left out are stored for inspection.
* :func:`file_drift` compares each monthly arrivals file with the one before, column by column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starlight.functions.missing import is_missing
from starlight.operators.cleaning import PLACE, bring_together
from starlight.operators.profiling import sparse_column_names
from starlight.operators.quality import union_all
from starlight.plans.cleaning import (
    DEMOGRAPHICS_KEY,
    SPARSE_THRESHOLD,
    TEMPERATURE_KEY,
    TEMPERATURE_MEASURES,
    arrival_columns_to_drop,
)
from starlight.plans.staging import is_staged
from starlight.session import fresh_folder, read_table
from starlight.sources.files import write_table

OUTCOMES = ("incomplete", "repeated", "kept")


def _any(conditions: Sequence[Column]) -> Column:
    result = F.lit(False)
    for c in conditions:
        result = result | c
    return result


def row_outcomes(raw: DataFrame, complete: Column, key: Sequence[Column], order: Sequence[str]) -> DataFrame:
    """The distinct rows of ``raw`` with an ``outcome`` and in how many ``copies`` it met them.

    Of the ``complete`` rows with an equal ``key`` the smallest by ``order``, NULLs last, is kept, once.
    Repeated rows are counted before the keys are compared, so a row with very many copies is one.
    """
    rows = bring_together(raw, key).groupBy(PLACE, *raw.columns).agg(F.count("*").alias("_n"))
    rows = rows.withColumn("_complete", complete)
    smallest = Window.partitionBy(PLACE, "_complete", *key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    kept = F.col("_complete") & (F.row_number().over(smallest) == 1)
    rows = rows.withColumn("_kept", kept)
    one = F.struct(F.lit("kept").alias("outcome"), F.lit(1).cast("bigint").alias("copies"))
    rest = F.struct(F.lit("repeated").alias("outcome"), (F.col("_n") - F.col("_kept").cast("int")).alias("copies"))
    gone = F.struct(F.lit("incomplete").alias("outcome"), F.col("_n").alias("copies"))
    met = F.when(~F.col("_complete"), F.array(gone)).when(F.col("_kept"), F.array(one, rest)).otherwise(F.array(rest))
    return rows.select(*raw.columns, F.explode(met).alias("_met")).select(*raw.columns, "_met.*").where("copies > 0")


def arrival_outcomes(raw: DataFrame) -> DataFrame:
    """:func:`row_outcomes` of arrival records, as their cleaning treats them."""
    dropped, _ = arrival_columns_to_drop(raw)
    left = [c for c in raw.columns if c not in dropped]
    return row_outcomes(raw, _any([~is_missing(raw, c) for c in left]), [F.col(c) for c in left], dropped or left[:1])


def temperature_outcomes(raw: DataFrame) -> DataFrame:
    """:func:`row_outcomes` of temperature readings."""
    complete = ~_any([is_missing(raw, c) for c in TEMPERATURE_MEASURES])
    key = [F.upper("Country") if c == "Country" else F.col(c) for c in TEMPERATURE_KEY]
    return row_outcomes(raw, complete, key, [c for c in raw.columns if c not in TEMPERATURE_KEY])


def demographics_outcomes(raw: DataFrame) -> DataFrame:
    """:func:`row_outcomes` of city demographics."""
    dropped = sparse_column_names(raw, SPARSE_THRESHOLD)
    left = [c for c in raw.columns if c not in dropped]
    key = [c for c in DEMOGRAPHICS_KEY if c in left]
    complete = ~_any([is_missing(raw, c) for c in left])
    return row_outcomes(raw, complete, [F.col(c) for c in key], [c for c in left if c not in key] + dropped)


def audit_sources(
    spark: SparkSession, arrivals: DataFrame, temperatures: DataFrame, demographics: DataFrame, audit_uri: str
) -> DataFrame:
    """``table_name, outcome, row_count`` for every source and outcome, 0 included.

    The rows left out are written to ``<audit_uri>/<table_name>``, each as often as it was left out,
    with its outcome.
    """
    reports = []
    for name, rows in {
        "arrivals": arrival_outcomes(arrivals),
        "temperatures": temperature_outcomes(temperatures),
        "demographics": demographics_outcomes(demographics),
    }.items():
        kept = Observation()
        counted = rows.observe(kept, F.sum(F.when(F.col("outcome") == "kept", F.col("copies"))).alias("n"))
        left_out = counted.where("outcome <> 'kept'").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        write_table(left_out.drop("copies", "_copy"), f"{audit_uri}/{name}")
        stored = spark.read.parquet(f"{audit_uri}/{name}").groupBy("outcome").agg(F.count("*").alias("n"))
        found = {"kept": kept.get["n"] or 0, **{r["outcome"]: r["n"] for r in stored.collect()}}
        reports += [(name, outcome, found.get(outcome, 0)) for outcome in OUTCOMES]
    return spark.createDataFrame(reports, "table_name string, outcome string, row_count bigint")


def source_rows_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account for every raw row of arrivals, temperatures and demographics."""
    tables = [read_table(spark, source_dir, name) for name in ("arrivals", "temperatures", "demographics")]
    return audit_sources(spark, *tables, fresh_folder(spark, "audit"))


# -- drift between monthly files -------------------------------------------------------

FILE = ("i94yr", "i94mon")


def file_drift(arrivals: DataFrame) -> DataFrame:
    """``i94yr, i94mon, column_name, missing_share, sparse, previous_missing_share, value_shift``.

    One row per monthly file and column.  ``value_shift`` is the share of rows whose value would have
    to change to turn one file's values into those of the file before: 0 for equal shares, 1 when no
    value is in both.  Missing counts as one value.

    The shares of both files add up to 1, so it is what the file's values have gained.  A value's files
    are looked at in order, so that no table of values is joined with another.
    """
    rows = arrivals.where(is_staged()).withColumns({c: F.col(c).cast("int") for c in FILE})
    columns = [c for c in arrivals.columns if c not in FILE]
    values = [
        F.struct(F.lit(c).alias("column_name"), F.when(~is_missing(rows, c), F.col(c).cast("string")).alias("value"))
        for c in columns
    ]
    counts = rows.select(*FILE, F.explode(F.array(*values)).alias("v")).groupBy(*FILE, "v.column_name", "v.value").agg(
        F.count("*").alias("n")
    )
    # One row for each file.
    files = rows.groupBy(*FILE).agg(F.count("*").alias("rows"))
    files = files.withColumn("file", F.row_number().over(Window.orderBy(*FILE)))
    in_time = Window.partitionBy("column_name", "value").orderBy("file")
    shares = counts.join(F.broadcast(files), list(FILE)).withColumn("share", F.col("n") / F.col("rows"))
    last = F.lag(F.struct("file", "share")).over(in_time)
    before = F.when(last["file"] == F.col("file") - 1, last["share"]).otherwise(0.0)
    gained = F.greatest(F.col("share") - before, F.lit(0.0))
    drift = shares.withColumn("gained", gained).groupBy(*FILE, "file", "column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("share")).otherwise(0.0)).alias("missing_share"),
        F.sum("gained").alias("value_shift"),
    )
    return drift.select(
        *FILE,
        "column_name",
        "missing_share",
        (F.col("missing_share") > SPARSE_THRESHOLD).alias("sparse"),
        F.lag("missing_share").over(Window.partitionBy("column_name").orderBy("file")).alias("previous_missing_share"),
        F.when(F.col("file") > 1, F.col("value_shift")).alias("value_shift"),
    )


def monthly_file_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each monthly arrivals file differs from the one before, column by column."""
    return file_drift(read_table(spark, source_dir, "arrivals"))
