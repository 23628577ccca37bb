"""From delivered source files to the checked warehouse in one run.

Arrival files are Parquet; temperatures, demographics and the country list are delimited text with
a header.  Text is read under declared types.  Rows with an unreadable date or number go to a
quarantine table beside the staged source, and the report says for every source how many rows
were accepted and set aside, and whether those are all rows of its files.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlight.operators.quality import raise_on_failure
from starlight.plans.staging import stage_delimited
from starlight.plans.warehouse import Sources, build_tables, run_concurrently
from starlight.sources import schemas
from starlight.sources.files import delimited_reader, write_table

#: The separator of each text source.
SEPARATORS = {"temperatures": ",", "demographics": ";", "country_codes": ","}


class Delivery(NamedTuple):
    """Paths of the delivered files, one or several for each source."""

    arrivals: str | Sequence[str]
    temperatures: str | Sequence[str]
    demographics: str | Sequence[str]
    country_codes: str | Sequence[str]


def _stage(spark: SparkSession, name: str, path: str | Sequence[str], staged_uri: str) -> tuple[DataFrame, tuple]:
    """The staged rows of a text source, and its row of the report."""
    uri, sep = f"{staged_uri}/{name}", SEPARATORS[name]
    rows = stage_delimited(spark, path, schemas.DELIMITED[name], uri, sep, line_breaks=True)
    accepted, quarantined = rows.count(), spark.read.parquet(f"{uri}_malformed").count()
    delivered = delimited_reader(spark, sep, line_breaks=True).csv(path).count()
    return rows, ("source", name, accepted, quarantined, accepted + quarantined == delivered)


def build_from_files(spark: SparkSession, files: Delivery, staged_uri: str, warehouse_uri: str) -> DataFrame:
    """Stage the delivered files under ``staged_uri`` and build the warehouse from what is readable.

    Returns ``stage, table_name, row_count, quarantined, passed``: a row for each text source and
    one for each warehouse table.  The report is written to ``delivery_report`` beside the tables;
    then a failed check raises.  Another run with the same folders replaces everything.
    """
    staged = run_concurrently(
        *[lambda name=name: _stage(spark, name, getattr(files, name), staged_uri) for name in SEPARATORS]
    )
    tables = {name: rows for name, (rows, _) in zip(SEPARATORS, staged)}
    paths = [files.arrivals] if isinstance(files.arrivals, str) else files.arrivals
    arrivals = spark.read.schema(schemas.ARRIVALS).parquet(*paths)
    loads, _, _ = build_tables(spark, Sources(arrivals=arrivals, **tables), warehouse_uri, fail_on_error=False)
    columns = "stage string, table_name string, row_count bigint, quarantined bigint, passed boolean"
    report = spark.createDataFrame([row for _, row in staged], columns).unionByName(
        loads.select(
            F.lit("warehouse").alias("stage"), "table_name", "row_count", F.lit(None).cast("bigint").alias("quarantined"), "passed"
        )
    )
    write_table(report.coalesce(1), f"{warehouse_uri}/delivery_report")
    report = spark.read.parquet(f"{warehouse_uri}/delivery_report")
    raise_on_failure(report, "delivery")
    return report
