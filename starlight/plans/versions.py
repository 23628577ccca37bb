"""Every filed version of re-sent arrival records.

A record is sent again when it changes, for example when its traveller departs.  The history keeps
one row per record id and filing date, with the days it was valid and the columns that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlight.functions.dates import text_date
from starlight.operators.cleaning import PLACE, bring_together, dedup_by_key
from starlight.session import fresh_folder, read_table
from starlight.sources.files import write_table

RECORD, FILED = "cicid", "dtadfile"
ADDED = ("version", "valid_from", "valid_to", "is_current", "changed_columns")


def record_versions(records: DataFrame) -> DataFrame:
    """The versions of ``records``, with the columns :data:`ADDED`.

    Rows that share ``cicid`` and ``dtadfile`` are one version: the smallest of them on the other
    columns, NULLs last.  ``version`` counts from 1 in the order of the filing text, NULL first.
    ``valid_from`` is NULL where that text is no date.  ``changed_columns`` compares with the version
    before: NULL equals NULL and NaN equals NaN, and the first version has NULL.  Rows without a
    ``cicid`` are left out.
    """
    # Versions are found and compared where one exchange has brought the rows of a record together.
    rows = bring_together(records.where(F.col(RECORD).isNotNull()), [RECORD])
    kept = dedup_by_key(rows, [PLACE, RECORD, FILED])
    order = Window.partitionBy(PLACE, RECORD).orderBy(F.col(FILED).asc_nulls_first())
    compared = [c for c in records.columns if c not in (RECORD, FILED)]
    before = F.lag(F.struct(*compared)).over(order)
    filed = text_date(FILED, "yyyyMMdd")
    rows = kept.withColumns(
        {
            "version": F.row_number().over(order),
            "valid_from": filed,
            "valid_to": F.lead(filed).over(order),
            "is_current": F.lead(F.lit(True)).over(order).isNull(),
            "_before": before,
        }
    )
    changed = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in compared]
    return rows.withColumn(
        "changed_columns", F.when(F.col("version") > 1, F.array_compact(F.array(*changed)))
    ).drop("_before", PLACE)


def with_new_versions(history: DataFrame, batch: DataFrame) -> DataFrame:
    """``history`` with the versions that ``batch`` adds; only the records in it are compared again.

    The result is that of :func:`record_versions` over all rows ever sent, so a batch may come late
    or twice.
    """
    sent = batch.where(F.col(RECORD).isNotNull()).select(RECORD).distinct()
    again = history.join(sent, RECORD, "left_semi").select(*batch.columns).unionByName(batch)
    return history.join(sent, RECORD, "left_anti").unionByName(record_versions(again))


def write_history(history: DataFrame, uri: str) -> None:
    """Write a history so that readers of the current versions skip the others.

    Each task writes its own rows, into two files at most.
    """
    write_table(history, uri, partition_by=["is_current"], rebalance=False)


def read_history(spark: SparkSession, uri: str) -> DataFrame:
    """A written history, in the order of its columns."""
    stored = spark.read.parquet(uri).withColumn("is_current", F.col("is_current").cast("boolean"))
    return stored.select(*[c for c in stored.columns if c not in ADDED], *ADDED)


def record_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the version history of the ``arrivals`` table and return it as read back."""
    uri = fresh_folder(spark, "history")
    write_history(record_versions(read_table(spark, source_dir, "arrivals")), uri)
    return read_history(spark, uri)
