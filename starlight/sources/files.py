"""File sources and sinks.

* CSV and other delimited text, always under a declared schema (no inference pass).
* Parquet sinks that replace a table, or -- with ``dynamic=True`` -- only the
  partitions present in the written data.  Partitioned writes ask adaptive
  execution to rebalance rows by the partition columns first, so a hot
  partition is split across tasks instead of landing in one file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def _plain(name: str) -> str:
    """A header name without case, spaces and marks: ``Foreign-born`` and ``foreign_born`` are one."""
    return re.sub(r"[\W_]+", "", name).lower()


def delimited_reader(
    spark: SparkSession, sep: str = ",", encoding: str = "UTF-8", line_breaks: bool = False
) -> DataFrameReader:
    """A reader of delimited text with a header; quotes in quoted fields are doubled."""
    return spark.read.options(
        header=True, sep=sep, encoding=encoding, quote='"', escape='"', multiLine=line_breaks, enforceSchema=False
    )


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType,
    sep: str = ",",
    encoding: str = "UTF-8",
    line_breaks: bool = False,
    malformed: str | None = None,
) -> DataFrame:
    """Read comma- or otherwise-delimited text with a header as the columns of ``schema``.

    Columns are found by their header, in any order and whatever its case, spaces and marks; others
    are left out, and a missing one is an error.  All files of ``path`` must have the same header.
    Fields keep their spaces; empty fields become NULL; quoted fields may hold the separator and,
    with ``line_breaks``, line breaks (each file is then read by one task).

    A row with an unreadable value or the wrong number of fields fails the read, unless
    ``malformed`` names a column to append: it holds the text of such rows and is NULL for others.
    """
    reader = delimited_reader(spark, sep, encoding, line_breaks)
    header = reader.csv(path).columns
    wanted = {_plain(f.name): f for f in schema}
    places = {_plain(name): i for i, name in enumerate(header)}
    absent = [f.name for key, f in wanted.items() if key not in places]
    if absent:
        raise ValueError(f"no column {', '.join(absent)} in the header {header}")
    types = [wanted[_plain(name)].dataType if _plain(name) in wanted else T.StringType() for name in header]
    fields = [T.StructField(name, kind) for name, kind in zip(header, types)]
    if malformed:
        fields.append(T.StructField(malformed, T.StringType()))
        reader = reader.options(mode="PERMISSIVE", columnNameOfCorruptRecord=malformed)
    else:
        reader = reader.options(mode="FAILFAST")
    rows = reader.schema(T.StructType(fields)).csv(path)
    by_place = rows.toDF(*[f"_{i}" for i in range(len(fields))])
    columns = [F.col(f"_{places[key]}").alias(f.name) for key, f in wanted.items()]
    return by_place.select(*columns, *([F.col(f"_{len(header)}").alias(malformed)] if malformed else []))


OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def _write_side_by_side(spark: SparkSession) -> None:
    """Let tasks keep the files of several partitions open, instead of sorting all their rows first.

    The setting stays, unless the session has its own: another write that was planned with it
    would fail if it went away.
    """
    if int(spark.conf.get(OPEN_FILES, "0")) == 0:
        spark.conf.set(OPEN_FILES, "40")


def write_table(
    df: DataFrame,
    uri: str,
    partition_by: Sequence[str] | None = None,
    dynamic: bool = False,
    mode: str = "overwrite",
    rebalance: bool = True,
) -> None:
    """Write ``df`` as Parquet at ``uri``.

    ``mode='overwrite'`` replaces the table, or with ``dynamic=True`` only the
    partitions present in ``df``; ``mode='append'`` adds files.  Neither depends
    on the session's own overwrite setting.  ``rebalance=False`` spares the exchange by
    ``partition_by``: each task writes the files of all its partitions side by side.
    """
    if partition_by and not rebalance:
        _write_side_by_side(df.sparkSession)
    writer_df = df.hint("rebalance", *partition_by) if partition_by and rebalance else df
    writer = writer_df.write.mode(mode).option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(uri)


def read_table_or_none(spark: SparkSession, uri: str) -> DataFrame | None:
    """The Parquet table at ``uri``, or None when nothing has been written there."""
    try:
        return spark.read.parquet(uri)
    except AnalysisException:
        return None
