"""Staging raw inputs as Parquet.

* Raw arrival files: read under the declared schema, bad rows (file year or
  month missing, not whole, or month outside 1-12) to a quarantine table of the
  load, the rest staged by integer year and month; reruns replace both.
* Delimited text (temperatures, demographics, the country list): read by its
  header under a declared schema and staged unchanged, malformed rows apart.
* The code-label catalog: parsed into ``(format_name, code, label)`` and staged.
* Re-sent records: appended to a table that is read as each record's latest
  filed version.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlight.operators.cleaning import PLACE, bring_together, latest_per_key
from starlight.session import fresh_folder, read_table
from starlight.sources import schemas
from starlight.sources.files import read_delimited, read_table_or_none, write_table
from starlight.sources.label_catalog import parse_label_lines


def _whole(c: F.Column) -> F.Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))) & (c == F.floor(c))


def _whole_int(name: str) -> F.Column:
    """The value as an integer when it is a whole number, else NULL."""
    return F.when(_whole(F.col(name)), F.col(name).cast("int"))


def is_staged() -> F.Column:
    """Whether an arrival record names its file's year and month."""
    yr, mon = F.col("i94yr"), F.col("i94mon")
    return F.coalesce(_whole(yr) & _whole(mon) & (mon >= 1) & (mon <= 12), F.lit(False))


def file_months(raw: DataFrame) -> DataFrame:
    """``month``: the first day of each file month of the records that are staged."""
    first = F.make_date(F.col("i94yr").cast("int"), F.col("i94mon").cast("int"), F.lit(1))
    return raw.where(is_staged()).select("i94yr", "i94mon").distinct().select(first.alias("month")).dropna()


def stage_raw_arrivals(
    spark: SparkSession,
    paths: str | Sequence[str],
    staging_uri: str,
    quarantine_uri: str,
    load_id: str,
) -> DataFrame:
    """Stage raw arrival files; return ``destination, i94yr, i94mon, rows``."""
    raw = spark.read.schema(schemas.ARRIVALS).parquet(*([paths] if isinstance(paths, str) else paths))
    tagged = raw.withColumn("_good", is_staged())
    staged = tagged.where("_good").drop("_good").withColumns(
        {name: F.col(name).cast("int") for name in ("i94yr", "i94mon")}
    )
    seen = Observation()
    months = F.collect_set(F.struct("i94yr", "i94mon")).alias("months")
    write_table(staged.observe(seen, months), staging_uri, partition_by=["i94yr", "i94mon"], dynamic=True)
    # The load's own folder is replaced whole, also by a file without bad rows.
    load_uri = f"{quarantine_uri}/load_id={quote(load_id, safe='')}"
    write_table(tagged.where(~F.col("_good")).drop("_good"), load_uri)

    # Only the partitions just written are read back, and the raw files not again.
    years: dict[int, list[int]] = {}
    for year, month in seen.get["months"]:
        years.setdefault(year, []).append(month)
    loaded = reduce(or_, [(F.col("i94yr") == y) & F.col("i94mon").isin(m) for y, m in years.items()], F.lit(False))
    written = read_table_or_none(spark, staging_uri)
    staged_back = (staged if written is None else written).where(loaded)
    quarantined = spark.read.parquet(load_uri)
    return union_counts(
        staged_back.groupBy("i94yr", "i94mon").count().withColumn("destination", F.lit("staged")),
        quarantined.groupBy(_whole_int("i94yr").alias("i94yr"), _whole_int("i94mon").alias("i94mon"))
        .count()
        .withColumn("destination", F.lit("quarantine")),
    )


def union_counts(staged: DataFrame, quarantine: DataFrame) -> DataFrame:
    cols = [
        "destination",
        F.col("i94yr").cast("int").alias("i94yr"),
        F.col("i94mon").cast("int").alias("i94mon"),
        F.col("count").cast("bigint").alias("rows"),
    ]
    return staged.select(*cols).unionByName(quarantine.select(*cols))


def stage_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    staged_uri: str,
    sep: str = ",",
    line_breaks: bool = False,
) -> DataFrame:
    """Read delimited text under ``schema``, stage it as Parquet, return it read back.

    Malformed rows go to ``<staged_uri>_malformed`` instead, with their text in column ``malformed``.
    """
    rows = read_delimited(spark, path, schema, sep=sep, line_breaks=line_breaks, malformed="malformed")
    write_table(rows.where("malformed IS NULL").drop("malformed"), staged_uri)
    write_table(rows.where("malformed IS NOT NULL"), f"{staged_uri.rstrip('/')}_malformed")
    return spark.read.parquet(staged_uri)


def load_country_codes(spark: SparkSession, path: str, staged_uri: str) -> DataFrame:
    """Stage the country list (UTF-8 with byte-order mark, CRLF, quoted commas and line breaks)."""
    return stage_delimited(spark, path, schemas.COUNTRY_CODES, staged_uri, line_breaks=True)


def stage_label_catalog(spark: SparkSession, lines: DataFrame, staged_uri: str) -> DataFrame:
    """Parse the catalog lines and stage ``format_name, code, label``."""
    write_table(parse_label_lines(lines), staged_uri)
    return spark.read.parquet(staged_uri)


def label_catalog_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code lists of the format-definition text as one staged label table."""
    return stage_label_catalog(
        spark, read_table(spark, source_dir, "label_lines"), fresh_folder(spark, "labels")
    )


def arrivals_raw_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the raw arrival file by year and month, quarantining bad rows."""
    root = fresh_folder(spark, "stage")
    return stage_raw_arrivals(
        spark, f"{source_dir.rstrip('/')}/arrivals.parquet", f"{root}/arrivals", f"{root}/quarantine", "arrivals"
    )


# -- latest version of re-sent records -----------------------------------------------

def latest_versions(records: DataFrame, key: str = "cicid", newest: str = "dtadfile") -> DataFrame:
    """Per ``key`` the row with the greatest ``newest`` (NULL lowest), ties to the smallest row.

    A record has few versions, so nothing is gained by sorting the rows before those of a record
    are together.
    """
    return latest_per_key(bring_together(records, [key]), [PLACE, key], newest).drop(PLACE)


def latest_records(spark: SparkSession, table_uri: str, key: str = "cicid", newest: str = "dtadfile") -> DataFrame:
    """:func:`latest_versions` of a record table."""
    return latest_versions(spark.read.parquet(table_uri), key, newest)


def upsert_latest_records(
    spark: SparkSession,
    batch: DataFrame,
    table_uri: str,
    key: str = "cicid",
    newest: str = "dtadfile",
) -> DataFrame:
    """Add ``batch`` to a record table and return its :func:`latest_records`.

    A batch is only appended, so its cost does not grow with the table, and adding it again changes
    nothing.  Older versions are left out on reading; :func:`compact_records` drops them for good.
    Rows without a ``key`` are not stored.
    """
    write_table(batch.where(F.col(key).isNotNull()), table_uri, mode="append")
    return latest_records(spark, table_uri, key, newest)


def compact_records(
    spark: SparkSession, table_uri: str, compacted_uri: str, key: str = "cicid", newest: str = "dtadfile"
) -> DataFrame:
    """Write the latest versions alone to ``compacted_uri``, to which later batches then go."""
    write_table(latest_records(spark, table_uri, key, newest), compacted_uri)
    return spark.read.parquet(compacted_uri)


def record_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each record id's most recently filed version, upserted into a staged table."""
    return upsert_latest_records(
        spark, read_table(spark, source_dir, "arrivals"), fresh_folder(spark, "records")
    )
