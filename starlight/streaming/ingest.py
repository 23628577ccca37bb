"""Streaming ingest of arrival files.

Files landing in a folder are read as a stream under the declared schema.  Each
micro-batch (``foreachBatch``) drops rows with every column missing and exact
repeats -- within the batch and against everything staged by earlier batches --
and writes the remaining rows to the staged table.

Exactly-once without unbounded state
------------------------------------
Exact repeats agree on every column, so they share the file month and a 128-bit
hash of the row, which is staged with it.  The staged table is laid out by file
year, month and batch id, so a batch reads only the two hash columns of the months
between its first and last (partition pruning), in earlier batches, and writes only its own ``batch=<id>`` partitions with dynamic overwrite.  A batch replayed
after a restart (the stream's checkpoint records which files each batch
owns) replaces exactly what it wrote before: no row is lost or written twice.

The optional rollup keeps arrivals per port and arrival day current: each batch
writes the sums of its new rows as its own ``batch=<id>`` partition, and the
current totals are the sums over all batches.  Late records simply add to
their day; nothing is dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlight.functions.dates import sas_date
from starlight.operators.cleaning import dedup_rows, drop_empty_rows
from starlight.sources import schemas
from starlight.sources.files import read_table_or_none, write_table

LAYOUT = ["file_year", "file_month", "batch"]
ROW_HASH = ["row_hash_a", "row_hash_b"]
BATCH_BYTES = 64 * 1024**3
ROLLUP_KEY = ["port", "arrdate"]


def _layout(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumns(
        {
            "file_year": F.col("i94yr").try_cast("int"),
            "file_month": F.col("i94mon").try_cast("int"),
            "batch": F.lit(batch_id).cast("long"),
        }
    )


def new_rows(spark: SparkSession, batch: DataFrame, staged_uri: str, batch_id: int) -> DataFrame:
    """Rows of ``batch`` that are non-empty, distinct and not staged by an earlier batch."""
    rows = _layout(dedup_rows(drop_empty_rows(batch)), batch_id)
    # Hashes skip NULLs, so where those stand is hashed too.
    values = [F.col(c) for c in batch.columns] + [F.isnull(c) for c in batch.columns]
    rows = rows.withColumns({name: F.xxhash64(F.lit(k), *values) for k, name in enumerate(ROW_HASH)})
    staged = read_table_or_none(spark, staged_uri)
    if staged is None:
        return rows
    month = F.col("file_year").cast("bigint") * 12 + F.col("file_month")
    # Neither repeats nor empty rows change the span of months, so the batch need not be cleaned to find it.
    first, last = _layout(batch, batch_id).agg(F.min(month), F.max(month)).first()
    earlier = staged.where((F.col("batch") < F.lit(batch_id)) & (month.isNull() | month.between(first, last)))
    return rows.join(earlier.select(*ROW_HASH), ROW_HASH, "left_anti")


def write_batch(
    batch: DataFrame, batch_id: int, staged_uri: str, rollup_uri: str | None = None
) -> None:
    """Stage one micro-batch; replaying the same ``batch_id`` replaces its own output."""
    spark = batch.sparkSession
    fresh = new_rows(spark, batch, staged_uri, batch_id)
    write_table(fresh, staged_uri, partition_by=LAYOUT, dynamic=True)
    if rollup_uri is not None:
        staged = read_table_or_none(spark, staged_uri)
        if staged is None:
            return
        written = staged.where(F.col("batch") == F.lit(batch_id))
        sums = written.groupBy(
            F.col("i94port").alias("port"), sas_date("arrdate").alias("arrdate")
        ).agg(F.sum("count").alias("arrivals")).withColumn("batch", F.lit(batch_id).cast("long"))
        write_table(sums, rollup_uri, partition_by=["batch"], dynamic=True)


def _batch_writer(staged_uri: str, rollup_uri: str | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, staged_uri, rollup_uri)

    return write


def ingest_arrivals_stream(
    spark: SparkSession,
    landing_uri: str,
    staged_uri: str,
    checkpoint_uri: str,
    rollup_uri: str | None = None,
    files_per_batch: int | None = None,
    bytes_per_batch: int = BATCH_BYTES,
) -> None:
    """Process every file now in ``landing_uri`` and stop (``availableNow``).

    Run it again, with the same ``checkpoint_uri``, whenever files land; a run
    that stopped part-way resumes from its checkpoint.  A batch takes files of about
    ``bytes_per_batch``, or ``files_per_batch`` files if that is given.
    """
    by_files = files_per_batch is not None
    stream = (
        spark.readStream.schema(schemas.ARRIVALS)
        .option("maxFilesPerTrigger" if by_files else "maxBytesPerTrigger", files_per_batch if by_files else bytes_per_batch)
        .parquet(landing_uri)
    )
    query = (
        stream.writeStream.foreachBatch(_batch_writer(staged_uri, rollup_uri))
        .option("checkpointLocation", checkpoint_uri)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def staged_arrivals(spark: SparkSession, staged_uri: str) -> DataFrame:
    """The staged rows, all 28 source columns."""
    return spark.read.parquet(staged_uri).select(*schemas.ARRIVALS.fieldNames())


def port_day_totals(spark: SparkSession, rollup_uri: str) -> DataFrame:
    """Current arrivals per port and arrival day over all batches."""
    return spark.read.parquet(rollup_uri).groupBy(*ROLLUP_KEY).agg(
        F.sum("arrivals").cast("bigint").alias("arrivals")
    )
