"""Session settings sized to the input, for large clusters.

The defaults of a fresh session (200 shuffle partitions, 128 MB scan splits)
suit neither a laptop nor a petabyte.  ``scale_settings`` derives partition
counts from the input volume so each shuffle partition stays near a target
size, and turns on the adaptive features the jobs rely on: coalescing small
partitions, splitting skewed join partitions, and runtime broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024**2
SCAN_SPLIT_BYTES = 512 * 1024**2


def scale_settings(
    input_bytes: int,
    target_partition_bytes: int = TARGET_PARTITION_BYTES,
    scan_split_bytes: int = SCAN_SPLIT_BYTES,
) -> dict[str, str]:
    """Settings for jobs reading about ``input_bytes`` of Parquet."""
    partitions = max(8, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(scan_split_bytes),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
