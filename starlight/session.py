"""Session-level helpers: the shared work folder and table reading.

Jobs that cut lineage or write intermediate tables do so under the folder the
cluster names in ``spark.checkpoint.dir`` (see :func:`work_root`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  When the
    session names none, a folder under the session's table warehouse
    (``spark.sql.warehouse.dir``, which a cluster points at shared storage) is
    used and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_starlight_work"
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared work root for one job run."""
    return f"{work_root(spark)}/starlight/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
