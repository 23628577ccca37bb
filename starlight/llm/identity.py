"""Ids by which a text can be told from others, also where documents share an id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlight.session import work_root


def with_own_ids(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``name``: ``doc_id``, or a negative number where different texts share one.

    That number follows from id and text, so rows that repeat both have the same; NULL stays NULL.
    """
    work_root(docs.sparkSession)  # the checkpoint goes to the shared folder
    text = F.xxhash64("text")
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("_a"), F.max(text).alias("_b"))
    shared = ids.where("_a <> _b").select(F.col("doc_id").alias("_shared")).checkpoint()
    own = F.col("doc_id").cast("bigint")
    if shared.isEmpty():
        return docs.withColumn(name, own)
    marked = docs.join(shared, F.col("doc_id") == F.col("_shared"), "left")
    hashed = F.xxhash64("doc_id", "text").bitwiseOR(F.lit(-(1 << 63)))
    return marked.withColumn(name, F.when(F.col("_shared").isNotNull(), hashed).otherwise(own)).drop("_shared")
