"""Connected groups of linked documents, without gathering links in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlight.session import work_root


def connected_groups(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``) but the roots.

    The root is the smallest node that links reach.  Every round first links the larger
    neighbours of each node to its smallest neighbour, then the smaller ones; both keep the
    groups connected, and the number of rounds grows with the logarithm of a group's size.
    A node with very many links is only ever grouped into a minimum and joined with it.
    """
    work_root(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # The smallest neighbour of a root's own members is the root.
        links = links.union(least.where("m < a").select("a", F.col("m").alias("b"))).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        links = links.distinct().checkpoint()
        row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = tuple(row)
