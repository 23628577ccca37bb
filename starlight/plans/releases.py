"""Releases of the warehouse, which readers see whole or not at all.

Every release is built in a folder of its own and checked there.  Only when all its tables pass
is a row naming that folder appended to the table ``published``.  The row is one file, which a
file system shows completely or not at all, so all tables switch at once.  Whatever stops a
build or the switch, readers keep the release they had.

Folders of earlier releases stay: queries that began before a switch still read them, and
:func:`switch_to` can go back to one.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlight.plans.warehouse import WAREHOUSE_TABLES, Sources, build_tables, register_views
from starlight.sources.files import read_table_or_none, write_table


class Release(NamedTuple):
    """A published release: its number and the folder that holds its tables."""

    number: int
    warehouse_uri: str


def _last_switch(spark: SparkSession, releases_uri: str):
    switches = read_table_or_none(spark, f"{releases_uri}/published")
    # Of two switches made at the same time, every reader takes the same one.
    return None if switches is None else switches.orderBy(F.desc("switch"), F.desc("folder")).first()


def visible_release(spark: SparkSession, releases_uri: str) -> Release | None:
    """The release that readers see, or None while none has passed its checks."""
    last = _last_switch(spark, releases_uri)
    return last and Release(last["release"], f"{releases_uri}/{last['folder']}")


def switch_to(spark: SparkSession, releases_uri: str, number: int, folder: str) -> None:
    """Show readers the release in ``folder``, a folder under ``releases_uri``."""
    last = _last_switch(spark, releases_uri)
    row = [((last["switch"] if last else 0) + 1, number, folder)]
    switch = spark.createDataFrame(row, "switch bigint, release int, folder string")
    write_table(switch.coalesce(1), f"{releases_uri}/published", mode="append")


def publish_release(spark: SparkSession, sources: Sources, releases_uri: str, number: int) -> DataFrame:
    """Build release ``number`` and publish it if all its tables pass their checks.

    Returns the load report (``table_name, row_count, passed``); a failed check only keeps the
    release from readers.
    """
    folder = f"release-{number}-{uuid.uuid4().hex[:12]}"
    report, _, _ = build_tables(spark, sources, f"{releases_uri}/{folder}", fail_on_error=False)
    if {r["table_name"] for r in report.where("passed").collect()} == set(WAREHOUSE_TABLES):
        switch_to(spark, releases_uri, number, folder)
    return report


def register_release_views(spark: SparkSession, releases_uri: str) -> list[str]:
    """Name the tables of the visible release as session views (see ``warehouse.register_views``)."""
    release = visible_release(spark, releases_uri)
    return register_views(spark, release.warehouse_uri) if release else []


def visible_rows(spark: SparkSession, releases_uri: str) -> DataFrame:
    """``table_name, visible_release, visible_rows`` of each warehouse table, as readers see it now.

    Both are NULL while no release is visible.
    """
    release = visible_release(spark, releases_uri)
    rows = []
    for name in WAREHOUSE_TABLES:
        seen = None if release is None else spark.read.parquet(f"{release.warehouse_uri}/{name}").count()
        rows.append((name, release and release.number, seen))
    return spark.createDataFrame(rows, "table_name string, visible_release int, visible_rows bigint")
