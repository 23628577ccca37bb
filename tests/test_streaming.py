"""Streaming ingest: repeats across files, restarts and replayed batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from starlight.operators.cleaning import dedup_rows
from starlight.session import fresh_folder
from starlight.sources import schemas
from starlight.streaming import ingest
from starlight.streaming.ingest import (
    ingest_arrivals_stream,
    port_day_totals,
    staged_arrivals,
    write_batch,
)
from tests.compare import diff

COLS = schemas.ARRIVALS.fieldNames()
NAN = float("nan")


def rows(spark, dicts):
    return spark.createDataFrame([tuple(d.get(c) for c in COLS) for d in dicts], schemas.ARRIVALS)


# Arrival records made up for the test.
A = {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 4.0, "i94port": "AAA", "arrdate": 20545.0, "count": 1.0, "depdate": NAN}
A_RESENT = dict(A, depdate=20550.0, dtadfile="20160410")
B = {"cicid": 2.0, "i94yr": 2016.0, "i94mon": 4.0, "i94port": "AAA", "arrdate": 20546.0, "count": 1.0}
C = {"cicid": 3.0, "i94yr": 2016.0, "i94mon": 5.0, "i94port": None, "arrdate": None, "count": 1.0}
LATE = {"cicid": 4.0, "i94yr": 2016.0, "i94mon": 5.0, "i94port": "AAA", "arrdate": 20450.0, "count": 1.0}
EMPTY = {"depdate": NAN}


def test_restart_gives_each_row_once(spark):
    root = fresh_folder(spark, "test-stream")
    landing, staged, ckpt, rollup = (f"{root}/{x}" for x in ("landing", "staged", "ckpt", "rollup"))
    rows(spark, [A, A, B, EMPTY]).coalesce(1).write.mode("append").parquet(landing)
    ingest_arrivals_stream(spark, landing, staged, ckpt, rollup_uri=rollup, files_per_batch=1)
    # The stream stops; more files land; it restarts from its checkpoint.
    rows(spark, [A, C, A_RESENT]).coalesce(1).write.mode("append").parquet(landing)
    rows(spark, [B, LATE]).coalesce(1).write.mode("append").parquet(landing)
    ingest_arrivals_stream(spark, landing, staged, ckpt, rollup_uri=rollup, files_per_batch=1)
    ingest_arrivals_stream(spark, landing, staged, ckpt, rollup_uri=rollup, files_per_batch=1)

    expected = rows(spark, [A, B, C, A_RESENT, LATE])
    assert not diff(staged_arrivals(spark, staged).collect(), expected.collect())
    totals = {(r.port, str(r.arrdate)): r.arrivals for r in port_day_totals(spark, rollup).collect()}
    assert totals == {
        ("AAA", "2016-04-01"): 2,
        ("AAA", "2016-04-02"): 1,
        (None, "None"): 1,
        ("AAA", "2015-12-28"): 1,
    }


def test_replayed_batch_is_not_written_twice(spark):
    root = fresh_folder(spark, "test-stream")
    staged, rollup = f"{root}/staged", f"{root}/rollup"
    write_batch(rows(spark, [A, B]), 0, staged, rollup)
    # Batch 1 runs, then runs again after a stop before its commit was recorded.
    write_batch(rows(spark, [B, C]), 1, staged, rollup)
    write_batch(rows(spark, [B, C]), 1, staged, rollup)
    assert not diff(staged_arrivals(spark, staged).collect(), rows(spark, [A, B, C]).collect())
    assert port_day_totals(spark, rollup).agg(F.sum("arrivals")).first()[0] == 3


def test_batch_is_cleaned_once(spark, monkeypatch):
    staged = f"{fresh_folder(spark, 'test-stream')}/staged"
    no_month = {"cicid": 5.0, "i94mon": NAN, "count": 1.0}
    write_batch(rows(spark, [A, B, no_month]), 0, staged)
    cleaned = spark.sparkContext.accumulator(0)

    def seen(row):
        cleaned.add(1)
        return row

    monkeypatch.setattr(ingest, "dedup_rows", lambda df: spark.createDataFrame(dedup_rows(df).rdd.map(seen), df.schema))
    write_batch(rows(spark, [B, C, C, no_month, EMPTY]), 1, staged)
    assert cleaned.value == 3
    assert not diff(staged_arrivals(spark, staged).collect(), rows(spark, [A, B, no_month, C]).collect())
