"""Loads replace what earlier loads of the same data wrote, also when less is left."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starlight.plans import analysis
from starlight.plans.refresh import refresh_by_month
from starlight.plans.staging import stage_raw_arrivals
from starlight.plans.warehouse import build_warehouse, clean_records, load_arrivals_star, read_fact
from starlight.session import fresh_folder, read_table
from tests.compare import diff
from tests.conftest import data_dir
from tests.test_warehouse import arrivals

# Arrival records made up for the tests.
APRIL = {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 4.0, "i94res": 101.0, "visatype": "WT", "arrdate": 20545.0, "count": 1.0}
APRIL_2 = dict(APRIL, cicid=2.0, arrdate=20546.0)
MAY = dict(APRIL, cicid=3.0, i94mon=5.0, arrdate=20575.0)


def test_rebuild_replaces_tables_under_any_session_setting(spark):
    uri = fresh_folder(spark, "test-rebuild")
    temps = read_table(spark, data_dir("sf0.001"), "temperatures")
    codes = read_table(spark, data_dir("sf0.001"), "country_codes")
    setting = "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(setting, "dynamic")
    try:
        load_arrivals_star(spark, arrivals(spark, [APRIL, APRIL_2, MAY]), temps, codes, uri)
        load_arrivals_star(spark, arrivals(spark, [MAY]), temps, codes, uri)
    finally:
        spark.conf.unset(setting)
    assert [r.record_id for r in read_fact(spark, uri).collect()] == [3.0]
    assert [(r.id, str(r.arrdate)) for r in spark.read.parquet(f"{uri}/immigration_arrdate").collect()] == [(1, "2016-05-01")]


def test_corrected_file_empties_its_quarantine(spark):
    root = fresh_folder(spark, "test-stage")
    bad, good = f"{root}/bad", f"{root}/good"
    arrivals(spark, [APRIL, dict(MAY, i94mon=13.0)]).write.parquet(bad)
    arrivals(spark, [APRIL, MAY]).write.parquet(good)
    first = stage_raw_arrivals(spark, bad, f"{root}/s", f"{root}/q", "a/1").collect()
    assert {tuple(r) for r in first} == {("staged", 2016, 4, 1), ("quarantine", 2016, 13, 1)}
    second = stage_raw_arrivals(spark, good, f"{root}/s", f"{root}/q", "a/1").collect()
    assert {tuple(r) for r in second} == {("staged", 2016, 4, 1), ("staged", 2016, 5, 1)}
    assert spark.read.parquet(f"{root}/q").count() == 0


def test_month_reload_replaces_rows_of_a_corrected_year(spark):
    uri = fresh_folder(spark, "test-refresh")
    refresh_by_month(spark, arrivals(spark, [APRIL, dict(APRIL_2, i94yr=2015.0), MAY]), uri, [4, 5])
    refresh_by_month(spark, arrivals(spark, [APRIL, APRIL_2]), uri, [4])
    fact = read_fact(spark, uri)
    assert {(r.record_id, r.i94yr) for r in fact.collect()} == {(1.0, 2016.0), (2.0, 2016.0), (3.0, 2016.0)}
    usage = refresh_by_month(spark, arrivals(spark, [MAY]), uri, [4])  # April is now empty
    assert [tuple(r) for r in usage.collect()] == [("WT", 1, 4, 1)]


def test_build_without_arrivals_writes_a_failed_report(spark):
    src, wh = fresh_folder(spark, "test-src"), fresh_folder(spark, "test-wh")
    for t in ("arrivals", "temperatures", "demographics", "country_codes"):
        df = read_table(spark, data_dir("sf0.001"), t)
        (df.limit(0) if t == "arrivals" else df).write.parquet(f"{src}/{t}.parquet")
    with pytest.raises(RuntimeError, match="failed checks"):
        build_warehouse(spark, src, wh)
    report = {r.table_name: (r.row_count, r.passed) for r in spark.read.parquet(f"{wh}/load_report").collect()}
    assert report["immigration_fact"] == (0, False)
    assert report["demographics"][1] is True


def test_star_answers_like_the_raw_records(spark):
    folder, uri = data_dir("sf0.001"), fresh_folder(spark, "test-star")
    build_warehouse(spark, folder, uri)
    star, raw = clean_records(spark, uri), analysis._clean(spark, folder)
    for question in (
        analysis.by_month, analysis.by_date, analysis.by_iso_week, analysis.by_port_weekday, analysis.port_daily_average,
        analysis.airline_shares, analysis.top_ports, analysis.by_age_visa, analysis.by_gender_age,
        analysis.birth_vs_residence, analysis.stay_lengths, analysis.overstays, analysis.overstay_rates,
        analysis.departure_flags,
    ):
        assert not diff(question(star).collect(), question(raw).collect()), question.__name__


def test_analyses_run_when_a_column_was_dropped_as_sparse(spark):
    root = fresh_folder(spark, "test-sparse")
    raw = read_table(spark, data_dir("sf0.001"), "arrivals")
    raw.withColumn("depdate", F.lit(None).cast("double")).write.parquet(f"{root}/arrivals.parquet")
    assert analysis.stay_length_by_visa(spark, root).count() == 0
    assert analysis.arrivals_by_month(spark, root).count() > 0
