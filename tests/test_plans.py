"""Physical plans: filters reach the scan, only needed columns are read,
lookups are broadcast, hot keys are limited before the shuffle, and no
Python runs in the analysis plans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from starlight.plans import analysis, exploration, star
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_equality_filter_reaches_scan(spark, folder):
    p = plan(exploration.us_airports(spark, folder))
    assert "EqualTo(iso_country,US)" in p


def test_year_filter_is_a_pushed_date_range(spark, folder):
    p = plan(exploration.latest_year_temperature(spark, folder))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(dt,\d{4}-01-01\).*LessThan\(dt,\d{4}-01-01\)", p)


def test_projection_reads_only_needed_columns(spark, folder):
    p = plan(exploration.distinct_values(spark, folder))
    assert "ReadSchema: struct<i94visa:double,visatype:string>" in p


def test_profile_scans_once(spark, folder):
    p = plan(exploration.missing_profile(spark, folder))
    assert len(re.findall(r"^\(\d+\) Scan parquet", p, re.M)) == 1


def test_flagship_broadcasts_lookups_and_limits_groups(spark, folder):
    p = plan(analysis.arrivals_by_origin_climate(spark, folder))
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p
    assert "WindowGroupLimit" in p
    assert not any(n in p for n in PYTHON_NODES)


def test_fact_join_is_broadcast(spark, folder):
    p = plan(star.fact_arrivals(spark, folder))
    assert "BroadcastHashJoin LeftOuter" in p
    assert not any(n in p for n in PYTHON_NODES)


def test_top_k_limits_before_shuffle(spark, folder):
    p = plan(analysis.top_ports_per_country(spark, folder))
    assert p.count("WindowGroupLimit (") >= 2
