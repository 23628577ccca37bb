"""Stored answers and subtotals over a small star made up for the test."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrameReader

from starlight.plans import dashboard, wide_table
from starlight.plans.warehouse import FACT_LAYOUT, register_views
from starlight.plans.wide_table import write_wide_table
from starlight.session import fresh_folder
from starlight.sources.files import write_table

NAN = float("nan")
FACT = (
    "arrdate date, i94port string, i94mode double, i94bir double, visa_type_key bigint, country_residence_code double, "
    "state_code string, count double, file_month int, file_year int"
)
ROWS = [
    (date(2016, 1, 5), "AAA", 1.0, 39.0, 1, 101.0, "TX", 2.0, 1, 2016),
    (date(2016, 1, 6), "AAA", NAN, -1.0, 1, None, "tx", 1.0, 1, 2016),
    (None, None, None, None, None, NAN, None, None, 2, 2016),
    (date(2016, 2, 1), "BBB", 1.0, 30.0, 2, 999.0, "TX", 4.0, 2, 2016),
]


@pytest.fixture
def star(spark):
    uri = fresh_folder(spark, "star")
    write_table(spark.createDataFrame(ROWS, FACT), f"{uri}/immigration_fact", partition_by=FACT_LAYOUT)
    tables = {
        "visa": ([("B1", 1), (None, 2)], "visatype string, visa_type_key bigint"),
        "country": ([(101, "ALAND", 5.5), (None, None, None)], "country_code int, country_name string, average_temperature double"),
        "immigration_arrdate": (
            [(date(2016, 1, 5), 1, 1, 2016, 3), (None, None, None, None, None)],
            "arrdate date, arrival_week int, arrival_month int, arrival_year int, arrival_weekday int",
        ),
        "demographics": (
            [("X", "Texas", "TX", "a", 10, 5, 1), ("X", "Texas", "TX", "b", 10, 5, 1), ("Y", "Texas", "TX", "a", 10, 1, 1)],
            "city string, state string, state_code string, race string, total_population int, foreign_born int, number_of_veterans int",
        ),
    }
    for name, (rows, fields) in tables.items():
        write_table(spark.createDataFrame(rows, fields), f"{uri}/{name}")
    return uri


def answered(spark, uri, question):
    columns = [*dashboard.QUESTIONS[question], "arrivals"]
    rows = dashboard.answers(spark, uri).where(f"question = '{question}'").select(*columns).collect()
    return sorted((tuple(r) for r in rows), key=str)


def test_missing_values_are_one_group_and_add_nothing(spark, star):
    uri = fresh_folder(spark, "answers")
    dashboard.refresh_answers(spark, star, uri)
    assert answered(spark, uri, "month") == [(2016, 1, 3), (2016, 2, 4), (None, None, 0)]
    assert answered(spark, uri, "port_mode") == [("AAA", 1, 2), ("AAA", None, 1), ("BBB", 1, 4), (None, None, 0)]
    # Class key 2 is the missing class, like no key at all.
    assert answered(spark, uri, "age_visa") == [(-10, "B1", 1), (30, "B1", 2), (30, None, 4), (None, None, 0)]
    assert answered(spark, uri, "origin_climate") == [(101, 2), (999, 4), (None, 1)]


def test_a_refresh_of_one_month_gives_what_a_full_one_gives(spark, star):
    uri, full = fresh_folder(spark, "answers"), fresh_folder(spark, "answers")
    dashboard.refresh_answers(spark, star, uri)
    changed = spark.createDataFrame([(*ROWS[3][:7], 9.0, 2016)], FACT.replace(" file_month int,", ""))
    write_table(changed, f"{star}/immigration_fact/file_month=2", partition_by=["file_year"])
    for _ in range(2):
        dashboard.refresh_answers(spark, star, uri, months=[2])
    dashboard.refresh_answers(spark, star, full)
    for question in dashboard.QUESTIONS:
        assert answered(spark, uri, question) == answered(spark, full, question)
    assert answered(spark, uri, "month") == [(2016, 1, 3), (2016, 2, 9)]


def test_subtotals_stay_apart_from_missing_values(spark, star):
    register_views(spark, star)
    cube = spark.sql(dashboard.CUBE_QUERY).collect()
    levels = {}
    for r in cube:
        levels[r[:3]] = levels.get(r[:3], 0) + r["arrivals"]
    assert len(levels) == 8 and set(levels.values()) == {7}
    by_visa = {r["visatype"]: r["arrivals"] for r in cube if r["all_months"] and r["all_countries"] and not r["all_visas"]}
    assert by_visa == {"B1": 3, None: 4}


def test_wide_table_has_every_fact_row_once(spark, star):
    rows = write_wide_table(spark, star).orderBy("count").collect()
    seen = [(r["visatype"], r["arrival_week"], r["country_name"], r["state_population"], r["state_foreign_born_share"]) for r in rows]
    assert seen == [
        (None, None, None, None, None), ("B1", None, None, None, None), ("B1", 1, "ALAND", 20, 0.3), (None, None, None, 20, 0.3)
    ]


def test_wide_table_is_written_without_sorting_by_month(spark, star):
    write_wide_table(spark, star)
    assert not set(FACT_LAYOUT) & set(spark.read.parquet(f"{star}/arrivals_wide").columns)


def test_wide_table_is_checked_while_it_is_written(spark, star, monkeypatch):
    read, parquet = [], DataFrameReader.parquet
    monkeypatch.setattr(DataFrameReader, "parquet", lambda self, *paths, **options: read.extend(paths) or parquet(self, *paths, **options))
    write_wide_table(spark, star)
    assert read.count(f"{star}/immigration_fact") == 1
    # A dimension that has its keys twice would add rows.
    monkeypatch.setattr(wide_table, "dedup_by_key", lambda rows, keys: rows.union(rows))
    with pytest.raises(RuntimeError, match="the fact"):
        write_wide_table(spark, star)
