"""Analyses of a few arrivals made up for the test, with expected rows worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from starlight.operators.quality import absent_codes, absent_keys
from starlight.plans import analysis

FIELDS = "i94port string, i94mode double, i94res double, arrdate double, gender string, i94bir double, i94addr string, i94visa double, count double"
# Days since 1960-01-01: 20454 is Friday, 1 January 2016; the 3rd still belongs to the last ISO week of 2015.
ROWS = [
    ("AAA", 1.0, 101.0, 20454.0, "F", 39.0, "TX", 1.0, 2.0),
    ("AAA", 1.0, 101.0, 20456.0, "F", 30.0, "tx", 2.0, 1.0),
    ("BBB", 1.0, 101.0, 20457.0, "M", 40.0, "ZZ", 2.0, 3.0),
    ("CCC", 1.0, 101.0, 20457.0, None, None, None, 2.0, 1.0),
    ("DDD", 1.0, 101.0, None, "M", 9.0, "TX", None, 1.0),
    ("DDD", None, 102.0, 20461.0, "M", 0.0, "TX", 3.0, 4.0),
    ("AAA", 9.0, None, 20461.0, "M", 0.0, "99", 3.0, None),
]


@pytest.fixture(scope="module")
def clean(spark):
    return spark.createDataFrame(ROWS, FIELDS)


@pytest.fixture(scope="module")
def labels(spark):
    rows = [("i94prtl", "AAA", "ALPHA"), ("i94prtl", "BBB", "BETA"), ("i94model", "1", "Air"), ("i94addrl", "TX", "TEXAS")]
    return spark.createDataFrame(rows, "format_name string, code string, label string")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_ports_with_equal_arrivals_share_a_rank(clean, labels):
    assert rows(analysis.by_port_mode(clean, labels)) == sorted([
        ("AAA", "ALPHA", 1, "Air", 3, 1),
        ("BBB", "BETA", 1, "Air", 3, 1),
        ("CCC", None, 1, "Air", 1, 3),
        ("DDD", None, 1, "Air", 1, 3),
        ("DDD", None, None, None, 4, 1),
        ("AAA", "ALPHA", 9, None, 0, 1),
    ], key=str)


def test_top_ports_take_the_first_name_of_equals(clean):
    # CCC and DDD tie for the third place of country 101; rows without a country have no place.
    assert rows(analysis.top_ports(clean)) == [
        (101, 1, "AAA", 3), (101, 2, "BBB", 3), (101, 3, "CCC", 1), (102, 1, "DDD", 4)
    ]


def test_first_days_of_january_belong_to_the_last_week_of_the_year_before(clean):
    assert rows(analysis.by_iso_week(clean)) == [(2015, 53, 3), (2016, 1, 8)]


def test_weekdays_and_their_share_of_the_port(clean):
    found = {r[:3]: r[3] for r in rows(analysis.by_port_weekday(clean.where("i94port = 'AAA' and count > 0")))}
    assert found == {("AAA", 6, 2): pytest.approx(2 / 3), ("AAA", 1, 1): pytest.approx(1 / 3)}


def test_days_without_arrivals_count_in_the_trailing_mean(clean):
    found = rows(analysis.port_daily_average(clean.where("i94port = 'AAA' and count > 0")))
    assert found == [
        ("AAA", date(2016, 1, 1), 2, pytest.approx(2 / 7)), ("AAA", date(2016, 1, 3), 1, pytest.approx(3 / 7))
    ]


def test_unlisted_states_are_one_group(clean, labels):
    assert rows(analysis.by_port_state(clean.where("count > 0"), labels)) == sorted([
        ("AAA", "TX", 2), ("AAA", "99", 1), ("BBB", "99", 3), ("CCC", None, 1), ("DDD", "TX", 5)
    ], key=str)


def test_age_bands_begin_at_full_tens(clean):
    assert rows(analysis.by_gender_age(clean.where("count > 0"))) == sorted([
        ("F", 30, 3), ("M", 40, 3), (None, None, 1), ("M", 0, 5)
    ], key=str)


def test_absent_codes_count_rows_and_values_without_nulls(clean, labels):
    states = labels.where("format_name = 'i94addrl'")
    # tx, ZZ and 99 are not listed; the missing state is no absent code.
    assert rows(absent_codes(clean, "i94addr", states, "code")) == [(3, 3)]
    modes = labels.where("format_name = 'i94model'")
    assert rows(absent_codes(clean, "i94mode", modes, "code", as_number=True)) == [(1, 1)]


def test_absent_keys_count_fact_rows(spark, clean):
    dimension = spark.createDataFrame([("AAA",), ("CCC",), (None,)], "port string")
    assert rows(absent_keys(clean, "i94port", dimension, "port")) == [(3,)]


def test_carriers_share_the_air_arrivals_of_their_port(spark):
    flights = [("AAA", 1.0, "XX", 3.0), ("AAA", 1.0, None, 1.0), ("AAA", 2.0, "XX", 9.0), ("BBB", 1.0, "YY", 2.0)]
    clean = spark.createDataFrame(flights, "i94port string, i94mode double, airline string, count double")
    assert rows(analysis.airline_shares(clean)) == [
        ("AAA", "XX", 3, 0.75), ("AAA", None, 1, 0.25), ("BBB", "YY", 2, 1.0)
    ]
