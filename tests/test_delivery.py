"""Delivered text files, their quarantine and the audit of source rows."""

from __future__ import annotations

import pytest

from starlight.plans import audit
from starlight.plans.delivery import Delivery, build_from_files
from starlight.session import fresh_folder
from tests.conftest import data_dir

CITY = "City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;Foreign-born;Average Household Size;State Code;Race;Count"


def deliver(spark, **texts):
    root = fresh_folder(spark, "delivery")
    for name, lines in texts.items():
        spark.createDataFrame([("\n".join(lines),)], "value string").coalesce(1).write.text(f"{root}/{name}")
    files = Delivery(f"{data_dir('sf0.001')}/arrivals.parquet", *(f"{root}/{n}" for n in Delivery._fields[1:]))
    return root, files


def test_unreadable_rows_are_set_aside_and_counted(spark):
    root, files = deliver(
        spark,
        temperatures=[
            "Country,dt,AverageTemperature,AverageTemperatureUncertainty,City,Latitude,Longitude",
            'Aland,2000-01-01,1.5,0.1,"Two\nlines, one ""city""",1N,1E',
            "Aland,2000-13-01,1.5,0.1,Town,1N,1E",
            "Aland,2000-02-01,warm,0.1,Town,1N,1E",
        ],
        demographics=[CITY, "Town;State;30.5;1;1;2;1;1;2.5;ST;a;2", "Town;State;30.5;1.5;1;2;1;1;2.5;ST;b;2"],
        country_codes=["Code,Name", '101," ALAND, REP. OF "', "x,y"],
    )
    report = build_from_files(spark, files, f"{root}/staged", f"{root}/warehouse").where("stage = 'source'")
    found = {r["table_name"]: (r["row_count"], r["quarantined"], r["passed"]) for r in report.collect()}
    assert found == {"temperatures": (1, 2, True), "demographics": (1, 1, True), "country_codes": (1, 1, True)}
    assert spark.read.parquet(f"{root}/staged/temperatures").first()["City"] == 'Two\nlines, one "city"'
    assert spark.read.parquet(f"{root}/staged/country_codes").first()["Name"] == " ALAND, REP. OF "


def test_a_delivery_without_readable_cities_fails(spark):
    root, files = deliver(
        spark,
        temperatures=["dt,AverageTemperature,AverageTemperatureUncertainty,City,Country,Latitude,Longitude"],
        demographics=[CITY, ";".join("x" * 12)],
        country_codes=["Code,Name", "101,ALAND"],
    )
    with pytest.raises(RuntimeError, match="demographics"):
        build_from_files(spark, files, f"{root}/staged", f"{root}/warehouse")


def test_rows_left_out_are_stored_with_their_outcome(spark):
    nan = float("nan")
    fields = "dt string, AverageTemperature double, AverageTemperatureUncertainty double, City string, Country string"
    rows = [("2000-01-01", 2.0, 1.0, "A", "x")] * 3 + [("2000-01-01", 1.0, 1.0, "A", "X"), ("2000-01-01", nan, 1.0, "A", "X")]
    met = audit.temperature_outcomes(spark.createDataFrame(rows, fields)).collect()
    assert {(r["AverageTemperature"], r["outcome"], r["copies"]) for r in met if r["outcome"] != "incomplete"} == {
        (1.0, "kept", 1), (2.0, "repeated", 3)
    }
    assert [r["copies"] for r in met if r["outcome"] == "incomplete"] == [1]


def test_drift_between_monthly_files(spark):
    nan = float("nan")
    fields = "i94yr double, i94mon double, gender string, i94bir double"
    # March follows January; the rows without a month belong to no file.
    rows = [(2016.0, 1.0, "M", 1.0), (2016.0, 1.0, None, 1.0), (2016.0, 3.0, "M", nan), (2016.0, 3.0, "F", None), (2016.0, None, "M", 1.0)]
    expected = {
        (1, "gender", 0.5, False, None, None), (1, "i94bir", 0.0, False, None, None),
        (3, "gender", 0.0, False, 0.5, 0.5), (3, "i94bir", 1.0, True, 0.0, 1.0),
    }
    for repeats in (1, 3):
        drift = audit.file_drift(spark.createDataFrame(rows * repeats, fields))
        assert {tuple(r)[1:] for r in drift.collect()} == expected
