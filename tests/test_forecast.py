"""Forecasts and estimates of arrivals made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from starlight.functions.dates import EPOCH
from starlight.plans import forecast

START = dt.date(2016, 1, 1)  # a Friday
DAYS = 140


def counts(port, day):
    """A busy port with twice the arrivals on Sundays, and a small one without a rhythm."""
    return {"BIG": 200 if day.weekday() == 6 else 100, "TINY": 2}[port]


def arrivals(spark, test_factor=1):
    rows = []
    for i in range(DAYS):
        day = START + dt.timedelta(days=i)
        factor = test_factor if i >= DAYS - forecast.HORIZON else 1
        rows += [(port, float((day - EPOCH).days), float(counts(port, day) * factor)) for port in ("BIG", "TINY")]
    rows += [("NEW", rows[-1][1], 5.0), (None, 20460.0, 1.0), ("BIG", None, 1.0)]
    return spark.createDataFrame(rows, "i94port string, arrdate double, count double")


def test_forecast_follows_the_week_and_ignores_the_test_days(spark):
    found = forecast.tested_forecast(arrivals(spark)).toPandas()
    assert len(found) == 2 * 2 * forecast.HORIZON and set(found["port"]) == {"BIG", "TINY"}
    assert found["actual"].isna().sum() == 2 * forecast.HORIZON
    for row in found[found["port"] == "BIG"].itertuples():
        assert row.forecast == pytest.approx(counts("BIG", row.arrdate), rel=0.02)
    # Two arrivals a day say little about the week, so the small port takes part of the common one.
    assert found[found["port"] == "TINY"]["forecast"].between(1.5, 4).all()
    other = forecast.tested_forecast(arrivals(spark, test_factor=7)).toPandas()
    keys = ["port", "arrdate"]
    both = found.dropna().merge(other.dropna(), on=keys)
    assert len(both) == 2 * forecast.HORIZON and (both["actual_y"] == 7 * both["actual_x"]).all()
    assert both["forecast_x"].tolist() == both["forecast_y"].tolist()


def test_without_dated_arrivals_there_is_no_forecast(spark):
    assert forecast.tested_forecast(arrivals(spark).where("arrdate is null")).collect() == []


def test_estimates_complete_days_by_the_usual_delay(spark):
    # Half of each day's 40 records are filed on the day and half two days later.
    filings = []
    for i in range(40):
        day = START + dt.timedelta(days=i)
        filings += [(day, day, 20), (day, day + dt.timedelta(days=2), 20)]
    filings = spark.createDataFrame(filings, "arrdate date, filed date, records bigint")
    as_of = START + dt.timedelta(days=35)
    found = forecast.nowcast(filings, spark.createDataFrame([(as_of,)], "as_of date"), START).orderBy("arrdate").toPandas()
    assert found["known"].tolist() == [40] * 5 + [20] * 2 and found["final"].tolist() == [40] * 7
    assert found["estimate"].tolist() == pytest.approx([40.0] * 7)
