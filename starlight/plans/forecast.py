"""Daily arrivals of each port, forecast for four weeks, and totals of days not fully filed yet.

A port's forecast is the level of the last four weeks over all ports, times the port's share of
it, times the port's rhythm over the week.  Single ports are too small to measure share and rhythm
from a few weeks, so both are drawn towards what is expected without them: the port's share of
all history, and the week over all ports.  How strongly, follows from how much more the counts
differ from that expectation than chance alone would make them.

The model needs one sum for each port and weekday, so any number of records is reduced in one
aggregation, and ports are forecast in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlight.functions.dates import sas_date
from starlight.plans.analysis import arrivals_sum
from starlight.plans.cleaning import clean_arrivals_df
from starlight.plans.staging import file_months
from starlight.plans.versions import record_versions
from starlight.session import read_table, work_root

HORIZON = 28  # days that are forecast, and days that the present level is taken from


def spread(rows: DataFrame, seen: Column, expected: Column) -> float:
    """The variance of ``seen / expected`` beyond that of counts which only vary by chance."""
    beyond = F.sum((seen - expected) ** 2 - expected) / F.sum(expected * expected)
    return max(rows.where(expected > 0).agg(beyond).first()[0] or 0.0, 0.0)


def _factor(seen: Column, expected: Column, variance: float | Column) -> Column:
    """``seen / expected``, drawn towards 1 the more chance there is in it."""
    return (seen * variance + 1) / (expected * variance + 1)


def port_rates(daily: DataFrame, until: dt.date) -> DataFrame:
    """``port, weekday, rate``: expected arrivals a day, learned from the days before ``until``.

    ``daily`` has ``port, arrdate, arrivals``.  Weekdays run from 1 (Sunday) to 7.
    """
    work_root(daily.sparkSession)  # the checkpoint goes to the shared folder
    recent = F.col("arrdate") >= F.lit(until - dt.timedelta(days=HORIZON))
    weekdays = F.explode(F.sequence(F.lit(1), F.lit(7)))
    before = daily.where(F.col("arrdate") < F.lit(until))
    sums = before.groupBy("port", F.dayofweek("arrdate").alias("weekday")).agg(
        F.sum("arrivals").alias("seen"), F.sum(F.when(recent, F.col("arrivals")).otherwise(0)).alias("recent")
    ).checkpoint()
    by_day = {r["weekday"]: r["seen"] for r in sums.groupBy("weekday").agg(F.sum("seen").alias("seen")).collect()}
    total, level = sums.agg(F.sum("seen"), F.sum("recent")).first()
    ports = sums.groupBy("port").agg(F.sum("seen").alias("all"), F.sum("recent").alias("recent"))
    if not total:
        return ports.select("port", weekdays.alias("weekday"), F.lit(0.0).alias("rate"))

    expected = F.col("all") * (level / total)
    level_spread = spread(ports, F.col("recent"), expected)
    ports = ports.withColumn("level", expected * _factor(F.col("recent"), expected, level_spread) / HORIZON)

    # The week over all ports, itself drawn towards seven equal days.
    week = daily.sparkSession.createDataFrame(
        [(day, float(by_day.get(day, 0)), total / 7) for day in range(1, 8)], "weekday int, seen double, expected double"
    )
    week_spread = spread(week, F.col("seen"), F.col("expected"))
    week = week.select("weekday", _factor(F.col("seen"), F.col("expected"), week_spread).alias("week"))
    grid = ports.select("port", "all", "level", weekdays.alias("weekday")).join(F.broadcast(week), "weekday")
    grid = grid.join(sums.select("port", "weekday", "seen"), ["port", "weekday"], "left").fillna(0, ["seen"])
    expected = F.col("all") * F.col("week") / 7
    rhythm = _factor(F.col("seen"), expected, spread(grid, F.col("seen"), expected))
    return grid.select("port", "weekday", (F.col("level") * F.col("week") * rhythm).alias("rate"))


def forecast(daily: DataFrame, start: dt.date) -> DataFrame:
    """``port, arrdate, forecast`` for the days from ``start`` on, learned from the days before it."""
    day = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=HORIZON - 1)), F.expr("interval 1 day")))
    days = daily.sparkSession.range(1).select(day.alias("arrdate"))
    days = days.select("arrdate", F.dayofweek("arrdate").alias("weekday"))
    return port_rates(daily, start).join(F.broadcast(days), "weekday").select(
        "port", "arrdate", F.col("rate").alias("forecast")
    )


def tested_forecast(clean: DataFrame) -> DataFrame:
    """``port, arrdate, actual, forecast``: the last four weeks, to test the method, and the next four.

    The last weeks are forecast from the days before them alone.  ``actual`` is NULL for days to
    come.  Ports seen only in the last four weeks, and records without port or date, are left out.
    """
    work_root(clean.sparkSession)  # the checkpoint goes to the shared folder
    dated = clean.select(F.col("i94port").alias("port"), sas_date("arrdate").alias("arrdate"), "count")
    daily = dated.dropna(subset=["port", "arrdate"]).groupBy("port", "arrdate").agg(arrivals_sum()).checkpoint()
    last = daily.agg(F.max("arrdate")).first()[0]
    if last is None:
        return daily.select("port", "arrdate", F.col("arrivals").alias("actual"), F.lit(0.0).alias("forecast"))
    test, future = last - dt.timedelta(days=HORIZON - 1), last + dt.timedelta(days=1)
    tested = forecast(daily, test).join(daily, ["port", "arrdate"], "left")
    tested = tested.select("port", "arrdate", F.coalesce("arrivals", F.lit(0)).alias("actual"), "forecast")
    known = tested.select("port").distinct()
    coming = forecast(daily, future).join(known, "port", "left_semi")
    return tested.unionByName(coming.withColumn("actual", F.lit(None).cast("bigint")))


def port_arrivals_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each port's daily arrivals of the next four weeks, and of the last four as a test."""
    return tested_forecast(clean_arrivals_df(read_table(spark, source_dir, "arrivals")))


# -- days that are not fully filed yet ------------------------------------------------

RECENT = 7  # the latest days, for which totals are estimated
LATEST_FILING = 14  # days after arrival by which nearly every record is filed


def nowcast(filings: DataFrame, as_of: DataFrame, first_day: dt.date) -> DataFrame:
    """``as_of, arrdate, known, final, estimate`` of the :data:`RECENT` days up to each ``as_of``.

    ``filings`` counts ``records`` by ``arrdate`` and ``filed``; arrivals are recorded from
    ``first_day`` on.  ``known`` are the records filed by ``as_of``, ``final`` all of them.

    What share of a day is filed so many days later is learned from the days before it: the records
    filed ``k`` days after arrival, over those filed by then, on days that are ``k`` days old.  The
    rest of a day is expected to be that of a usual day, drawn towards the day's own known records
    as far as days differ more than by chance.  Records filed after ``as_of`` have no influence.
    """
    work_root(filings.sparkSession)  # the checkpoint goes to the shared folder
    age, delay = F.datediff("as_of", "arrdate"), F.datediff("filed", "arrdate")
    by_then = filings.where(F.col("arrdate") >= F.lit(first_day)).join(F.broadcast(as_of), F.col("filed") <= F.col("as_of"))
    by_then = by_then.withColumns({"age": age, "delay": F.greatest(delay, F.lit(0))}).where(
        (F.col("age") >= 0) & (F.col("age") < HORIZON)
    ).groupBy("as_of", "arrdate", "age", "delay").agg(F.sum("records").alias("records")).checkpoint()

    later = F.explode(F.sequence(F.lit(1), F.lit(LATEST_FILING)))
    steps = by_then.withColumn("k", later).where("age >= k and delay <= k").groupBy("as_of", "k").agg(
        F.sum(F.when(F.col("delay") < F.col("k"), F.col("records")).otherwise(0)).alias("before"),
        F.sum("records").alias("by"),
    )
    ages = F.explode(F.sequence(F.lit(0), F.lit(HORIZON - 1)))
    days = as_of.select("as_of", ages.alias("age")).withColumn("arrdate", F.date_sub("as_of", F.col("age")))
    days = days.where(F.col("arrdate") >= F.lit(first_day))
    # One step of the product for each later day of filing; a step without records changes nothing.
    step = F.aggregate(
        F.collect_list(F.when((F.col("k") > F.col("age")) & (F.col("by") > 0), F.col("before") / F.col("by"))),
        F.lit(1.0),
        lambda a, x: a * x,
    )
    filed_share = days.join(steps, "as_of", "left").groupBy("as_of", "age", "arrdate").agg(step.alias("share"))
    known = by_then.groupBy("as_of", "arrdate").agg(F.sum("records").alias("known"))
    seen = filed_share.join(known, ["as_of", "arrdate"], "left").fillna(0, ["known"])
    usual = seen.groupBy("as_of").agg(F.try_divide(F.sum("known"), F.sum("share")).alias("usual"))
    expected = F.col("usual") * F.col("share")
    seen = seen.join(usual, "as_of").fillna(0.0, ["usual"]).withColumn("expected", expected)
    beyond = F.sum((F.col("known") - F.col("expected")) ** 2 - F.col("expected"))
    variance = seen.groupBy("as_of").agg(
        F.greatest(F.try_divide(beyond, F.sum(F.col("expected") ** 2)), F.lit(0.0)).alias("variance")
    )
    final = filings.groupBy("arrdate").agg(F.sum("records").alias("final"))
    to_come = F.col("usual") * (1 - F.col("share")) * _factor(F.col("known"), F.col("expected"), F.col("variance"))
    return (
        seen.where(F.col("age") < RECENT)
        .join(variance.fillna(0.0), "as_of")
        .join(final, "arrdate", "left")
        .select(
            "as_of", "arrdate", "known", F.coalesce("final", F.lit(0)).alias("final"), (F.col("known") + to_come).alias("estimate")
        )
    )


def recent_arrivals_nowcast(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest week's arrivals as filed by the end of each file month, and what they will come to."""
    raw = read_table(spark, source_dir, "arrivals")
    months = file_months(raw)
    as_of = months.select(F.last_day("month").alias("as_of"))
    first_day = months.agg(F.min("month")).first()[0]
    first = record_versions(raw).where("version = 1")
    days = first.select(sas_date("arrdate").alias("arrdate"), F.col("valid_from").alias("filed")).dropna()
    work_root(spark)  # the checkpoint goes to the shared folder
    # One row for each pair of days, kept because the estimate and the final totals both read them.
    filings = days.groupBy("arrdate", "filed").agg(F.count("*").alias("records")).checkpoint()
    return nowcast(filings, as_of, first_day)
