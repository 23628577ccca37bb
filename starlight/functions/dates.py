"""Date decoding.

Arrival files count days from 1960-01-01.  A day count decodes to that epoch
plus the count's floor in days.  NULL, NaN and -- as the source files use it for
"unknown" -- exactly 0 decode to NULL, and so do counts whose date would fall
outside years 1-9999.  Character dates are parsed strictly: anything that is
not eight digits forming a real calendar date is NULL, never an error.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = _dt.date(1960, 1, 1)
# Day counts of 0001-01-01 and 9999-12-31 relative to the epoch.
MIN_DAY = (_dt.date(1, 1, 1) - EPOCH).days
MAX_DAY = (_dt.date(9999, 12, 31) - EPOCH).days


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sas_date(c: Column | str, zero_is_null: bool = True) -> Column:
    """Decode a day count since 1960-01-01 into a DATE."""
    x = _col(c)
    valid = x.isNotNull() & ~F.isnan(x) & (x >= F.lit(MIN_DAY)) & (x < F.lit(MAX_DAY + 1))
    if zero_is_null:
        valid = valid & (x != F.lit(0.0))
    return F.when(valid, F.date_add(F.lit(EPOCH), F.floor(x).cast("int")))


def text_date(c: Column | str, pattern: str) -> Column:
    """Parse eight-digit character dates such as ``yyyyMMdd`` or ``MMddyyyy``."""
    x = _col(c)
    return F.when(x.rlike("^[0-9]{8}$"), F.try_to_date(x, pattern))


def calendar_parts(c: Column | str) -> dict[str, Column]:
    """Calendar parts of a date: day, ISO week and week-year, month, year, weekday.

    ``weekday`` runs from 1 (Sunday) to 7 (Saturday).  ``year`` is the calendar
    year; ``iso_week_year`` is the year the ISO week belongs to, so 2016-01-01
    is week 53 of week-year 2015 but calendar year 2016.
    """
    d = _col(c)
    return {
        "day": F.dayofmonth(d),
        "iso_week": F.weekofyear(d),
        "iso_week_year": F.extract(F.lit("YEAROFWEEK"), d).cast("int"),
        "month": F.month(d),
        "year": F.year(d),
        "weekday": F.dayofweek(d),
    }
