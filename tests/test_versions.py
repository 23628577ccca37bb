"""The version history of records made up for the test."""

from __future__ import annotations

from datetime import date

from starlight.plans.versions import read_history, record_versions, with_new_versions, write_history
from starlight.session import fresh_folder

NAN = float("nan")
FIELDS = "cicid double, depdate double, dtadfile string, gender string"
ROWS = [
    (1.0, NAN, "20160105", None),
    (1.0, NAN, "20160105", "M"),  # the same version: NULL comes last, so this one is it
    (1.0, NAN, "20160210", "M"),  # nothing changed
    (1.0, 20500.0, "20160301", None),
    (2.0, 5.0, None, "F"),
    (2.0, 5.0, "20161399", "F"),  # no real date
    (None, 1.0, "20160101", "F"),
]


def found(history):
    columns = ("cicid", "version", "gender", "valid_from", "valid_to", "is_current", "changed_columns")
    return [tuple(r) for r in history.select(*columns).orderBy("cicid", "version").collect()]


def test_versions_of_made_up_records(spark):
    a, b, c = date(2016, 1, 5), date(2016, 2, 10), date(2016, 3, 1)
    expected = [
        (1.0, 1, "M", a, b, False, None),
        (1.0, 2, "M", b, c, False, []),
        (1.0, 3, None, c, None, True, ["depdate", "gender"]),
        (2.0, 1, "F", None, None, False, None),
        (2.0, 2, "F", None, None, True, []),
    ]
    history = record_versions(spark.createDataFrame(ROWS, FIELDS))
    assert found(history) == expected
    uri = fresh_folder(spark, "history")
    write_history(history, uri)
    stored = read_history(spark, uri)
    assert stored.columns == history.columns and found(stored) == expected


def test_late_and_repeated_batches_give_the_history_of_all_rows(spark):
    rows = spark.createDataFrame(ROWS, FIELDS)
    history = record_versions(rows.where("dtadfile <> '20160210'"))
    for batch in (rows.where("dtadfile = '20160210'"), rows.where("cicid = 2"), rows.where("cicid = 2")):
        history = with_new_versions(history, batch)
    assert found(history) == found(record_versions(rows))
