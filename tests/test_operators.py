"""Edge cases of the generic operators, on small tables built here."""

from __future__ import annotations

import datetime as dt
import random

from starlight.functions.dates import calendar_parts, sas_date, text_date
from starlight.operators.cleaning import (
    dedup_by_key,
    dedup_rows,
    drop_empty_rows,
    filter_year,
    impute_group_mean,
    latest_per_key,
)
from starlight.operators.keys import dense_ids
from starlight.operators.profiling import drop_sparse_columns, missing_profile, sparse_column_names
from starlight.operators.quality import (
    check_count_parity,
    check_not_empty,
    check_types,
    check_unique_key,
)

NAN = float("nan")


def test_missing_profile_types(spark):
    df = spark.createDataFrame(
        [(None, None, dt.date(2016, 1, 1)), (NAN, "", None), (1.0, "NaN", None), (2.0, "x", None)],
        "d double, s string, day date",
    )
    got = {r.column_name: (r.missing_count, r.row_count, r.missing_ratio) for r in missing_profile(df).collect()}
    assert got == {"d": (2, 4, 0.5), "s": (1, 4, 0.25), "day": (3, 4, 0.75)}


def test_missing_profile_empty_table(spark):
    df = spark.createDataFrame([], "d double, s string")
    rows = missing_profile(df).collect()
    assert [(r.missing_count, r.row_count, r.missing_ratio) for r in rows] == [(0, 0, None)] * 2
    assert drop_sparse_columns(df).columns == ["d", "s"]


def test_sparse_threshold_is_strict(spark):
    df = spark.createDataFrame(
        [(None, None), (None, None), (1, None), (2, 3)], "half int, three_quarters int"
    )
    assert sparse_column_names(df, 0.5) == ["three_quarters"]


def test_drop_empty_rows_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(NAN, None), (None, None), (None, ""), (1.0, None)], "d double, s string")
    assert drop_empty_rows(df).count() == 2


def test_dedup_rows_nan_equal(spark):
    df = spark.createDataFrame([(NAN, None), (NAN, None), (1.0, "a"), (1.0, "a "), (None, None)], "d double, s string")
    assert dedup_rows(df).count() == 4


def test_dedup_by_key_survivor(spark):
    df = spark.createDataFrame(
        [("k", None, "z"), ("k", 7.0, "a"), ("k", 5.0, "b"), ("j", None, None)], "key string, t double, o string"
    )
    got = {r.key: (r.t, r.o) for r in dedup_by_key(df, ["key"]).collect()}
    assert got == {"k": (5.0, "b"), "j": (None, None)}


def test_latest_per_key(spark):
    df = spark.createDataFrame(
        [(1, "20160101", "b"), (1, "20160301", "z"), (1, "20160301", "a"), (2, None, "q"), (2, "20150101", "r")],
        "id int, filed string, v string",
    )
    got = {r.id: (r.filed, r.v) for r in latest_per_key(df, ["id"], "filed").collect()}
    assert got == {1: ("20160301", "a"), 2: ("20150101", "r")}


def test_sas_date_decoding(spark):
    values = [20545.0, 20545.9, -0.5, 0.0, None, NAN, 1e12]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.d for r in df.select(sas_date("x").alias("d")).collect()]
    assert got == [dt.date(2016, 4, 1), dt.date(2016, 4, 1), dt.date(1959, 12, 31), None, None, None, None]


def test_sas_date_bounds(spark):
    df = spark.createDataFrame([(-715509.0,), (-715510.0,), (2936549.5,), (2936550.0,)], "x double")
    got = [r.d for r in df.select(sas_date("x").alias("d")).collect()]
    assert got == [dt.date(1, 1, 1), None, dt.date(9999, 12, 31), None]


def test_text_dates(spark):
    df = spark.createDataFrame([("20160401",), ("20160231",), ("00000000",), ("2016041",), ("D/S",), (None,)], "s string")
    got = [r.d for r in df.select(text_date("s", "yyyyMMdd").alias("d")).collect()]
    assert got == [dt.date(2016, 4, 1), None, None, None, None, None]


def test_calendar_parts_new_year(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 1),)], "d date")
    p = calendar_parts("d")
    r = df.select(*[v.alias(k) for k, v in p.items()]).first()
    assert (r.year, r.iso_week, r.iso_week_year, r.weekday, r.day, r.month) == (2016, 53, 2015, 6, 1, 1)


def test_impute_group_mean(spark):
    df = spark.createDataFrame(
        [("A", 1.0), ("A", None), ("A", 3.0), ("A", NAN), ("B", None), ("B", NAN)], "g string, v double"
    )
    got = sorted((r.g, r.v) for r in impute_group_mean(df, "v", ["g"]).collect())
    assert got[:4] == [("A", 1.0), ("A", 2.0), ("A", 2.0), ("A", 3.0)]
    assert got[4:] == [("B", None), ("B", None)]


def test_filter_year_default_latest(spark):
    df = spark.createDataFrame(
        [(dt.date(2012, 12, 1),), (dt.date(2013, 1, 1),), (dt.date(2013, 9, 1),), (None,)], "d date"
    )
    assert sorted(r.d for r in filter_year(df, "d").collect()) == [dt.date(2013, 1, 1), dt.date(2013, 9, 1)]
    assert filter_year(df, "d", 2012).count() == 1


def test_dense_ids_independent_of_partitioning(spark):
    keys = [("b",), ("a",), (None,), ("c",), ("aa",)]
    one = spark.createDataFrame(keys, "k string").coalesce(1)
    seven = spark.createDataFrame(keys, "k string").repartition(7)
    expected = {"a": 1, "aa": 2, "b": 3, "c": 4, None: 5}
    for df in (one, seven):
        assert {r.k: r.id for r in dense_ids(df, ["k"]).collect()} == expected


def test_dense_ids_many_keys(spark):
    rng = random.Random(7)
    vals = list({rng.randint(0, 10**6) for _ in range(3000)})
    df = spark.createDataFrame([(v,) for v in vals], "k long").repartition(5)
    got = {r.k: r.id for r in dense_ids(df, ["k"], partitions=13).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(vals))}


def test_quality_checks(spark):
    empty = spark.createDataFrame([], "a int")
    three = spark.createDataFrame([(1,), (2,), (3,)], "a int")
    two = spark.createDataFrame([(1,), (2,)], "a int")
    assert check_not_empty(empty, "e").first().passed is False
    assert check_not_empty(three, "t").first().observed == 3
    assert check_count_parity(three, three, "s", "l").first().passed is True
    assert check_count_parity(three, two, "s", "l").first().passed is False
    keys = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (None, "b"), (2, "c")], "k int, v string")
    r = check_unique_key(keys, "t", ["k"]).first()
    assert (r.null_keys, r.repeated_rows, r.passed) == (1, 2, False)


def test_check_types(spark):
    df = spark.createDataFrame(
        [(1.0, "20160101"), (1.5, "20161301"), (NAN, "2016010"), (float("inf"), None), (None, "abcdefgh")],
        "n double, d string",
    )
    got = {r.column_name: r.misfits for r in check_types(df, ["n"], {"d": "yyyyMMdd"}).collect()}
    assert got == {"n": 3, "d": 3}


def test_rename_rejects_unknown_columns(spark):
    from starlight.operators.columns import rename_columns

    df = spark.createDataFrame([(1, 2)], "cicid int, i94res int")
    assert rename_columns(df, {"cicid": "record_id"}).columns == ["record_id", "i94res"]
    try:
        rename_columns(df, {"ccid": "record_id"})
    except ValueError as e:
        assert "ccid" in str(e)
    else:
        raise AssertionError("renaming a missing column must fail")


def test_lookup_key_listed_twice_does_not_multiply_rows(spark):
    from starlight.operators.lookups import attach

    df = spark.createDataFrame([(1,), (2,), (None,)], "code int")
    codes = spark.createDataFrame([(1, "B"), (1, "A"), (3, "C")], "k int, label string")
    got = sorted(attach(df, codes, df["code"], "k", "label", "name").collect(), key=str)
    assert [tuple(r) for r in got] == [(1, "A"), (2, None), (None, None)]


def test_scale_settings_size_partitions():
    from starlight.tuning import scale_settings

    small = scale_settings(10 * 1024**2)
    big = scale_settings(100 * 1024**4)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
