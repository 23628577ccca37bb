"""Properties checked against plain-Python versions on generated inputs."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starlight.functions.dates import sas_date, text_date
from starlight.operators.cleaning import dedup_by_key, dedup_rows
from starlight.operators.keys import dense_ids

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
EPOCH = dt.date(1960, 1, 1)


def expected_sas_date(x):
    if x is None or math.isnan(x) or x == 0:
        return None
    days = math.floor(x)
    try:
        return EPOCH + dt.timedelta(days=days)
    except OverflowError:
        return None


def expected_text_date(s, fmt):
    if s is None or len(s) != 8 or not s.isdigit():
        return None
    try:
        return dt.datetime.strptime(s, fmt).date()
    except ValueError:
        return None


day_counts = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.floats(min_value=-1e7, max_value=1e7, allow_nan=False),
    st.integers(min_value=-800000, max_value=3000000).map(float),
)


@SETTINGS
@given(st.lists(day_counts, min_size=1, max_size=30))
def test_sas_date_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.d for r in df.select(sas_date("x").alias("d")).collect()]
    assert got == [expected_sas_date(v) for v in values]


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789", min_size=7, max_size=9),
    st.dates(min_value=dt.date(1, 1, 1)).map(lambda d: f"{d.month:02d}{d.day:02d}{d.year:04d}"),
    st.sampled_from(["D/S", "00000000", "02302016", "1231201 "]),
)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=30))
def test_text_date_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(text_date("s", "MMddyyyy").alias("d")).collect()]
    assert got == [expected_text_date(v, "%m%d%Y") for v in values]


keys = st.lists(st.one_of(st.none(), st.text(alphabet="abcAB ", max_size=3)), min_size=1, max_size=40)


@SETTINGS
@given(keys, st.integers(min_value=1, max_value=9))
def test_dense_ids_are_sorted_ranks(spark, values, parts):
    distinct = sorted(set(v for v in values if v is not None), key=lambda s: s.encode())
    if None in values:
        distinct.append(None)
    df = spark.createDataFrame([(v,) for v in set(values)], "k string").repartition(parts)
    got = {r.k: r.id for r in dense_ids(df, ["k"]).collect()}
    assert got == {k: i + 1 for i, k in enumerate(distinct)}


rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.one_of(st.none(), st.just(float("nan")), st.integers(0, 3).map(float)),
        st.sampled_from(["x", "y", None]),
    ),
    min_size=1,
    max_size=40,
)


def _sort_key(v):
    # Ascending, NaN above every number, NULL last.
    if v is None:
        return (2, 0)
    if isinstance(v, float) and math.isnan(v):
        return (1, 0)
    return (0, v)


@SETTINGS
@given(rows)
def test_dedup_by_key_keeps_smallest(spark, data):
    df = spark.createDataFrame(data, "k string, v double, w string")
    got = {r.k: (r.v, r.w) for r in dedup_by_key(df, ["k"]).collect()}
    expected = {}
    for k, v, w in data:
        cur = expected.get(k)
        cand = (v, w)
        if cur is None or (_sort_key(cand[0]), _sort_key(cand[1])) < (_sort_key(cur[0]), _sort_key(cur[1])):
            expected[k] = cand
    def norm(t):
        return tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in t)

    assert {k: norm(v) for k, v in got.items()} == {k: norm(v) for k, v in expected.items()}


@SETTINGS
@given(rows)
def test_dedup_rows_is_idempotent_and_complete(spark, data):
    df = spark.createDataFrame(data, "k string, v double, w string")
    once = dedup_rows(df)
    norm = {tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in data}
    assert once.count() == len(norm)
    assert dedup_rows(once).count() == once.count()
