"""Warehouse semantics on small tables built here, and the approximate jobs
against exact computations."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starlight.plans import analysis
from starlight.plans.analysis import climate_correlation, distinct_admissions, state_demographics
from starlight.plans.cleaning import clean_arrivals_df
from starlight.plans.refresh import refresh_by_month
from starlight.plans.staging import compact_records, stage_raw_arrivals, upsert_latest_records
from starlight.plans.star import build_dim_country, build_dim_visa, build_fact_arrivals
from starlight.session import fresh_folder, read_table
from starlight.sources import schemas
from tests.compare import diff
from tests.conftest import data_dir

ARRIVAL_COLS = schemas.ARRIVALS.fieldNames()


def arrivals(spark, rows):
    """Arrival rows from partial dicts; unspecified columns are NULL."""
    full = [tuple(r.get(c) for c in ARRIVAL_COLS) for r in rows]
    return spark.createDataFrame(full, schemas.ARRIVALS)


def test_clean_arrivals_drops_sparse_candidates_only(spark):
    # Arrival records made up for the test.
    rows = [
        {"cicid": 1.0, "i94mon": 4.0, "visapost": "A", "insnum": None, "count": 1.0},
        {"cicid": 1.0, "i94mon": 4.0, "visapost": None, "insnum": None, "count": 1.0},
        {"cicid": 2.0, "i94mon": 4.0, "visapost": None, "insnum": "9", "count": 1.0},
        {},
    ]
    clean = clean_arrivals_df(arrivals(spark, rows))
    assert "visapost" not in clean.columns  # a sparse candidate
    assert "insnum" in clean.columns  # sparse, but not a candidate
    assert clean.count() == 2  # rows differing only in visapost merge; the empty row goes


def test_fact_keeps_null_visa_type_with_null_key(spark):
    a = arrivals(spark, [{"cicid": 1.0, "visatype": "WT"}, {"cicid": 2.0, "visatype": None}])
    dim = build_dim_visa(a)
    assert {r.visatype: r.visa_type_key for r in dim.collect()} == {"WT": 1, None: 2}
    fact = {r.record_id: r.visa_type_key for r in build_fact_arrivals(a, dim).collect()}
    assert fact == {1.0: 1, 2.0: None}


def test_country_names_match_trimmed_and_upper_cased(spark):
    a = arrivals(spark, [{"i94res": 101.0}, {"i94res": 102.0}, {"i94res": 999.0}])
    # Country names and temperatures made up for the test.
    codes = spark.createDataFrame([(101, "ALPHA "), (102, "BETA, REP. OF")], "Code long, Name string")
    temps = spark.createDataFrame(
        [("alpha", 10.0), (" Alpha ", 20.0), ("BETA", 5.0)], "Country string, AverageTemperature double"
    )
    got = {r.country_code: (r.country_name, r.average_temperature) for r in build_dim_country(a, temps, codes).collect()}
    assert got == {101: ("ALPHA", 15.0), 102: ("BETA, REP. OF", None), 999: (None, None)}


def test_constant_temperature_gives_null_correlation(spark):
    rows = [(1, "A", 10.0, 5), (2, "B", 10.0, 7), (3, "C", 10.0, 9)]
    df = spark.createDataFrame(rows, "country_code int, country_name string, average_temperature double, arrivals long")
    r = climate_correlation(df).first()
    assert (r.countries, r.correlation) == (3, None)
    one = climate_correlation(df.limit(1)).first()
    assert (one.countries, one.correlation) == (1, None)


def test_city_counted_once_per_state(spark):
    # A made-up city with one row per race group.
    demo = spark.createDataFrame(
        [("Town", "Texas", "TX", r, 100, 10, 5) for r in ("A", "B", "C")],
        "city string, state string, state_code string, race string, total_population int, foreign_born int, number_of_veterans int",
    )
    a = arrivals(spark, [{"cicid": 1.0, "i94addr": "TX", "count": 1.0}, {"cicid": 2.0, "i94addr": "TX", "count": 1.0}])
    r = state_demographics(a, demo).first()
    assert (r.state_code, r.arrivals, r.population, r.foreign_born_share) == ("TX", 2, 100, 0.1)


def test_refresh_is_idempotent_and_keeps_keys(spark):
    uri = fresh_folder(spark, "test-refresh")
    # Two made-up monthly batches.
    a = arrivals(
        spark,
        [
            {"cicid": 1.0, "i94mon": 1.0, "visatype": "WT", "count": 1.0},
            {"cicid": 2.0, "i94mon": 1.0, "visatype": "B2", "count": 1.0},
            {"cicid": 3.0, "i94mon": 2.0, "visatype": "AA", "count": 1.0},
            {"cicid": 4.0, "i94mon": 2.0, "visatype": None, "count": 1.0},
            {"cicid": 5.0, "i94mon": 2.0, "visatype": "WT", "count": 1.0},
        ],
    )
    first = {tuple(r) for r in refresh_by_month(spark, a, uri, [1, 2]).collect()}
    assert first == {("B2", 1, 1, 1), ("WT", 2, 1, 2), ("AA", 3, 2, 1), (None, 4, 2, 0)}
    again = {tuple(r) for r in refresh_by_month(spark, a, uri, [2]).collect()}
    assert again == first


def test_refresh_matches_full_load(spark):
    folder = data_dir("sf0.001")
    uri = fresh_folder(spark, "test-refresh")
    raw = read_table(spark, folder, "arrivals")
    usage = refresh_by_month(spark, raw, uri, [1, 2, 3])
    fact_rows = usage.agg(F.sum("fact_rows")).first()[0]
    clean = clean_arrivals_df(raw.where(F.col("i94mon").isin(1.0, 2.0, 3.0)))
    assert fact_rows == clean.where(F.col("visatype").isNotNull()).count()
    keys = [r.visa_type_key for r in usage.orderBy("visa_type_key").collect()]
    assert keys == list(range(1, len(keys) + 1))


def test_upsert_in_batches_equals_one_load(spark):
    raw = read_table(spark, data_dir("sf0.001"), "arrivals")
    once = upsert_latest_records(spark, raw, fresh_folder(spark, "test-upsert"))
    uri = fresh_folder(spark, "test-upsert")
    upsert_latest_records(spark, raw.where(F.col("i94mon") <= 6), uri)
    twice = upsert_latest_records(spark, raw.where(~(F.col("i94mon") <= 6) | F.col("i94mon").isNull()), uri)
    assert not diff(once.collect(), twice.collect())
    assert twice.select("cicid").distinct().count() == twice.count()


def test_small_batch_leaves_the_record_table_and_compaction_drops_old_versions(spark):
    # Arrival records made up for the test: 1 is re-sent, 2 is re-sent with an older date.
    first = [{"cicid": 1.0, "dtadfile": "20160401"}, {"cicid": 2.0, "dtadfile": "20160405"}, {"dtadfile": "20160409"}]
    later = [{"cicid": 1.0, "dtadfile": "20160501", "depdate": 7.0}, {"cicid": 2.0, "dtadfile": "20160301"}]
    uri = fresh_folder(spark, "test-upsert")
    upsert_latest_records(spark, arrivals(spark, first), uri)
    before = set(spark.read.parquet(uri).inputFiles())
    upsert_latest_records(spark, arrivals(spark, later), uri)
    again = upsert_latest_records(spark, arrivals(spark, later), uri)
    expected = [(1.0, "20160501", 7.0), (2.0, "20160405", None)]
    assert sorted(tuple(r) for r in again.select("cicid", "dtadfile", "depdate").collect()) == expected
    assert before < set(spark.read.parquet(uri).inputFiles())
    compacted = compact_records(spark, uri, fresh_folder(spark, "test-upsert"))
    assert sorted(tuple(r) for r in compacted.select("cicid", "dtadfile", "depdate").collect()) == expected


def test_raw_stage_rerun_replaces_partitions(spark):
    root = fresh_folder(spark, "test-stage")
    path = os.path.join(data_dir("sf0.001"), "arrivals.parquet")
    first = sorted(map(tuple, stage_raw_arrivals(spark, path, f"{root}/s", f"{root}/q", "a").collect()), key=str)
    second = sorted(map(tuple, stage_raw_arrivals(spark, path, f"{root}/s", f"{root}/q", "a").collect()), key=str)
    assert first == second
    total = sum(r[3] for r in first)
    assert total == read_table(spark, data_dir("sf0.001"), "arrivals").count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_admissions_within_allowed_error(spark, scale):
    raw = read_table(spark, data_dir(scale), "arrivals")
    est = {r.port: r.admissions for r in distinct_admissions(raw).collect()}
    exact = {
        r.i94port: r.n
        for r in raw.groupBy("i94port").agg(F.countDistinct("admnum").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for port, n in exact.items():
        if n < 100:
            assert est[port] == n, port
        else:
            assert abs(est[port] - n) <= 0.05 * n, port


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_age_quartiles_rank_error(spark, scale):
    folder = data_dir(scale)
    clean = clean_arrivals_df(read_table(spark, folder, "arrivals"))
    got = {r.visatype: r for r in analysis.age_quartiles(clean).collect()}
    ages = (
        clean.where(F.col("i94bir").isNotNull() & ~F.isnan("i94bir") & (F.col("i94bir") >= 0))
        .groupBy("visatype").agg(F.sort_array(F.collect_list("i94bir")).alias("a")).collect()
    )
    for r in ages:
        a = r.a
        g = got[r.visatype]
        assert g.travellers == len(a)
        for q, v in ((0.25, g.p25), (0.5, g.p50), (0.75, g.p75)):
            assert v in a
            lo = a.index(v) + 1
            hi = len(a) - a[::-1].index(v)
            target = q * len(a)
            slack = 0.01 * len(a) + 1
            assert lo - slack <= target <= hi + slack, (r.visatype, q)


def test_refresh_keeps_date_and_country_dimensions(spark):
    folder = data_dir("sf0.001")
    uri = fresh_folder(spark, "test-refresh")
    raw = read_table(spark, folder, "arrivals")
    temps, codes = read_table(spark, folder, "temperatures"), read_table(spark, folder, "country_codes")
    refresh_by_month(spark, raw, uri, [1, 2], temps, codes)
    dates_before = {r.arrdate: r.id for r in spark.read.parquet(f"{uri}/immigration_arrdate").collect()}
    refresh_by_month(spark, raw, uri, [3, 2], temps, codes)
    dates = spark.read.parquet(f"{uri}/immigration_arrdate")
    after = {r.arrdate: r.id for r in dates.collect()}
    assert all(after[d] == i for d, i in dates_before.items())
    assert sorted(after.values()) == list(range(1, len(after) + 1))
    country = spark.read.parquet(f"{uri}/country")
    assert country.count() == country.select("country_code").distinct().count()
    three = clean_arrivals_df(raw.where(F.col("i94mon").isin(1.0, 2.0, 3.0)))
    assert country.count() == three.select("i94res").distinct().count()


def test_star_queried_in_sql_over_views(spark):
    from starlight.plans.warehouse import build_warehouse, register_views

    uri = fresh_folder(spark, "test-views")
    build_warehouse(spark, data_dir("sf0.001"), uri)
    assert register_views(spark, uri) == ["immigration_fact", "immigration_arrdate", "country", "visa", "demographics"]
    by_sql = spark.sql(
        "SELECT v.visatype, count(*) AS n FROM immigration_fact f JOIN visa v USING (visa_type_key) "
        "GROUP BY v.visatype"
    )
    clean = clean_arrivals_df(read_table(spark, data_dir("sf0.001"), "arrivals"))
    direct = clean.where(F.col("visatype").isNotNull()).groupBy("visatype").count()
    assert sorted(map(tuple, by_sql.collect())) == sorted(map(tuple, direct.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stay_quartiles_rank_error(spark, scale):
    from starlight.functions.dates import sas_date

    clean = clean_arrivals_df(read_table(spark, data_dir(scale), "arrivals"))
    got = {r.country_code: r for r in analysis.stay_quartiles(clean).collect()}
    stays = (
        clean.select(F.col("i94res").cast("int").alias("c"),
                     F.datediff(sas_date("depdate"), sas_date("arrdate")).alias("s"))
        .where(F.col("s") >= 0)
        .groupBy("c").agg(F.sort_array(F.collect_list("s")).alias("a")).collect()
    )
    assert len(got) == len(stays)
    for r in stays:
        a, g = r.a, got[r.c]
        assert g.stays == len(a)
        for q, v in ((0.25, g.p25), (0.5, g.p50), (0.75, g.p75)):
            lo, hi = a.index(v) + 1, len(a) - a[::-1].index(v)
            slack = 0.01 * len(a) + 1
            assert lo - slack <= q * len(a) <= hi + slack, (r.c, q)


def test_build_writes_report_then_fails_on_a_failed_check(spark):
    from starlight.plans.warehouse import build_warehouse

    src = fresh_folder(spark, "test-src")
    for t in ("arrivals", "temperatures", "demographics", "country_codes"):
        df = read_table(spark, data_dir("sf0.001"), t)
        (df.limit(0) if t == "demographics" else df).write.parquet(f"{src}/{t}.parquet")
    wh = fresh_folder(spark, "test-fail")
    with pytest.raises(RuntimeError, match="failed checks"):
        build_warehouse(spark, src, wh)
    report = {r.table_name: (r.row_count, r.passed) for r in spark.read.parquet(f"{wh}/load_report").collect()}
    assert report["demographics"] == (0, False)
    assert report["immigration_fact"][1] is True
