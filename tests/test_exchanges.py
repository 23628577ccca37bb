"""How often jobs move whole records between tasks, and that they do not sort or hold them before."""

from __future__ import annotations

from pyspark.sql import functions as F

from starlight.operators import cleaning
from starlight.operators.cleaning import dedup_in_place, dedup_rows
from starlight.plans import audit
from starlight.plans.cleaning import clean_arrivals_df, clean_temperatures_df
from starlight.plans.forecast import recent_arrivals_nowcast
from starlight.plans.staging import latest_versions
from starlight.plans.versions import record_versions
from starlight.plans.warehouse import load_arrivals_star
from starlight.session import fresh_folder
from starlight.sources.files import OPEN_FILES, read_table_or_none, write_table
from starlight.sources.schemas import ARRIVALS
from tests.test_warehouse import arrivals

# Records made up for the tests.
RECORD = {"cicid": 1.0, "i94yr": 2016.0, "i94mon": 4.0, "i94res": 101.0, "visatype": "WT", "arrdate": 20545.0, "count": 1.0}
RECORDS = [RECORD, RECORD, dict(RECORD, dtadfile="20160501"), dict(RECORD, cicid=2.0, i94mon=5.0)]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def moved_once(df):
    """Whether the plan has one exchange, and before it neither groups nor sorted rows."""
    _, *before = plan(df).split("Exchange ")
    return len(before) == 1 and "Aggregate" not in before[0] and "Sort" not in before[0]


def test_repeated_rows_are_looked_for_after_one_exchange(spark):
    rows = arrivals(spark, RECORDS)
    month = F.col("i94mon").try_cast("int").alias("month")
    for distinct in (dedup_rows(rows), dedup_rows(rows, near=[month])):
        assert moved_once(distinct)
        assert distinct.columns == rows.columns and distinct.count() == 3


def test_rows_near_each_other_share_tasks(spark):
    rows = spark.range(4000).select((F.col("id") % 4).cast("int").alias("month"), "id")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # else so few rows are one task
    try:
        placed = dedup_rows(rows, near=[F.col("month")]).groupBy(F.spark_partition_id()).agg(F.count_distinct("month").alias("n"))
        assert placed.agg(F.max("n")).first()[0] <= 2
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_more_records_are_cleaned_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_ROWS", 2)
    raw = arrivals(spark, [dict(RECORD, cicid=float(i)) for i in range(40)])
    clean = clean_arrivals_df(raw)
    assert clean.rdd.getNumPartitions() == 21 and clean.count() == 40  # the session has 8 shuffle partitions


def test_readings_meet_before_they_are_sorted(spark):
    reading = "date'2000-01-01' as dt, {} as AverageTemperature, 0.5 as AverageTemperatureUncertainty, 'A' as City, 'b' as Country"
    rows = spark.sql(" union all ".join(f"select {reading.format(t)}" for t in ("2.0", "1.0", "cast(null as double)")))
    clean = clean_temperatures_df(rows)
    assert moved_once(clean)
    assert [tuple(r) for r in clean.collect()] == [("2000-01-01", 1.0, 0.5, "A", "B")]


def test_versions_of_a_record_meet_in_one_exchange(spark):
    rows = arrivals(spark, RECORDS)
    assert moved_once(latest_versions(rows)) and latest_versions(rows).count() == 2
    assert moved_once(record_versions(rows)) and record_versions(rows).count() == 3


def test_outcomes_of_source_rows_take_one_exchange(spark):
    met = audit.arrival_outcomes(arrivals(spark, RECORDS))
    assert moved_once(met)
    assert {r.outcome: r.n for r in met.groupBy("outcome").agg(F.sum("copies").alias("n")).collect()} == {"kept": 3, "repeated": 1}


def test_drift_takes_one_row_for_each_value(spark):
    assert plan(audit.file_drift(arrivals(spark, RECORDS))).count("Generate ") == 1


def test_estimates_read_the_records_once(spark):
    folder = fresh_folder(spark, "source")
    arrivals(spark, RECORDS).write.parquet(f"{folder}/arrivals.parquet")
    assert "cicid" not in plan(recent_arrivals_nowcast(spark, folder))


def test_star_load_stores_the_records_once(spark):
    uri = fresh_folder(spark, "star")
    temperatures = spark.createDataFrame(
        [], "dt date, AverageTemperature double, AverageTemperatureUncertainty double, City string, Country string"
    )
    codes = spark.createDataFrame([(101, "ALAND")], "Code int, Name string")
    report, cleaned = load_arrivals_star(spark, arrivals(spark, RECORDS), temperatures, codes, uri)
    assert cleaned == 3 and {r.table_name: r.row_count for r in report.collect()}["immigration_fact"] == 3
    assert read_table_or_none(spark, f"{uri}/staged_arrivals") is None


def test_star_load_reads_the_records_once_for_all_dimensions(spark):
    # Day counts within day 0, none, and not a number; a missing class and residence; a row of nothing.
    odd = [dict(RECORD, arrdate=0.5), dict(RECORD, arrdate=0.0), dict(RECORD, arrdate=float("nan")), dict(RECORD, arrdate=20545.7)]
    rows = [*RECORDS, *odd, dict(RECORD, visatype=None, i94res=None), {}]
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    counted = spark.createDataFrame(arrivals(spark, rows).rdd.map(seen), ARRIVALS)
    uri = fresh_folder(spark, "star")
    temperatures = spark.createDataFrame(
        [], "dt date, AverageTemperature double, AverageTemperatureUncertainty double, City string, Country string"
    )
    codes = spark.createDataFrame([(101, "ALAND")], "Code int, Name string")
    load_arrivals_star(spark, counted, temperatures, codes, uri)
    # For the missing-value profile, the dimensions, the search for repeats, and the fact's two kinds of records.
    assert read.value == 5 * len(rows)
    dims = {t: spark.read.parquet(f"{uri}/{t}") for t in ("visa", "immigration_arrdate", "country")}
    assert {tuple(r) for r in dims["visa"].select("visatype", "visa_type_key").collect()} == {("WT", 1), (None, 2)}
    dates = {r["id"]: str(r["arrdate"]) for r in dims["immigration_arrdate"].collect()}
    assert dates == {1: "1960-01-01", 2: "2016-04-01", 3: "None"}
    assert {tuple(r) for r in dims["country"].collect()} == {(101, "ALAND", None), (None, None, None)}


def test_star_load_moves_only_records_that_may_have_a_copy(spark):
    rows = arrivals(spark, [dict(RECORD, cicid=float(i)) for i in range(2000)] + [RECORD, dict(RECORD, cicid=float("nan"))] * 2)
    marked, repeats = cleaning._marked(rows, 2004)
    assert repeats == 5  # three copies of one record and two of the other
    assert 5 <= marked.where("_repeats").count() < 50
    assert dedup_in_place(rows, 2004).count() == 2001
    assert sorted(map(str, dedup_in_place(rows, 2004).collect())) == sorted(map(str, dedup_rows(rows).collect()))


def test_records_are_hashed_once_to_see_whether_they_may_have_a_copy(spark):
    rows = arrivals(spark, RECORDS).select("cicid", "i94mon", "dtadfile").repartition(2)
    marked, _ = cleaning._marked(rows, len(RECORDS))
    for found in (True, False):
        assert plan(marked.where(F.col("_repeats") == found).drop("_repeats")).count("xxhash64(") == 1


def test_rows_without_any_copy_or_at_all_stay(spark):
    rows = arrivals(spark, [RECORD, dict(RECORD, cicid=2.0)])
    assert dedup_in_place(rows, 2).count() == 2
    assert dedup_in_place(rows.where("false"), 0).count() == 0


def test_files_of_partitions_are_written_without_sorting_the_rows(spark):
    uri = f"{fresh_folder(spark, 'table')}/months"
    write_table(spark.range(60).selectExpr("id", "id % 12 as month"), uri, partition_by=["month"], rebalance=False)
    assert int(spark.conf.get(OPEN_FILES)) > 0
    assert {r["month"]: r["count"] for r in spark.read.parquet(uri).groupBy("month").count().collect()} == dict.fromkeys(range(12), 5)
