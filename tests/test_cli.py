"""The command line runs jobs and loads against folders it is given."""

from __future__ import annotations

from pyspark.sql import functions as F

from starlight import cli
from starlight.plans import dashboard, releases
from starlight.plans.analysis import arrivals_by_month
from starlight.plans.warehouse import warehouse_build
from starlight.session import fresh_folder, read_table
from tests.compare import diff
from tests.conftest import data_dir


def test_job_command_writes_the_job_result(spark):
    out = fresh_folder(spark, "test-cli")
    assert cli.main(["job", "arrivals_by_month", "--source", data_dir("sf0.001"), "--output", out]) == 0
    written = spark.read.parquet(out)
    assert not diff(written.collect(), arrivals_by_month(spark, data_dir("sf0.001")).collect())


def test_build_then_refresh_commands(spark):
    wh = fresh_folder(spark, "test-cli")
    assert cli.main(["build", "--source", data_dir("sf0.001"), "--warehouse", wh]) == 0
    fact_rows = spark.read.parquet(f"{wh}/immigration_fact").count()
    # Reloading a month the build already holds changes nothing.
    assert cli.main(["refresh", "--source", data_dir("sf0.001"), "--warehouse", wh, "--month", "4"]) == 0
    assert spark.read.parquet(f"{wh}/immigration_fact").count() == fact_rows


def test_publish_then_answers_commands(spark):
    root = fresh_folder(spark, "test-cli")
    args = ["publish", "--source", data_dir("sf0.001"), "--releases", root, "--release", "1"]
    assert cli.main(args) == 0
    star = releases.visible_release(spark, root).warehouse_uri
    for more in ([], ["--month", "4"]):
        assert cli.main(["answers", "--warehouse", star, "--answers", f"{root}/answers", *more]) == 0
        months = dashboard.answers(spark, f"{root}/answers").where("question = 'month' and arrival_year is not null")
        expected = arrivals_by_month(spark, data_dir("sf0.001")).drop("share_of_year")
        assert not diff(months.select(*expected.columns).collect(), expected.collect())


def test_text_files_to_checked_warehouse(spark):
    root = fresh_folder(spark, "test-cli")
    keep = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    for name in ["arrivals", "temperatures", "demographics", "country_codes"]:
        table = read_table(spark, data_dir("sf0.001"), name)
        if name == "demographics":
            # Another order, headers as people write them, and one made-up row with a bad number.
            bad = table.limit(1).select(*[F.col(c).cast("string") for c in table.columns]).withColumn("median_age", F.lit("3x"))
            table = table.select(*[F.col(c).cast("string") for c in table.columns]).union(bad)
            table = table.select(*[F.col(c).alias(c.replace("_", " ").title()) for c in reversed(table.columns)])
        table.write.options(**keep, sep=";").csv(f"{root}/text/{name}")
        args = ["stage", name, "--files", f"{root}/text/{name}", "--source", f"{root}/raw", "--sep", ";"]
        assert cli.main(args) == 0
    assert spark.read.parquet(f"{root}/raw/demographics.parquet_malformed").count() == 1
    assert cli.main(["build", "--source", f"{root}/raw", "--warehouse", f"{root}/wh"]) == 0
    report = spark.read.parquet(f"{root}/wh/load_report")
    expected = warehouse_build(spark, data_dir("sf0.001"))
    assert not diff(report.collect(), expected.collect())
