"""Command line for scheduled runs (``python -m starlight.cli`` locally; on a
cluster ``spark-submit`` this file with the package shipped via ``--py-files``).

    spark-submit --py-files starlight.zip starlight/cli.py stage demographics --files s3a://in/cities.csv --sep ";" --source s3a://raw
    spark-submit --py-files starlight.zip starlight/cli.py build   --source s3a://raw --warehouse s3a://dw
    spark-submit --py-files starlight.zip starlight/cli.py refresh --source s3a://raw --warehouse s3a://dw --month 4
    spark-submit --py-files starlight.zip starlight/cli.py ingest  --landing s3a://land --staged s3a://stage --checkpoint s3a://ckpt
    spark-submit --py-files starlight.zip starlight/cli.py job arrivals_by_month --source s3a://raw --output s3a://out/by_month

``--input-bytes`` sizes shuffle and scan partitions to the data (see
``starlight.tuning``).  The session's ``spark.checkpoint.dir`` must name a
shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starlight.plans import (
    analysis,
    audit,
    checks,
    cleaning,
    dashboard,
    delivery,
    exploration,
    forecast,
    lookups,
    refresh,
    releases,
    staging,
    star,
    versions,
    warehouse,
    wide_table,
)
from starlight.plans.cleaning import clean_temperatures_df
from starlight.session import read_table
from starlight.sources import schemas
from starlight.streaming.ingest import ingest_arrivals_stream
from starlight.tuning import apply_settings, scale_settings

JOB_MODULES = (
    analysis, audit, checks, cleaning, dashboard, exploration, forecast, lookups, staging, star, versions, warehouse,
    wide_table, refresh,
)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starlight")
    parser.add_argument("--input-bytes", type=int, default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    s = sub.add_parser("stage", help="turn delimited text files into a source table")
    s.add_argument("name", choices=sorted(schemas.DELIMITED))
    s.add_argument("--files", required=True)
    s.add_argument("--source", required=True)
    s.add_argument("--sep", default=",")
    s.add_argument("--line-breaks", action="store_true", help="quoted fields may hold line breaks")

    b = sub.add_parser("build", help="build the star schema and check the loads")
    b.add_argument("--source", required=True)
    b.add_argument("--warehouse", required=True)

    r = sub.add_parser("refresh", help="load one more month into the warehouse")
    r.add_argument("--source", required=True)
    r.add_argument("--warehouse", required=True)
    r.add_argument("--month", type=int, required=True)
    r.add_argument("--year", type=int, default=None, help="only this file year; else the month of every year")

    i = sub.add_parser("ingest", help="stage arrival files that have landed")
    i.add_argument("--landing", required=True)
    i.add_argument("--staged", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--rollup", default=None)

    d = sub.add_parser("deliver", help="build the warehouse from delivered source files")
    for name in delivery.Delivery._fields:
        d.add_argument(f"--{name.replace('_', '-')}", required=True)
    d.add_argument("--staged", required=True)
    d.add_argument("--warehouse", required=True)

    p = sub.add_parser("publish", help="build a release and show it to readers if its checks pass")
    p.add_argument("--source", required=True)
    p.add_argument("--releases", required=True)
    p.add_argument("--release", type=int, required=True)

    a = sub.add_parser("answers", help="bring the dashboard's stored answers up to date")
    a.add_argument("--warehouse", required=True)
    a.add_argument("--answers", required=True)
    a.add_argument("--month", type=int, action="append", help="a file month loaded since the last time; else all")

    j = sub.add_parser("job", help="run one job and write its result as Parquet")
    j.add_argument("name")
    j.add_argument("--source", required=True)
    j.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"starlight-{args.command}").getOrCreate()
    if args.input_bytes:
        apply_settings(spark, scale_settings(args.input_bytes))

    if args.command == "stage":
        table = f"{args.source.rstrip('/')}/{args.name}.parquet"
        staging.stage_delimited(spark, args.files, schemas.DELIMITED[args.name], table, args.sep, args.line_breaks)
        print(f"{spark.read.parquet(table + '_malformed').count()} malformed rows in {table}_malformed")
    elif args.command == "build":
        report, _, _ = warehouse.build_warehouse(spark, args.source, args.warehouse)
        report.show(truncate=False)
    elif args.command == "refresh":
        arrivals = read_table(spark, args.source, "arrivals")
        batch = arrivals.where(F.col("i94mon") == F.lit(float(args.month)))
        if args.year is not None:
            batch = batch.where(F.col("i94yr") == F.lit(float(args.year)))
        temps = clean_temperatures_df(read_table(spark, args.source, "temperatures"))
        codes = read_table(spark, args.source, "country_codes")
        refresh.load_month(spark, batch, args.warehouse, args.month, temps, codes, args.year)
        refresh.visa_usage(spark, args.warehouse).show(truncate=False)
    elif args.command == "ingest":
        ingest_arrivals_stream(spark, args.landing, args.staged, args.checkpoint, args.rollup)
    elif args.command == "deliver":
        files = delivery.Delivery(*(getattr(args, name) for name in delivery.Delivery._fields))
        delivery.build_from_files(spark, files, args.staged, args.warehouse).show(truncate=False)
    elif args.command == "publish":
        report = releases.publish_release(spark, warehouse.read_sources(spark, args.source), args.releases, args.release)
        report.show(truncate=False)
        return int(not report.where("not passed").isEmpty())
    elif args.command == "answers":
        dashboard.refresh_answers(spark, args.warehouse, args.answers, args.month)
    else:
        find_job(args.name)(spark, args.source).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
