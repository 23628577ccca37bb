"""Sources: delimited text under declared schemas."""

from __future__ import annotations

import codecs
import os

import pytest

from starlight.plans.staging import load_country_codes
from starlight.session import fresh_folder
from starlight.sources import schemas
from starlight.sources.files import read_delimited


def test_country_list_with_mark_crlf_and_quotes(spark):
    folder = fresh_folder(spark, "test-csv").removeprefix("file:")
    os.makedirs(folder)
    # Made-up country names with a trailing space and a quoted comma.
    body = 'Code,Name\r\n101,ALPHA \r\n102,"BETA, REP. OF"\r\n103,No Country Code (103)\r\n'
    with open(f"{folder}/codes.csv", "wb") as f:
        f.write(codecs.BOM_UTF8 + body.encode())
    df = read_delimited(spark, f"{folder}/codes.csv", schemas.COUNTRY_CODES)
    assert df.columns == ["Code", "Name"]
    assert sorted(tuple(r) for r in df.collect()) == [
        (101, "ALPHA "), (102, "BETA, REP. OF"), (103, "No Country Code (103)")
    ]


def test_semicolon_text_keeps_spaces_and_empty_is_null(spark):
    folder = fresh_folder(spark, "test-csv").removeprefix("file:")
    os.makedirs(folder)
    # A made-up city row; the state carries a trailing space.
    with open(f"{folder}/demo.csv", "w") as f:
        f.write("city;state;median_age;male_population;female_population;total_population;"
                "number_of_veterans;foreign_born;average_household_size;state_code;race;count\n")
        f.write("Town;Texas ;33.5;10;11;21;;4;2.5;TX;Some Race;7\n")
    r = read_delimited(spark, f"{folder}/demo.csv", schemas.DEMOGRAPHICS, sep=";").first()
    assert (r.state, r.number_of_veterans, r.total_population, r.average_household_size) == ("Texas ", None, 21, 2.5)


def test_columns_by_header_line_breaks_and_malformed_rows(spark):
    folder = fresh_folder(spark, "test-csv").removeprefix("file:")
    os.makedirs(folder)
    # Made-up countries: columns in another order, a name over two lines, a bad number, a short row.
    with open(f"{folder}/codes.csv", "w") as f:
        f.write('Name,note,CODE\nALPHA,x,101\n"BETA,\nREP. OF",,102\nGAMMA,y,1o3\nDELTA\n')
    staged = load_country_codes(spark, f"{folder}/codes.csv", f"{folder}/staged")
    assert sorted(tuple(r) for r in staged.collect()) == [(101, "ALPHA"), (102, "BETA,\nREP. OF")]
    bad = spark.read.parquet(f"{folder}/staged_malformed").collect()
    assert sorted(r.malformed.strip() for r in bad) == ["DELTA", "GAMMA,y,1o3"]


def test_missing_column_and_unreadable_value_fail(spark):
    folder = fresh_folder(spark, "test-csv").removeprefix("file:")
    os.makedirs(folder)
    # Made-up countries.
    with open(f"{folder}/short.csv", "w") as f:
        f.write("Code\n101\n")
    with pytest.raises(ValueError, match="Name"):
        read_delimited(spark, f"{folder}/short.csv", schemas.COUNTRY_CODES)
    with open(f"{folder}/bad.csv", "w") as f:
        f.write("Code,Name\nx,ALPHA\n")
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        read_delimited(spark, f"{folder}/bad.csv", schemas.COUNTRY_CODES).collect()
