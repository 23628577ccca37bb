"""Quality checks over the raw inputs and the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlight.operators.quality import (
    absent_codes,
    check_count_parity as parity,
    check_not_empty as not_empty,
    check_types as types_check,
    check_unique_key as unique_key,
    row_count as count_rows,
    union_all,
)
from starlight.plans.cleaning import clean_arrivals_df, clean_demographics_df
from starlight.plans.star import build_dim_demographics, build_dim_visa, build_fact_arrivals
from starlight.session import read_table
from starlight.sources.label_catalog import labels_for, load_labels

INPUT_TABLES = ("arrivals", "temperatures", "demographics", "airports", "country_codes", "label_lines")

# Natural key of each input table.
NATURAL_KEYS = {
    "arrivals": ["cicid"],
    "temperatures": ["dt", "City", "Country"],
    "demographics": ["city", "state", "state_code", "race"],
    "airports": ["ident"],
    "country_codes": ["Code"],
}

# Arrival columns meant to hold whole numbers, and character dates with their layout.
WHOLE_NUMBER_COLUMNS = [
    "cicid", "i94yr", "i94mon", "i94cit", "i94res", "arrdate", "depdate", "i94mode",
    "i94bir", "i94visa", "count", "biryear", "admnum",
]
TEXT_DATE_COLUMNS = {"dtadfile": "yyyyMMdd", "dtaddto": "MMddyyyy"}


def row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each input table."""
    return union_all(count_rows(read_table(spark, source_dir, t), t) for t in INPUT_TABLES)


def check_not_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each input table holds rows."""
    return union_all(not_empty(read_table(spark, source_dir, t), t) for t in INPUT_TABLES)


def check_unique_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and repeated natural keys per input table."""
    return union_all(
        unique_key(read_table(spark, source_dir, t), t, keys) for t, keys in NATURAL_KEYS.items()
    )


def check_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival values that do not fit their intended type."""
    return types_check(read_table(spark, source_dir, "arrivals"), WHOLE_NUMBER_COLUMNS, TEXT_DATE_COLUMNS)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival codes absent from their code lists."""
    a = read_table(spark, source_dir, "arrivals")
    cc = read_table(spark, source_dir, "country_codes")
    labels = load_labels(read_table(spark, source_dir, "label_lines"))
    ports = labels_for(labels, "i94prtl")
    states = labels_for(labels, "i94addrl")
    parts = [
        ("i94cit", absent_codes(a, "i94cit", cc, "Code", as_number=True)),
        ("i94res", absent_codes(a, "i94res", cc, "Code", as_number=True)),
        ("i94port", absent_codes(a, "i94port", ports, "code")),
        ("i94addr", absent_codes(a, "i94addr", states, "code")),
    ]
    return union_all(
        r.select(F.lit(name).alias("column_name"), "missing_rows", "missing_values") for name, r in parts
    )


def check_count_parity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-count parity of cleaned sources and the tables loaded from them."""
    raw = read_table(spark, source_dir, "arrivals")
    clean = clean_arrivals_df(raw)
    fact = build_fact_arrivals(clean, build_dim_visa(clean))
    demo = clean_demographics_df(read_table(spark, source_dir, "demographics"))
    return union_all(
        [
            parity(clean, fact, "clean_arrivals", "fact_arrivals"),
            parity(demo, build_dim_demographics(demo), "clean_demographics", "dim_demographics"),
            parity(raw, clean, "arrivals", "clean_arrivals"),
        ]
    )
