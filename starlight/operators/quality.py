"""Data-quality checks.

Each check aggregates on the executors and returns a small report DataFrame;
several reports combine with ``unionByName``.  Nothing here raises: a caller
that wants a failing run inspects ``passed`` (see ``raise_on_failure``).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlight.functions.dates import text_date
from starlight.operators.lookups import bounded_broadcast


def union_all(reports: Iterable[DataFrame]) -> DataFrame:
    reports = list(reports)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, rows``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
        F.lit(table_name).alias("table_name"), "rows"
    )


def check_not_empty(df: DataFrame, table_name: str) -> DataFrame:
    """``check_name, table_name, observed, passed``: passes when rows exist."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("observed")).select(
        F.lit("not_empty").alias("check_name"),
        F.lit(table_name).alias("table_name"),
        "observed",
        (F.col("observed") > 0).alias("passed"),
    )


def check_count_parity(
    source: DataFrame, loaded: DataFrame, source_table: str, loaded_table: str
) -> DataFrame:
    """Row counts of a source and the table loaded from it; equal counts pass."""
    # One pass over both inputs, told apart by a tag: no join needed.
    tagged = source.select(F.lit(True).alias("_src")).unionByName(
        loaded.select(F.lit(False).alias("_src"))
    )
    return tagged.agg(
        F.count_if(F.col("_src")).cast("bigint").alias("source_rows"),
        F.count_if(~F.col("_src")).cast("bigint").alias("loaded_rows"),
    ).select(
        F.lit(source_table).alias("source_table"),
        F.lit(loaded_table).alias("loaded_table"),
        "source_rows",
        "loaded_rows",
        (F.col("source_rows") == F.col("loaded_rows")).alias("passed"),
    )


def key_violations(df: DataFrame, keys: Sequence[str], null_is_key: bool = False) -> DataFrame:
    """One row: ``null_keys`` (rows with any key column NULL) and
    ``repeated_rows`` (non-NULL-key rows beyond the first of their key).

    With ``null_is_key`` NULL is a key like any other: one row may have it, and
    further ones are repeated rows.

    Keys are grouped first (partial aggregation), so a hot key costs one row
    per map task, never a whole group in one task.
    """
    any_null = F.lit(False)
    for k in [] if null_is_key else keys:
        any_null = any_null | F.col(k).isNull()
    per_key = (
        df.select(*keys, any_null.alias("_null"))
        .groupBy("_null", *keys)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.coalesce(F.sum(F.when(~F.col("_null"), F.col("_n") - 1)), F.lit(0)).cast("bigint").alias("repeated_rows"),
    )


def check_unique_key(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """``table_name, key_columns, null_keys, repeated_rows, passed``."""
    return key_violations(df, keys).select(
        F.lit(table_name).alias("table_name"),
        F.lit(", ".join(keys)).alias("key_columns"),
        "null_keys",
        "repeated_rows",
        ((F.col("null_keys") == 0) & (F.col("repeated_rows") == 0)).alias("passed"),
    )


def whole_number_misfit(c: Column) -> Column:
    """A non-NULL number that is NaN, infinite or fractional."""
    return c.isNotNull() & (
        F.isnan(c) | (F.abs(c) == F.lit(float("inf"))) | (c != F.floor(c))
    )


def text_date_misfit(c: Column, pattern: str) -> Column:
    """Non-NULL text that is not eight digits forming a real date."""
    return c.isNotNull() & text_date(c, pattern).isNull()


def check_types(
    df: DataFrame,
    whole_numbers: Sequence[str],
    text_dates: dict[str, str],
) -> DataFrame:
    """``column_name, target_type, misfits`` in one aggregate pass."""
    specs = [(c, "bigint", whole_number_misfit(F.col(c))) for c in whole_numbers]
    specs += [(c, "date", text_date_misfit(F.col(c), p)) for c, p in text_dates.items()]
    wide = df.agg(*[F.count_if(m).alias(f"m{i}") for i, (_, _, m) in enumerate(specs)])
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(t).alias("target_type"),
                    F.col(f"m{i}").cast("bigint").alias("misfits"),
                )
                for i, (c, t, _) in enumerate(specs)
            ]
        )
    ).alias("r")
    return wide.select(rows).select("r.*")


def absent_codes(
    df: DataFrame, column: str, codes: DataFrame, code_column: str, as_number: bool = False
) -> DataFrame:
    """One row: ``missing_rows`` and ``missing_values`` of ``df[column]`` whose
    non-NULL value is absent from ``codes[code_column]``.  Values are counted
    first, so only distinct values meet the code list."""
    values = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    key = F.col(code_column).try_cast("double") if as_number else F.col(code_column)
    known = codes.select(key.alias("_code")).where(F.col("_code").isNotNull()).distinct()
    known = bounded_broadcast(known)
    left = F.col(column).cast("double") if as_number else F.col(column)
    missing = values.join(known, left == known["_code"], "left_anti")
    return missing.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.count(F.lit(1)).cast("bigint").alias("missing_values"),
    )


def absent_keys(fact: DataFrame, column: str, dim: DataFrame, dim_column: str) -> DataFrame:
    """One row ``observed``: fact rows whose non-NULL ``column`` is not in the dimension."""
    values = fact.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    keys = dim.select(F.col(dim_column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    missing = values.join(keys, values[column] == keys["_k"], "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("observed"))


def raise_on_failure(report: DataFrame, what: str) -> None:
    """Raise when any row of a collected-size report has ``passed`` false."""
    failed = [r.asDict() for r in report.where(~F.col("passed")).collect()]
    if failed:
        raise RuntimeError(f"{what}: failed checks {failed}")
