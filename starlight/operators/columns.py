"""Column-set operations that fail loudly.

Spark's ``withColumnsRenamed`` silently ignores a name that is not in the
table, which hides typos such as renaming a column that was never there.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; raise when a source name is not a column of ``df``."""
    unknown = [old for old in mapping if old not in df.columns]
    if unknown:
        raise ValueError(f"cannot rename missing columns {unknown}; columns are {df.columns}")
    return df.withColumnsRenamed(dict(mapping))
