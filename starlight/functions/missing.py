"""What counts as a missing value.

A value is missing when it is NULL, or NaN in a floating-point column.  Text
such as ``''`` or ``'NaN'`` is a present value, and dates are only ever NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(df: DataFrame, name: str) -> Column:
    """True when ``df[name]`` is NULL, or NaN for float and double columns."""
    column = df[name]
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return column.isNull() | F.isnan(column)
    return column.isNull()
