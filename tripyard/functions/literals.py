"""Single values computed once and used as typed literals.

A scalar subquery referenced in several expressions is planned, and run, once
per reference. Totals, clocks and watermarks are therefore computed once with
a one-row aggregate and inlined as a literal of the aggregate's type.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def typed_literal(value, dtype: T.DataType) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.TimestampNTZType) and isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit(value.isoformat()).cast(dtype)
    return F.lit(value).cast(dtype)


def collect_scalar(one_value: DataFrame) -> Column:
    """The only value of a one-row, one-column DataFrame, as a literal of its type."""
    row = one_value.first()
    return typed_literal(None if row is None else row[0], one_value.schema.fields[0].dataType)
