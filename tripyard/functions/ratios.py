"""Exact decimal quotients rounded half-up once, to the output column's scale.

Spark's decimal division and `avg` round at an intermediate scale and casting
rounds again, which can move the last digit. These helpers divide whole unit
counts instead: round(a / b) = (2|a| + b) div 2b for b > 0, with the sign of a
restored afterwards.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"


def _units(c: Column, scale: int) -> Column:
    """The value as a whole number of 10^-scale units."""
    if scale:
        c = c * F.lit(10**scale)
    return c.cast(WHOLE)


def ratio(
    num: Column,
    den: Column,
    scale: int,
    num_scale: int = 0,
    den_scale: int = 0,
    out_precision: int = 18,
) -> Column:
    """num / den rounded half-up to `scale` places; NULL when den is NULL, zero or negative.

    `num_scale` and `den_scale` are the decimal scales of the inputs (0 for counts).
    """
    a = _units(num, num_scale)
    b = _units(den, den_scale)
    shift = scale + den_scale - num_scale
    if shift > 0:
        a = (a * F.lit(10**shift).cast(WHOLE)).cast(WHOLE)
    elif shift < 0:
        b = (b * F.lit(10 ** (-shift)).cast(WHOLE)).cast(WHOLE)
    twice_a = (F.abs(a) * F.lit(2)).cast(WHOLE)
    twice_b = (b * F.lit(2)).cast(WHOLE)
    q = F.call_function("div", (twice_a + b).cast(WHOLE), twice_b)
    q = F.when(b > 0, F.when(a < 0, -q).otherwise(q))
    unit = F.lit(Decimal(1).scaleb(-scale))
    return (q.cast("decimal(20,0)") * unit).cast(f"decimal({out_precision},{scale})")


def idiv(a: Column, b: Column) -> Column:
    """Whole-number quotient of two integers, truncated toward zero."""
    return F.call_function("div", a, b)


def mean(total: Column, count: Column, scale: int, value_scale: int = 0) -> Column:
    """Exact mean from a sum and a count of the non-NULL values."""
    return ratio(total, count, scale, num_scale=value_scale)


def share(part: Column, whole: Column, scale: int = 6, value_scale: int = 2) -> Column:
    """part / whole of two like-scaled values; NULL when whole is not positive."""
    return ratio(part, whole, scale, num_scale=value_scale, den_scale=value_scale)
