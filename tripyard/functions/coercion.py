"""Typing of source text into staging values, as native Spark column expressions.

Every rule nulls what it cannot type instead of failing the batch, so one bad
field never stops a load; the quality jobs report those fields separately.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard import schemas

# Accepted date-time text: yyyy-MM-dd, 'T' or a space, HH:mm, optional :ss and
# fraction, optional 'Z' or +HH:mm / -HH:mm offset.
TIMESTAMP_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]"
    r"(:[0-5][0-9](\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_zone(c: Column) -> Column:
    """Text of a shape-checked date-time without its 'Z' or +HH:mm / -HH:mm suffix."""
    n = F.length(c)
    offset = F.substring(c, -6, 1).isin("+", "-") & (F.substring(c, -3, 1) == ":")
    return (
        F.when(c.endswith("Z"), c.substr(F.lit(1), n - 1))
        .when(offset, c.substr(F.lit(1), n - 6))
        .otherwise(c)
    )


def wall_clock(text: str | Column) -> Column:
    """Strict ISO date-time text to timestamp_ntz; the offset is dropped, not applied.

    Impossible dates (Feb 30) and loose forms ('2026-3-5 8:15', a bare year) give NULL.
    """
    c = _col(text)
    return F.when(c.rlike(TIMESTAMP_SHAPE), without_zone(c).try_cast("timestamp_ntz"))


def has_fraction(c: Column) -> Column:
    """True when numeric text isn't whole, judged by its digits: `12.50`, `125e-1` and `1e-19` are not."""
    shape = r"^\s*[+-]?([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\s*\z"
    whole, places, power = (F.regexp_extract(c, shape, i) for i in (1, 2, 3))
    digits = F.concat(whole, places)
    trailing = F.length(digits) - F.length(F.rtrim(digits, F.lit("0")))
    exponent = F.coalesce(power.try_cast("int"), F.lit(0))
    return (F.length(F.translate(digits, "0", "")) > 0) & (F.length(places) - exponent > trailing)


def whole_int(text: str | Column) -> Column:
    """Numeric text with a whole value inside int range to int ('12.0' and '1e3' pass).

    Plain integer text takes the direct cast; other forms go through an exact decimal.
    """
    c = _col(text)
    d = c.try_cast("decimal(38,18)")
    # The decimal keeps 18 places, so fractions are looked for in the text.
    slow = F.when(~has_fraction(c) & d.between(INT_MIN, INT_MAX), d.cast("int"))
    return F.coalesce(c.try_cast("int"), slow)


def exact_decimal(text: str | Column, precision: int, scale: int) -> Column:
    """Numeric text rounded half-up to `scale`; NaN, separators and overflow give NULL."""
    return _col(text).try_cast(f"decimal({precision},{scale})")


def typed_field(field: str, text: str | Column | None = None) -> Column:
    """The staging value of one source field from its text."""
    c = _col(field if text is None else text)
    if field in schemas.TIME_FIELDS:
        return wall_clock(c)
    if field in schemas.INT_FIELDS:
        return whole_int(c)
    if field in schemas.DECIMAL_FIELDS:
        p, s = schemas.DECIMAL_FIELDS[field]
        return exact_decimal(c, p, s)
    return c.cast("string")


def typed_fields() -> list[Column]:
    """All 18 source fields typed, keeping their names."""
    return [typed_field(f).alias(f) for f in schemas.SOURCE_FIELDS]


def has_key(trip_id: str | Column = "trip_id") -> Column:
    """True when the trip id is present and not empty."""
    c = _col(trip_id)
    return c.isNotNull() & (c != "")
