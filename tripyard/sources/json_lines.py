"""Parsing the JSON-lines archive into the 18 source fields as text.

Each archived line must be one JSON object. Fields are read by name with an
explicit all-text schema: a JSON string gives its decoded text, a number or
boolean its JSON text as written, an object or array its JSON text, and a
missing field or JSON null gives NULL. Other fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard import schemas

_CORRUPT = "_corrupt_line"
LINE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), True) for f in schemas.SOURCE_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType(), True)]
)


def is_json_object(text: str | Column) -> Column:
    """True when the text is one complete JSON object."""
    c = F.col(text) if isinstance(text, str) else text
    one = F.json_object_keys(c).isNotNull() & (F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1)
    return F.coalesce(one, F.lit(False))


def numbers_as_text(line: Column) -> Column:
    """JSON text with its numbers put in quotes, so that `1.50` is read as written.

    The pattern steps over whole strings, so digits inside them stay as they are.
    """
    # Numbers of an object follow a key or lie in an array; most lines have none and skip the slow pattern.
    some = line.rlike(r'"\s*:\s*-?[0-9]') | line.contains("[")
    outside = r'[^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+'
    return F.when(some, F.regexp_replace(line, rf"\G({outside})(-?[0-9][0-9.eE+-]*+)", r'$1"$2"')).otherwise(line)


def parse_lines(lines: DataFrame, keep: list[str] | None = None, line_col: str = "line") -> DataFrame:
    """Archive lines with `valid` (one JSON object) and the 18 fields as text (NULL when invalid)."""
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    line = F.col(line_col)

    def read(text: Column) -> Column:
        return F.from_json(text, LINE_SCHEMA, {
            "columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false",
        })

    nested = line.contains("[") | (F.locate("{", line, 2) > 0)
    parsed = lines.select(
        *keep,
        read(numbers_as_text(line)).alias("_j"),
        F.when(nested, read(line)).alias("_as_is"),  # a field that holds an object or array keeps its numbers unquoted
        is_json_object(line).alias("_object"),
    )
    valid = F.col("_object") & F.col(f"_j.{_CORRUPT}").isNull()

    def field(name: str) -> Column:
        text = F.col(f"_j.{name}")
        return F.when(text.rlike(r"^[\[{]"), F.coalesce(F.col(f"_as_is.{name}"), text)).otherwise(text)

    return parsed.select(*keep, valid.alias("valid"), *[F.when(valid, field(f)).alias(f) for f in schemas.SOURCE_FIELDS])


def quarantine_reason(parsed: DataFrame) -> Column:
    """'invalid_json', 'missing_key' or NULL for a line that can be staged."""
    key = F.col("trip_id")
    return F.when(~F.col("valid"), F.lit("invalid_json")).when(
        key.isNull() | (key == ""), F.lit("missing_key")
    )
