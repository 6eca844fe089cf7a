"""Content fingerprint of a staged row: MD5 of a canonical JSON object of the 18 source fields.

The JSON has sorted keys, no spaces, every key present (null for NULL); strings
are JSON strings with non-ASCII left unescaped, integers plain numbers,
decimals plain numbers with exactly the column's scale digits, timestamps
'yyyy-MM-dd HH:mm:ss' plus '.ffffff' only when the microseconds are not zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard import schemas

# JSON escapes for the characters a JSON string may not hold raw: quote,
# backslash and the control characters U+0000 to U+001F.
_SHORT_ESCAPES = {"\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def json_string(c: Column) -> Column:
    """The text as a JSON string literal, quotes included."""
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    for code in range(0x20):
        ch = chr(code)
        esc = _SHORT_ESCAPES.get(ch, f"\\u{code:04x}")
        out = F.replace(out, F.lit(ch), F.lit(esc))
    return F.concat(F.lit('"'), out, F.lit('"'))


def json_time(c: Column) -> Column:
    base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(c, "SSSSSS")
    text = F.when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))
    return F.concat(F.lit('"'), text, F.lit('"'))


def json_value(field: str) -> Column:
    c = F.col(field)
    if field in schemas.TIME_FIELDS:
        v = json_time(c)
    elif field in schemas.INT_FIELDS or field in schemas.DECIMAL_FIELDS:
        v = c.cast("string")
    else:
        v = json_string(c)
    return F.coalesce(v, F.lit("null"))


def canonical_json(fields: list[str] | None = None) -> Column:
    fields = sorted(fields or schemas.SOURCE_FIELDS)
    parts: list[Column] = []
    for i, f in enumerate(fields):
        parts.append(F.lit(("{" if i == 0 else ",") + f'"{f}":'))
        parts.append(json_value(f))
    parts.append(F.lit("}"))
    return F.concat(*parts)


def source_hash() -> Column:
    """Lowercase hex MD5 of the canonical JSON of the 18 typed source fields."""
    return F.md5(F.encode(canonical_json(), "UTF-8"))
