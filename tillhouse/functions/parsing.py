"""Parse raw strings into typed values independently of session settings.

Spark's casts are too permissive for source feeds (`12.5d`, `0x1p3`, seven-digit years, control
characters), so values must also match a regex for their type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when

# Accepted formats per type. Dates may be year-only or year-month, or include a time suffix.
_TYPE_PATTERNS = {
    "date": r"(?!0000)\d{4}(?:-\d\d?(?:-\d\d?(?:[ T](?s:.*))?)?)?",
    "int": r"[+-]?\d++",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|Infinity)",
}


def parse(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`, ignoring surrounding whitespace; return null if malformed.

    Strings are returned unchanged. Types without a pattern fall back to Spark's `try_cast`.
    """
    if data_type == "string":
        return text
    value = text.try_cast(data_type)
    if data_type not in _TYPE_PATTERNS:
        return value
    return when(text.rlike(rf"\A\s*+{_TYPE_PATTERNS[data_type]}\s*+\z"), value)


def is_malformed(text: Column, data_type: str) -> Column:
    """Return whether `text` is non-null but fails to parse as `data_type`."""
    return text.isNotNull() & parse(text, data_type).isNull()


def parse_strictly(text: Column, data_type: str, label: str) -> Column:
    """Like `parse`, but fail the job on a malformed value, reporting `label` and the value."""
    if data_type == "string":
        return text
    message = concat(lit(f"{label} is not a valid {data_type}: "), text)
    parse_error = when(text.isNotNull(), raise_error(message))
    return coalesce(parse(text, data_type), parse_error)
