"""Strict parsing of string fields into their declared types."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from starmart.functions.dates import timestamp_ntz_literal

_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?"

# Spark's casts also accept padded strings, "12d", "NaN" or a bare year; these patterns reject such values.
_PATTERNS_BY_TYPE = {
    IntegralType: _INTEGER_PATTERN,
    FractionalType: _DECIMAL_PATTERN,
    DateType: _DATE_PATTERN,
    TimestampType: _TIMESTAMP_PATTERN,
    TimestampNTZType: _TIMESTAMP_PATTERN,
}


def _format_token_to_regex(part: re.Match) -> str:
    """Convert one token of a datetime format to a regex."""
    if part[0] in ("yyyy", "MM", "dd", "HH", "mm", "ss"):
        return rf"\d{{{len(part[0])}}}"
    if part[0].isalpha():
        return ".+"
    return {"[": "(?:", "]": ")?"}.get(part[0]) or re.escape(part[0].strip("'") or "'")


def _parse_time(text: Column, time_format: str) -> Column:
    """Parse a ``timestamp_ntz`` in exactly the given format, using UTC to avoid daylight saving gaps."""
    pattern = re.sub(r"'[^']*'|([A-Za-z])\1*|.", _format_token_to_regex, time_format)
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(f"{time_format} X")
    )
    epoch_offset = F.unix_micros(utc_timestamp) * F.expr("INTERVAL '0.000001' SECOND")
    return F.when(
        text.rlike(rf"\A{pattern}\z"),
        timestamp_ntz_literal("1970-01-01") + epoch_offset,
    )


def parse_field(
    text: Column, data_type: DataType, time_formats: Sequence[str] = ()
) -> Column:
    """Parse text as ``data_type``, returning null for empty, malformed, invalid or out-of-range values.

    Args:
        time_formats: The allowed Spark datetime patterns, without a time zone. Defaults to an ISO date,
            optionally followed by a space or a T and a time of day.
    """
    if time_formats and isinstance(
        data_type, DateType | TimestampType | TimestampNTZType
    ):
        return F.coalesce(*(_parse_time(text, fmt) for fmt in time_formats)).cast(
            data_type.simpleString()
        )
    value = text.try_cast(data_type.simpleString())
    pattern = next(
        (
            regex
            for base_type, regex in _PATTERNS_BY_TYPE.items()
            if isinstance(data_type, base_type)
        ),
        None,
    )
    is_valid = text.rlike(rf"\A{pattern}\z") if pattern else text != ""
    if isinstance(data_type, FloatType | DoubleType):
        is_valid &= F.abs(value) < math.inf
    return F.when(is_valid, value)
