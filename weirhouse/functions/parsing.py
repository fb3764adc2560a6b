"""Strict parsing of strings into typed values. Malformed input returns null instead of raising an error.

A plain cast is too permissive for validation: it trims whitespace and accepts ``2024-5-1 x`` as a date.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

ISO_DATE = "yyyy-MM-dd"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_TIME_PATTERN = _DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"

# Required format for each type family. The subsequent cast checks the value's range.
_TYPE_PATTERNS = (
    (IntegralType, r"[+-]?[0-9]++"),
    (DecimalType, _DECIMAL_PATTERN),
    (FractionalType, _DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]++)?|NaN|[+-]?Infinity"),
    (BooleanType, r"(?i:true|false)"),
    (DateType, _DATE_PATTERN),
    (TimestampNTZType, _DATE_TIME_PATTERN),
    (TimestampType, _DATE_TIME_PATTERN + r"(?:Z|[+-][0-9]{2}:[0-9]{2})?"),
)

# Subsets of the patterns above that match only in-range values. The date pattern excludes February 29.
_FAST_PATH_PATTERNS = {
    ByteType(): r"[+-]?[0-9]{1,2}",
    ShortType(): r"[+-]?[0-9]{1,4}",
    IntegerType(): r"[+-]?[0-9]{1,9}",
    LongType(): r"[+-]?[0-9]{1,18}",
    DoubleType(): _DECIMAL_PATTERN,
    BooleanType(): r"true|false",
    DateType(): r"[12][0-9]{3}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])",
}


def _cast_if_matches(text: Column, pattern: str, data_type: DataType) -> Column:
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_as(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type`` if it matches the type's format and is in range; otherwise return null."""
    if isinstance(data_type, StringType):
        return text
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            return _cast_if_matches(text, pattern, data_type)
    raise TypeError(f"Text cannot be read as {data_type.simpleString()}")


def get_fast_path_pattern(data_type: DataType) -> str:
    """Return a regex matching a subset of the strings ``parse_as`` accepts, covering most values of common types."""
    return _FAST_PATH_PATTERNS.get(data_type, "(?!)")


def _build_date_pattern(date_format: str, **field_patterns: str) -> str:
    tokens = re.split("(yyyy|MM|dd|[A-Za-z0-9])", date_format)
    if sorted(tokens[1::2]) != sorted(field_patterns):
        raise ValueError(
            "A date format has yyyy, MM and dd once each, and only punctuation between them"
        )
    return "".join(field_patterns.get(token) or re.escape(token) for token in tokens)


def get_fast_path_date_pattern(date_format: str) -> str:
    """Like ``get_fast_path_pattern``, but for dates accepted by ``parse_date``."""
    if date_format == ISO_DATE:
        return get_fast_path_pattern(DateType())
    return _build_date_pattern(
        date_format,
        yyyy="[12][0-9]{3}",
        MM="(?:0[1-9]|1[0-2])",
        dd="(?:0[1-9]|1[0-9]|2[0-8])",
    )


def parse_date(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse a valid calendar date (year 1 or later) using a format made up of ``yyyy``, ``MM`` and ``dd``."""
    if date_format != ISO_DATE:
        pattern = rf"\A{_build_date_pattern(date_format, yyyy='(?<y>....)', MM='(?<m>..)', dd='(?<d>..)')}\z"
        text = when(
            text.rlike(pattern), regexp_replace(text, pattern, "${y}-${m}-${d}")
        )
    return parse_as(text, DateType())


def parse_digits(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits, the format used for counts and IDs, as a bigint."""
    return _cast_if_matches(text, r"[0-9]{1,18}", LongType())
