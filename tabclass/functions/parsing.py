"""Strict parsers that return null for malformed input and never raise.

Spark's casts are too permissive (they accept `NaN`, `1d`, `2021` and time zone suffixes), so
input is validated with a regex before it is cast.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, try_to_timestamp, unix_millis, when
from pyspark.sql.types import StringType, StructField

from tabclass.functions.columns import column
from tabclass.functions.times import epoch_millis

STANDARD_FORMAT = "yyyy-MM-dd HH:mm:ss"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"^ *+{_DATE_PATTERN}(?:[ T]\d\d:\d\d(?::\d\d)?)? *+\z"
_STANDARD_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN} \d\d:\d\d:\d\d\z"
_DECIMAL_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
# Fast path for the common format: cheap to match and too short to overflow.
_PLAIN_DECIMAL_PATTERN = r"^-?\d{1,300}+(?:\.\d*+)?\z"
_INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"
_ZONE_LETTERS = frozenset("OVXZxz")
# Inclusive epoch millisecond bounds for the years 1 to 9999.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def readable_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd`, optionally followed by a space or `T` and `HH:mm[:ss]`, as `timestamp_ntz`.

    Surrounding spaces are ignored. Invalid dates and times return null.
    """
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_standard_timestamp(text: Column) -> Column:
    """Parse a string that exactly matches `yyyy-MM-dd HH:mm:ss` as `timestamp_ntz`."""
    return when(text.rlike(_STANDARD_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_epoch_millis(text: Column, time_format: str) -> Column:
    """Parse text to epoch milliseconds with a Spark datetime pattern; assume UTC if it has no zone."""
    if time_format == STANDARD_FORMAT:
        return epoch_millis(parse_standard_timestamp(text))
    if _ZONE_LETTERS.isdisjoint(re.sub("'[^']*'", "", time_format)):
        text = concat(text, lit("|Z"))
        time_format = f"{time_format}|X"
    millis = unix_millis(try_to_timestamp(text, lit(time_format)))
    return when(millis.between(*_MILLIS_RANGE), millis)


def readable_number(text: Column) -> Column:
    """Parse a decimal as a finite double, allowing a sign, an exponent and surrounding spaces."""
    number = text.try_cast("double")
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), number).when(
        text.rlike(_DECIMAL_PATTERN), _finite_or_null(number)
    )


def readable_integer(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer; fractions and overflows return null."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


_PARSERS = {
    "double": readable_number,
    "bigint": readable_integer,
    "timestamp_ntz": readable_time,
}


def cast_field(field: StructField, type_name: str) -> Column:
    """Cast a column to a SQL type, using a strict parser for string columns when one exists."""
    if isinstance(field.dataType, StringType) and type_name in _PARSERS:
        return _PARSERS[type_name](column(field.name))
    converted = column(field.name).try_cast(type_name)
    return _finite_or_null(converted) if type_name == "double" else converted


def _finite_or_null(number: Column) -> Column:
    return when(F.abs(number) < float("inf"), number)
