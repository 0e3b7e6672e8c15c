"""Parse raw device strings into typed values. Invalid input yields null and never fails a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract, substring, when, year
from pyspark.sql.types import DecimalType

from sensorlake.functions.times import MINUTE

# These patterns are stricter than Spark's casts, which also accept e.g. non-ASCII digits and dates without a time.
_MANTISSA_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?\d++)?\s*+\z"
_SHORT_EXPONENT_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?\d)?\s*+\z"
_NON_FINITE_PATTERN = r"\A\s*+[+-]?(?i:nan|inf|infinity)\s*+\z"
_UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\A((?!0000)\d{{4}}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(?:\.\d{{1,6}})?)(?:Z|{_UTC_OFFSET_PATTERN})?\z"


def parse_number(text: Column, decimal_type: DecimalType) -> Column:
    """Parse `text` as `decimal_type`, rounding half away from zero. Returns null on invalid input or overflow."""
    parsed = text.try_cast(decimal_type)
    # Values like 0e999 and 1e-999999999 round to zero, but the decimal cast would reject or expand them.
    long_exponent_value = when(
        F.abs(text.try_cast("double")) < 1e-20, lit(0).cast(decimal_type)
    ).otherwise(parsed)
    return when(text.rlike(_SHORT_EXPONENT_NUMBER_PATTERN), parsed).when(
        text.rlike(_NUMBER_PATTERN), long_exponent_value
    )


def is_overflow_or_non_finite(text: Column, parsed: Column) -> Column:
    """Check whether `parsed` is null because the number in `text` overflows or is not finite."""
    return parsed.isNull() & text.rlike(f"{_NUMBER_PATTERN}|{_NON_FINITE_PATTERN}")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC, assuming UTC if it has no offset. Returns null on invalid input."""
    local_time = regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    sign = substring(text, -6, 1)
    offset = lit(MINUTE) * (
        substring(text, -5, 2).try_cast("int") * 60
        + substring(text, -2, 2).try_cast("int")
    )
    utc_time = when(sign == "+", local_time - offset).otherwise(local_time + offset)
    return when(~sign.isin("+", "-"), local_time).when(
        year(utc_time).between(1, 9999), utc_time
    )
