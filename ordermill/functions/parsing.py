"""Parse raw strings into typed values. Invalid input returns null and never raises an error.

Spark's casts are more lenient than the feeds allow: they accept ``2024`` as a date and ignore tabs
around a number. Each cast is therefore guarded by a regex, which also avoids a JVM exception for
every invalid value. The most common format is tried first as a fast path.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, trim, try_to_date, when

from ordermill.schemas import INTEGER, MONEY

_PLAIN_INTEGER_PATTERN = r"[0-9]{1,18}"
_PLAIN_MONEY_PATTERN = r"[0-9]{1,10}\.[0-9]{2}"
_NUMBER_PATTERN = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = _YEAR_PATTERN + r"-[0-9]{1,2}-[0-9]{1,2}"

# Date formats accepted in addition to yyyy-M-d, each mapped to its validation regex.
DATE_FORMAT_PATTERNS = {
    "M/d/yyyy": r"[0-9]{1,2}/[0-9]{1,2}/" + _YEAR_PATTERN,
    "d-MMM-yyyy": r"[0-9]{1,2}-[A-Za-z]{3}-" + _YEAR_PATTERN,
}


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _parse_decimal(text: Column, decimal_type: str) -> Column:
    # Check the magnitude as a double first: rescaling 1e-99999999 exactly would stall the task.
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = when(magnitude < 1e-3, lit("0")).when(magnitude < 1e19, text)
    return when(
        _is_full_match(text, _NUMBER_PATTERN), bounded_text.try_cast(decimal_type)
    )


def parse_integer(text: Column) -> Column:
    """Parse a number and round it to an integer (HALF_UP). Return null on 64-bit overflow."""
    rounded = _parse_decimal(text, "decimal(19,0)").try_cast(INTEGER)
    return when(
        _is_full_match(text, _PLAIN_INTEGER_PATTERN), text.try_cast(INTEGER)
    ).otherwise(rounded)


def parse_money(text: Column) -> Column:
    """Parse an amount and round it to cents (HALF_UP). Return null beyond ten integer digits."""
    rounded = _parse_decimal(text, MONEY)
    return when(
        _is_full_match(text, _PLAIN_MONEY_PATTERN), text.try_cast(MONEY)
    ).otherwise(rounded)


def parse_date(
    text: Column, layouts: Mapping[str, str] = DATE_FORMAT_PATTERNS
) -> Column:
    """Parse a valid calendar date in ``yyyy-M-d`` format or one of the formats in ``layouts``."""
    trimmed = trim(text)
    parsed = when(_is_full_match(trimmed, _ISO_DATE_PATTERN), trimmed.try_cast("date"))
    for date_format, pattern in layouts.items():
        parsed = parsed.when(
            _is_full_match(trimmed, pattern), try_to_date(trimmed, date_format)
        )
    return parsed
