"""Parse raw strings into typed values. Malformed input returns null and never fails a job.

Spark's casts accept far more than a payment feed should (a bare year, ``12d``, ``NaN``), so each
cast is guarded by a regex. Results do not depend on the session time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, trim, upper, when

from paysift.functions.numbers import is_finite

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^{pattern}\z")


def parse_timestamp(column: Column | str) -> Column:
    """Parse an ISO 8601 date or datetime into a timestamp, assuming UTC if it has no offset."""
    text = trim(column)
    with_zone = (
        when(
            _matches_fully(text, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN),
            text,
        )
        .when(
            _matches_fully(text, _DATE_PATTERN + _TIME_PATTERN), concat(text, lit("Z"))
        )
        .when(_matches_fully(text, _DATE_PATTERN), concat(text, lit("T00:00:00Z")))
    )
    return with_zone.try_cast("timestamp_ltz")


def parse_amount(column: Column | str) -> Column:
    """Parse a finite number in decimal or scientific notation."""
    text = trim(column)
    number = text.try_cast("double")
    return when(_matches_fully(text, _NUMBER_PATTERN) & is_finite(number), number)


def standardize_code(column: Column | str) -> Column:
    """Uppercase a code and trim surrounding spaces. Tabs and other whitespace are kept."""
    return upper(trim(column))
