"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_replace,
    trunc,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

_FRACTION_PATTERN = r"(?:[.,](\d+))?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d\d(?::?\d\d)?)"
_ISO_EXTENDED_PATTERN = rf"\d{{4}}-\d\d-\d\d[%s]\d\d:\d\d(?::\d\d{_FRACTION_PATTERN})?"
_ISO_BASIC_PATTERN = rf"\d{{8}}T\d{{4}}(?:\d\d{_FRACTION_PATTERN})?"
_FIELDS_PATTERN = (
    rf"(\d{{4}})-?(\d\d)-?(\d\d).(\d\d):?(\d\d):?(\d\d)?{_FRACTION_PATTERN}"
)
_EMPTY_FIELD_PATTERN = r"(?<=[:.])(?=[.Z+-])"


def parse_instant(text: Column, separators: str = "T ") -> Column:
    """Parse a basic or extended ISO 8601 timestamp with a UTC offset. Return null if invalid.

    The extended format accepts any character in ``separators`` between the date and time.
    """
    is_iso_format = text.rlike(
        rf"\A(?:{_ISO_EXTENDED_PATTERN % separators}|{_ISO_BASIC_PATTERN}){_UTC_OFFSET_PATTERN}\z"
    )
    extended_format = regexp_replace(text, _FIELDS_PATTERN, "$1-$2-$3T$4:$5:$6.$7")
    zero_filled = regexp_replace(extended_format, _EMPTY_FIELD_PATTERN, "00")
    return when(is_iso_format, zero_filled.try_cast("timestamp"))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_date(instant), "month")
