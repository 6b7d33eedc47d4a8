"""Event-time parsing and UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant: date, 'T', time, optional 1-6 digit fraction, zone Z or +HH:mm/-HH:mm.
_ISO_INSTANT_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"
_ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def iso_instant(text: Column) -> Column:
    """Parse an ISO-8601 instant with an explicit zone into a timestamp; null otherwise.

    Date-only text, `N/A`, the empty string and a missing zone all give null.
    """
    return F.when(
        text.rlike(_ISO_INSTANT_TEXT),
        F.try_to_timestamp(text, F.lit(_ISO_INSTANT_PATTERN)),
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def hour_start(ts: Column) -> Column:
    """Start of the whole UTC hour holding a timestamp."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    )


def seconds_between(later: Column, earlier: Column) -> Column:
    """`later - earlier` in seconds as a double, microsecond exact."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_MICROS_PER_SECOND))
