"""Date and ``timestamp_ntz`` expressions. Results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.core import ColumnOrName, as_column
from tallyworks.functions.numeric import floor_divide

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3_600, "day": 86_400}

# Spark timestamps cover about 292,000 years on either side of the epoch.
MAX_EPOCH_MS = 9 * 10**15

GRAINS = ("day", "week", "month")

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
ISO_TIMESTAMP_PATTERN = rf"^({_DATE_PATTERN}T{_HOUR_MINUTE_PATTERN}:[0-5]\d)\z"
OFFSET_TIMESTAMP_PATTERN = (
    rf"^({_DATE_PATTERN} {_HOUR_MINUTE_PATTERN}:[0-5]\d)[+-]{_HOUR_MINUTE_PATTERN}\z"
)


def timestamp_literal(value: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: ColumnOrName, pattern: str = ISO_TIMESTAMP_PATTERN) -> Column:
    """Parse the first capture group of ``pattern`` as a timestamp; null if unmatched or invalid."""
    return F.regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")


def strip_offset(text: ColumnOrName) -> Column:
    """The local clock time of text like ``2019-08-09 00:00:00+03:00``; null if unreadable."""
    return parse_timestamp(text, OFFSET_TIMESTAMP_PATTERN)


def from_epoch(offset: ColumnOrName, unit: str) -> Column:
    """Return the UTC timestamp ``offset`` seconds, minutes, hours or days after the epoch."""
    return F.timestamp_add(unit, as_column(offset), timestamp_literal(EPOCH))


def is_valid_epoch_ms(epoch_ms: ColumnOrName) -> Column:
    """Check whether epoch milliseconds are non-null and within Spark's timestamp range."""
    return as_column(epoch_ms).between(-MAX_EPOCH_MS, MAX_EPOCH_MS)


def from_epoch_ms(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, floored to the second."""
    return from_epoch(floor_divide(epoch_ms, 1000), "second")


def nearest_epoch_minute(epoch_ms: ColumnOrName) -> Column:
    """Floor to the second, then round to the nearest epoch minute, with ties to even."""
    return F.rint(floor_divide(epoch_ms, 1000) / 60).cast("bigint")


def round_to_minute(epoch_ms: ColumnOrName) -> Column:
    """Return :func:`nearest_epoch_minute` as a UTC timestamp."""
    return from_epoch(nearest_epoch_minute(epoch_ms), "minute")


def elapsed(
    start: ColumnOrName, end: ColumnOrName, unit: str = "second", wrap_day: bool = False
) -> Column:
    """Return the duration from ``start`` to ``end`` in whole units, truncated toward zero.

    With ``wrap_day``, the duration is taken modulo one day: 25 hours becomes 1 hour.
    """
    seconds = (as_column(end) - as_column(start)).cast("bigint")
    if wrap_day:
        seconds = F.pmod(seconds, F.lit(SECONDS_PER_UNIT["day"]))
    return F.call_function("div", seconds, F.lit(SECONDS_PER_UNIT[unit]))


def to_calendar_date(ts: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(ts).cast("date")


def period_start(ts: ColumnOrName, grain: str) -> Column:
    """Truncate ``ts`` to the start date of its day, week (starting Monday) or month."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return (
        to_calendar_date(ts) if grain == "day" else F.trunc(to_calendar_date(ts), grain)
    )


def month_start(ts: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return period_start(ts, "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def format_date(ts: ColumnOrName) -> Column:
    """Format the date as ``yyyy-MM-dd``."""
    return to_calendar_date(ts).cast("string")


def format_month(ts: ColumnOrName, names: Sequence[str] | None = None) -> Column:
    """Format the month as ``yyyy-MM``, or look it up in twelve ``names`` ordered from January."""
    if names is None:
        return F.substring_index(format_date(ts), "-", 2)
    if len(names) != 12:
        raise ValueError("names must have one entry for each of the twelve months")
    return F.element_at(F.lit(list(names)), F.month(ts))
