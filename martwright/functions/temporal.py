"""Date, period and timestamp helpers. All are independent of the session time zone."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    format_string,
    lit,
    month,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400
_PERIOD_PATTERN = re.compile(r"(?P<year>\d{4})(-(?P<month>0[1-9]|1[0-2]))?")


@dataclass(frozen=True)
class DayRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @classmethod
    def of(cls, period: str) -> Self:
        """Parse a month (``2024-01``) or year (``2024``) into a date range."""
        match = _PERIOD_PATTERN.fullmatch(period)
        if not match:
            raise ValueError(
                f"{period!r} is neither a month (YYYY-MM) nor a year (YYYY)"
            )
        start = date(int(match["year"]), int(match["month"] or 1), 1)
        next_period_date = start + timedelta(days=31 if match["month"] else 366)
        return cls(start, next_period_date.replace(day=1))

    @classmethod
    def covering(cls, periods: Iterable[str]) -> Self:
        """Return the smallest range that covers all periods, including any gaps between them."""
        ranges = [cls.of(period) for period in periods]
        if not ranges:
            raise ValueError("at least one month or year must be pinned")
        return cls(min(r.start for r in ranges), max(r.end for r in ranges))

    def days(self) -> list[date]:
        """Return every date in the range, in order."""
        return [
            self.start + timedelta(days=n) for n in range((self.end - self.start).days)
        ]

    def holds_day(self, date_col: Column) -> Column:
        """Return whether a date is in the range."""
        return self._holds(date_col, "date")

    def holds_time(self, timestamp_ntz: Column) -> Column:
        """Return whether a local timestamp is in the range. Supports Parquet predicate pushdown."""
        return self._holds(timestamp_ntz, "timestamp_ntz")

    def _holds(self, value: Column, value_type: str) -> Column:
        start, end = (
            lit(bound.isoformat()).cast(value_type) for bound in (self.start, self.end)
        )
        return (value >= start) & (value < end)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal. The datetime must be timezone-aware."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone")
    return lit(timestamp.isoformat()).cast("timestamp")


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: Column) -> Column:
    """Return the timestamp at which a date begins in UTC."""
    return timestamp_seconds(unix_date(date_col).cast("bigint") * SECONDS_PER_DAY)


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    since_epoch = unix_micros(timestamp) * expr("INTERVAL '0.000001' SECOND")
    return lit("1970-01-01").cast("timestamp_ntz") + since_epoch


def format_year_month(date_col: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return format_string("%04d-%02d", year(date_col), month(date_col))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (unix_micros(end) - unix_micros(start)).cast("decimal(19,0)") / 1_000_000
