"""UTC date helpers and the date window used by every job.

All results are independent of the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

EPOCH = date(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def time_bucket(ts: Column | str, bucket_micros: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the epoch."""
    micros = unix_micros(ts)
    bucket_width = lit(bucket_micros)
    return call_function("div", micros - pmod(micros, bucket_width), bucket_width)


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(ts, MICROS_PER_DAY))


def utc_month(ts: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(ts), "month")


def micros_to_timestamp(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp, or null if outside the years 1 to 9999."""
    in_range = micros.between(
        _to_epoch_micros(date.min), _to_epoch_micros(date.max) + MICROS_PER_DAY - 1
    )
    return when(in_range, timestamp_micros(micros))


def start_of_day(day: date) -> Column:
    """Return the timestamp at the start of a UTC day."""
    return timestamp_micros(lit(_to_epoch_micros(day)))


def _to_epoch_micros(day: date) -> int:
    return (day - EPOCH).days * MICROS_PER_DAY


@dataclass(frozen=True)
class DateWindow:
    """An inclusive UTC date range from ``start`` to ``end``, excluding any dates after ``cap``.

    An ``end`` before ``start`` raises ``ValueError``. A ``cap`` before ``start`` gives a valid, empty window.
    """

    start: date
    end: date
    cap: date | None = None

    def __post_init__(self) -> None:
        if self.start is None or self.end is None:
            raise ValueError("A window needs both a start and an end")
        if self.end < self.start:
            raise ValueError(
                f"The window ends on {self.end}, before its start on {self.start}"
            )

    @property
    def last(self) -> date:
        """The effective end date after applying the cap."""
        return min(self.end, self.cap or self.end)

    def capped(
        self, cap_at_today: bool = True, today: date | None = None
    ) -> DateWindow:
        """Return this window, optionally capped at ``today``, which defaults to the current UTC date."""
        if not cap_at_today:
            return self
        return replace(
            self, cap=min(self.last, today or datetime.now(timezone.utc).date())
        )

    def days(self) -> list[date]:
        """Return every date in the window, in ascending order."""
        return [
            self.start + timedelta(n) for n in range((self.last - self.start).days + 1)
        ]

    def months(self) -> list[date]:
        """Return the first day of each month that overlaps the window, in ascending order."""
        return sorted({day.replace(day=1) for day in self.days()})

    def calendar(self, spark: SparkSession, column: str = "event_date") -> DataFrame:
        """Return a date spine with one row per day in the window."""
        epoch_days_df = spark.range(
            (self.start - EPOCH).days, (self.last - EPOCH).days + 1, 1, 1
        )
        return epoch_days_df.select(date_from_unix_date("id").alias(column))

    def holds_day(self, day: Column) -> Column:
        """Return true for dates in the window."""
        return day.between(self.start, self.last)

    def holds_time(self, ts: Column) -> Column:
        """Return true for timestamps in the window, using a range predicate that pushes down to the Parquet scan."""
        end_exclusive = timestamp_micros(
            lit(_to_epoch_micros(self.last) + MICROS_PER_DAY)
        )
        return (ts >= start_of_day(self.start)) & (ts < end_exclusive)


# The default date window for jobs.
REPORTING_YEAR = DateWindow(date(2024, 10, 30), date(2025, 10, 29))
