"""Resolve a log's event time across the supported column names and data types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, timestamp_diff, timestamp_micros
from pyspark.sql.types import LongType, TimestampNTZType

from trafficlens.functions.dates import micros_to_timestamp, utc_day

TIME_COLUMNS = ("ts", "timestamp", "event_timestamp")


def find_time_columns(df: DataFrame) -> list[str]:
    """Return the names in ``TIME_COLUMNS`` that are present in ``df``."""
    existing_columns = df.columns
    return [name for name in TIME_COLUMNS if name in existing_columns]


def as_timestamp(df: DataFrame, name: str) -> Column:
    """Convert a timestamp or epoch-microsecond column to ``TimestampType``, treating naive values as UTC."""
    data_type = df.schema[name].dataType
    column = col(name)
    if isinstance(data_type, TimestampNTZType):
        return timestamp_micros(
            timestamp_diff("microsecond", lit("1970-01-01").cast(data_type), column)
        )
    return (
        micros_to_timestamp(column)
        if isinstance(data_type, LongType)
        else column.cast("timestamp")
    )


def event_time(df: DataFrame, time_column: str | None = None) -> Column:
    """Return the event timestamp from ``time_column`` if given, else the first non-null of ``TIME_COLUMNS``."""
    names = [time_column] if time_column else find_time_columns(df)
    if not names or names[0] not in df.columns:
        raise ValueError(
            f"There is no time column {time_column or ' or '.join(TIME_COLUMNS)} among {df.columns}"
        )
    return coalesce(*(as_timestamp(df, name) for name in names))


def with_event_date(df: DataFrame, time_column: str | None = None) -> DataFrame:
    """Add or replace ``event_date``, the UTC date of :func:`event_time`, placing it after the time column."""
    event_date = utc_day(event_time(df, time_column)).alias("event_date")
    columns = [name for name in df.columns if name.lower() != "event_date"]
    insert_index = columns.index(time_column or find_time_columns(df)[0]) + 1
    return df.select(*columns[:insert_index], event_date, *columns[insert_index:])
