"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, make_dt_interval, month, trunc, year

from ordermill.functions.expressions import typed_literal
from ordermill.schemas import INTEGER, TIMESTAMP


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, matching the warehouse's storage format."""
    return as_utc(datetime.now(UTC))


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a UTC literal with the warehouse's timestamp type."""
    return typed_literal(as_utc(timestamp), TIMESTAMP)


def within_hours(timestamp: Column, now: Column, hours: int) -> Column:
    """Check whether ``timestamp`` is at most ``hours`` before ``now``. Future values also pass."""
    return timestamp >= now - make_dt_interval(hours=lit(hours))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time between two timestamp columns, truncated to whole seconds."""
    return (col(end_col) - col(start_col)).cast(INTEGER)


def truncate_to_day(timestamp_col: str) -> Column:
    """Truncate a timestamp column to a date."""
    return col(timestamp_col).cast("date")


def truncate_to_week(date_col: Column | str) -> Column:
    """Truncate a date to the start of its week (Monday)."""
    return trunc(date_col, "week")


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def to_month_index(date_col: Column | str) -> Column:
    """Convert a date to a sequential index that increases by one each calendar month."""
    return year(date_col) * 12 + month(date_col)
