"""Expressions for timezone-naive timestamps.

Invoice and log timestamps have no time zone. Several built-ins (``date_trunc``, ``date_format``, ``timestampdiff``)
convert them through the session time zone, shifting values that fall in a DST gap. These expressions avoid that.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime for audit columns."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: date) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. A plain date is treated as midnight at the start of that day."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def truncate_to_day(column: str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(truncate_to_day(column), "month")


def day_of_week(column: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(truncate_to_day(column)) - 1


def days_between(start: str, end: str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``."""
    return F.datediff(truncate_to_day(end), truncate_to_day(start))


def days_until(column: str, end_date: date) -> Column:
    """Return the number of calendar days from a timestamp to ``end_date``; negative if its date is later."""
    return F.datediff(timestamp_literal(end_date).cast("date"), truncate_to_day(column))


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, truncating both to whole seconds first."""
    origin = timestamp_literal(date.min)
    return (F.col(end) - origin).cast("bigint") - (F.col(start) - origin).cast("bigint")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 without fractional seconds, e.g. ``2023-05-07T09:03:00``."""
    return F.translate(F.substring_index(timestamp.cast("string"), ".", 1), " ", "T")
