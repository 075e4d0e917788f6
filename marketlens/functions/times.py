"""Calendar and duration arithmetic on ``timestamp_ntz`` columns.

Durations are computed by subtracting timestamps, so they are unaffected by the session time zone
and daylight saving time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400


def time_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A plain literal would use the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds from ``start`` to ``end``, as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional days from ``start`` to ``end``, unrounded."""
    return elapsed_seconds(start, end).cast("double") / SECONDS_PER_DAY


def whole_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the full 24-hour periods from ``start`` to ``end``, truncating towards zero."""
    return F.extract(F.lit("DAY"), as_column(end) - as_column(start)).cast("bigint")


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date. A ``yyyy-MM`` string becomes the first day of that month."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month, as a date."""
    return F.trunc(day_of(timestamp), "month")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format the month as ``yyyy-MM``, which sorts chronologically."""
    return F.date_format(day_of(timestamp), "yyyy-MM")


def months_apart(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    start_date, end_date = day_of(start), day_of(end)
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def month_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of the first day of each month from ``start`` to ``end``, inclusive."""
    return F.sequence(month_start(start), month_start(end), F.expr("INTERVAL 1 MONTH"))
