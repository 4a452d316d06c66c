"""Calendar keys and durations that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(moment: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.date_format(F.to_date(moment), "yyyy-MM")


def month_number(moment: Column | str) -> Column:
    """Return a sequential month index consistent with `MonthRange.numbers`."""
    return F.year(moment) * 12 + F.month(moment) - 1


def start_of_day(day: date) -> Column:
    """The first instant of a day, without a zone."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def days(num_days: int) -> Column:
    """Return an interval of `num_days` 24-hour days."""
    return F.expr(f"INTERVAL {num_days} DAYS")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the exact duration from `start` to `end` in seconds, negative if `end` is earlier."""
    return (end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast(
        "decimal(18, 6)"
    )


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the duration from `start` to `end`, floored to whole days, so -2 hours gives -1."""
    calendar_days = F.datediff(end, start)
    is_last_day_partial = (
        elapsed_seconds(start, end) < calendar_days.cast("long") * 86_400
    )
    return calendar_days - is_last_day_partial.cast("int")
