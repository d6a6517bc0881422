"""Date and time arithmetic on UTC timestamps stored as `timestamp_ntz`.

Values are never converted to timezone-aware timestamps, so a day always has 24 hours and results
are independent of the session time zone.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, floor, lit, trunc, unix_date

from unspent.functions.amounts import Expression, as_column

MICROS_PER_HOUR = 3_600_000_000


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of `day`."""
    return datetime.combine(day, time.min)


def end_of_day(day: date) -> datetime:
    """Return the last microsecond of `day`, for use as an inclusive upper bound."""
    return datetime.combine(day, time.max)


def month_ends(start: date, end: date) -> list[date]:
    """Return the month-end dates from `start` to `end`, inclusive."""
    return [day for day in every(1, start, end) if (day + timedelta(days=1)).day == 1]


def every(step_days: int, start: date, end: date) -> list[date]:
    """Return the dates from `start` to `end`, inclusive, in steps of `step_days`."""
    return [
        start + timedelta(days=n) for n in range(0, (end - start).days + 1, step_days)
    ]


def timestamp_ntz_lit(timestamp: datetime | str) -> Column:
    """Create a `timestamp_ntz` literal. `lit` would interpret a datetime in the local time zone."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def days(num_days: int) -> Column:
    """Return an interval of `num_days` 24-hour days."""
    return expr(f"INTERVAL {int(num_days)} DAYS")


def truncate_to_day(timestamp: Expression) -> Column:
    """Truncate a timestamp to its date."""
    return as_column(timestamp).cast("date")


def period_start(timestamp: Expression, grain: str) -> Column:
    """Return the start date of the enclosing 'day', 'week', 'month', 'quarter' or 'year'."""
    return (
        truncate_to_day(timestamp)
        if grain == "day"
        else trunc(truncate_to_day(timestamp), grain)
    )


def truncate_to_month(timestamp: Expression) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return period_start(timestamp, "month")


def time_bucket(timestamp: Expression, bucket_days: int) -> Column:
    """Return a timestamp's bucket index, counting `bucket_days`-day buckets from the Unix epoch."""
    return floor(unix_date(truncate_to_day(timestamp)) / bucket_days)


def intervals_between(unit: Column, start: Expression, end: Expression) -> Column:
    """Count the whole `unit` intervals between two timestamps."""
    return call_function("div", as_column(end) - as_column(start), unit)


def micros_between(start: Expression, end: Expression) -> Column:
    """Return the exact microseconds from `start` to `end`; negative if `end` is earlier."""
    return intervals_between(expr("INTERVAL 1 MICROSECOND"), start, end)
