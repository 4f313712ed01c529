"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert their input using the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    floor,
    hour,
    left,
    lit,
    make_dt_interval,
    substring,
    weekday,
)

MICROS_PER_SECOND = 1_000_000


def day_of(moment: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return moment.cast("date")


def day_of_week(moment: Column) -> Column:
    """Return the ISO day of the week, where Monday is 1 and Sunday is 7."""
    return weekday(moment) + 1


def is_weekend(moment: Column) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday."""
    return day_of_week(moment) > 5


def month_of(moment: Column) -> Column:
    """Return the calendar month as ``YYYY-MM``."""
    date_str = day_of(moment).cast("string")
    return left(date_str, F.length(date_str) - len("-DD"))


def month_index(month: Column) -> Column:
    """Convert a ``YYYY-MM`` month to a sequential integer index."""
    year = left(month, F.length(month) - len("-MM"))
    return year.cast("int") * 12 + substring(month, -2, 2).cast("int")


def start_of_day(day: Column | date) -> Column:
    """Return the midnight timestamp at the start of a date."""
    return lit(day).cast("timestamp_ntz")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(day_of(moment)) + make_dt_interval(hours=hour(moment))


def duration(length: timedelta) -> Column:
    """Convert a timedelta to a day-time interval, truncated to whole seconds."""
    return make_dt_interval(secs=lit(int(length.total_seconds())))


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in whole microseconds."""
    return call_function("div", end - start, expr("INTERVAL 1 MICROSECOND"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def time_bucket(moment: Column, length: timedelta) -> Column:
    """Return the tumbling window index. Timestamps in the same window are less than ``length`` apart."""
    elapsed_seconds = (moment - lit("0001-01-01").cast("timestamp_ntz")).cast("bigint")
    return floor(elapsed_seconds / length.total_seconds())
