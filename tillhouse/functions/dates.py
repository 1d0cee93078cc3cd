"""Date and time arithmetic in the session time zone, which `tillhouse.session.prepare` pins to UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, month, trunc, unix_micros, year

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(timestamp, "month")


def to_month_index(date: Column | str) -> Column:
    """Return an integer index in which consecutive calendar months differ by one."""
    return year(date) * 12 + month(date)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, truncated toward zero."""
    return call_function("div", micros_between(start, end), lit(MICROS_PER_SECOND))
