"""UTC date and time arithmetic based on epoch microseconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. The result is exact for 64-bit values."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket(time: Column | str, width_micros: int) -> Column:
    """Return the timestamp's bucket index, using buckets of ``width_micros`` microseconds."""
    return floor_div(F.unix_micros(time), width_micros)


def utc_day(time: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(time, DAY).cast("int"))


def utc_hour_start(time: Column | str) -> Column:
    return F.timestamp_micros(time_bucket(time, HOUR) * HOUR)


def utc_hour_of_day(time: Column | str) -> Column:
    return F.pmod(time_bucket(time, HOUR), F.lit(24)).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    return floor_div(micros_between(start, end), SECOND)


def monday_of(day: Column | str) -> Column:
    return F.date_sub(day, F.weekday(day))
