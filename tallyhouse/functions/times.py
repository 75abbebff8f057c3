"""Lookback window bounds and timestamp arithmetic.

All timestamps are ``timestamp_ntz`` values in UTC. They are never converted to timezone-aware
timestamps, so results do not depend on the session time zone. Bounds are plain literals
compared with the stored column, which allows predicate pushdown to the Parquet scan.
"""

import calendar
from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod, to_date, trunc

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def start_of_day(moment: datetime) -> datetime:
    """Truncate ``moment`` to the start of its day."""
    return datetime.combine(moment.date(), time())


def start_of_month(moment: datetime) -> datetime:
    """Truncate ``moment`` to the start of its calendar month."""
    return start_of_day(moment).replace(day=1)


def ceil_to_day(cutoff: datetime) -> datetime:
    """Return the first midnight at or after ``cutoff``."""
    return (
        cutoff
        if cutoff == start_of_day(cutoff)
        else start_of_day(cutoff) + timedelta(days=1)
    )


def subtract_months(moment: datetime, months: int) -> datetime:
    """Subtract calendar months, preserving the time and clamping the day to the end of the month."""
    year, month_index = divmod(moment.year * 12 + moment.month - 1 - months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return moment.replace(
        year=year, month=month_index + 1, day=min(moment.day, last_day)
    )


def timestamp(moment: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal."""
    if moment.tzinfo is not None:
        raise ValueError(
            f"expected a UTC time without a zone, got {moment.isoformat()}"
        )
    return lit(moment.isoformat()).cast("timestamp_ntz")


def start_of_previous_day(as_of: datetime) -> Column:
    """Return the start of the day before ``as_of``."""
    return timestamp(start_of_day(as_of) - timedelta(days=1))


def month_ago(as_of: datetime) -> Column:
    """Return the timestamp one calendar month before ``as_of``, at the same time of day."""
    return timestamp(subtract_months(as_of, 1))


def month_ago_ceil_to_day(as_of: datetime) -> Column:
    """Return the timestamp one calendar month before ``as_of``, rounded up to a day boundary."""
    return timestamp(ceil_to_day(subtract_months(as_of, 1)))


def year_ago(as_of: datetime) -> Column:
    """Return the timestamp one calendar year before ``as_of``, at the same time of day."""
    return timestamp(subtract_months(as_of, 12))


def start_of_last_n_days(as_of: datetime, days: int) -> Column:
    """Return the start of the last ``days`` calendar days, up to and including the day of ``as_of``."""
    return timestamp(start_of_day(as_of) - timedelta(days=days - 1))


def month_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return trunc(to_date(moment), "month")


def epoch_micros(moment: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function("div", moment - timestamp(_EPOCH), expr(_MICROSECOND))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide and round down, including for negative values such as pre-epoch times."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def epoch_hour(moment: Column) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounded down."""
    return floor_divide(epoch_micros(moment), MICROS_PER_HOUR)


def count_second_boundaries(start: Column, end: Column) -> Column:
    """Count the second boundaries crossed between two timestamps, e.g. 0.9 s to 1.1 s counts as 1."""
    return floor_divide(epoch_micros(end), MICROS_PER_SECOND) - floor_divide(
        epoch_micros(start), MICROS_PER_SECOND
    )
