"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    floor,
    lit,
    month,
    timestamp_add,
    trunc,
    unix_micros,
    when,
    year,
)

_FRIDAY, _SATURDAY = 4, 5
_EPOCH = date(1970, 1, 1)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a `timestamp_ntz` literal; `F.lit` would apply a time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a `timestamp_ntz` in UTC."""
    return timestamp_add(
        "microsecond", unix_micros(timestamp), timestamp_ntz_literal(_EPOCH)
    )


def month_start(day: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increments with each calendar month."""
    return year(day) * 12 + month(day)


def year_month(day: Column | str) -> Column:
    """Return a readable YYYYMM partition value such as 202603, or 0 for a null date."""
    return coalesce(year(day) * 100 + month(day), lit(0))


def year_month_range(start_date: date, end_date: date) -> list[int]:
    """Return the `year_month` values from `start_date` to `end_date`, inclusive."""
    start, end = (day.year * 100 + day.month for day in (start_date, end_date))
    return [yyyymm for yyyymm in range(start, end + 1) if 1 <= yyyymm % 100 <= 12]


def minute_index(timestamp: Column) -> Column:
    """Return the whole minutes since the Unix epoch for a `timestamp_ntz` column."""
    return floor((timestamp - timestamp_ntz_literal(_EPOCH)).cast("bigint") / 60)


def next_working_day(day: Column | str) -> Column:
    """Return the first working day (Monday to Friday) after `day`."""
    weekday = F.weekday(day)
    return date_add(
        day, when(weekday == _FRIDAY, 3).when(weekday == _SATURDAY, 2).otherwise(1)
    )
