"""Date arithmetic that is independent of the session time zone and locale."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    col,
    dayofmonth,
    dayofweek,
    dayofyear,
    element_at,
    lit,
    month,
    trunc,
    when,
    year,
)

# Warehouse weeks start on Sunday.
DAY_NAMES = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]


class DateRange(NamedTuple):
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    @classmethod
    def years(cls, first_year: int, last_year: int) -> "DateRange":
        return cls(date(first_year, 1, 1), date(last_year, 12, 31))

    @property
    def days(self) -> int:
        return max((self.last - self.first).days + 1, 0)


def start_of_day(day: date) -> Column:
    """Return midnight on `day` as a timestamp literal, so that comparisons allow predicate pushdown."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def day_of(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def month_start(timestamp_col: str) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(timestamp_col), "month")


def quarter_start_date(timestamp_col: str) -> Column:
    """Return the first day of the calendar quarter."""
    return trunc(day_of(timestamp_col), "quarter")


def calendar_months_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of month."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def week_of_year(date_col: Column | str) -> Column:
    """Return the week number (1-54). Unlike ISO weeks, weeks start on Sunday and 1 January is always in week 1."""
    first_week_offset = dayofweek(trunc(date_col, "year")) - 1
    return ceil((dayofyear(date_col) + first_week_offset) / 7).cast("int")


def day_name(date_col: Column | str) -> Column:
    return element_at(lit(DAY_NAMES), dayofweek(date_col))


def completed_years(date_col: str, as_of_date: date) -> Column:
    """Return the whole years from `date_col` to `as_of_date`, or null if the date is null or after `as_of_date`."""
    is_before_anniversary = (
        month(date_col) * 100 + dayofmonth(date_col)
        > as_of_date.month * 100 + as_of_date.day
    )
    return when(
        col(date_col) <= lit(as_of_date),
        as_of_date.year - year(date_col) - is_before_anniversary.cast("int"),
    )
