"""Date expressions. All are locale-independent and never shift a timezone-naive timestamp."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    month,
    monthname,
    regexp_replace,
    translate,
    trunc,
    when,
)

_SEPARATED_DATE = r"\A([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})\z"
_COMPACT_DATE = r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z"
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}
_DAYS_PER_UNIT = {"day": 1, "week": 7}


def parse_date(text: Column) -> Column:
    """Parse yyyy-M-d, yyyy/M/d or yyyyMMdd. Return null for other formats or invalid dates."""
    normalized = when(text.rlike(_SEPARATED_DATE), translate(text, "/", "-")).when(
        text.rlike(_COMPACT_DATE), regexp_replace(text, _COMPACT_DATE, "$1-$2-$3")
    )
    return normalized.try_cast("date")


def year(date: Column) -> Column:
    """Return the calendar year as a long."""
    return F.year(date).cast("long")


def month_number(date: Column) -> Column:
    """Return the month (1 to 12) as a long. Use it as the sort key for :func:`month_label`."""
    return month(date).cast("long")


def month_label(date: Column) -> Column:
    """Return the abbreviated English month name, 'Jan' to 'Dec'."""
    return monthname(date)


def month_index(date: Column) -> Column:
    """Return the months since the start of year 0, for computing calendar month differences."""
    return year(date) * 12 + month(date) - 1


def floor_date(date: Column, unit: str = "month") -> Column:
    """Truncate the date to the start of its day, week (Monday), month, quarter or year."""
    if unit not in _MONTHS_PER_UNIT and unit not in _DAYS_PER_UNIT:
        raise ValueError(f"unknown calendar unit {unit!r}")
    day = date.cast("date")
    return day if unit == "day" else trunc(day, unit)


def ceiling_date(date: Column, unit: str = "month") -> Column:
    """Return the first day of the period after the one containing the date."""
    start = floor_date(date, unit)
    if unit in _DAYS_PER_UNIT:
        return date_add(start, _DAYS_PER_UNIT[unit])
    return add_months(start, _MONTHS_PER_UNIT[unit])
