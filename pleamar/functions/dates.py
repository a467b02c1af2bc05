"""Date expressions that depend on neither the locale nor the session's time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    date_add,
    date_format,
    dayofmonth,
    floor,
    least,
    lit,
    localtimestamp,
    month,
    try_element_at,
    unix_date,
    weekday,
    when,
    year,
)

ISO_DATE = "yyyy-MM-dd"

# Month names as they appear in report subject lines.
SPANISH_MONTHS = [
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
]

# Stricter than Spark's cast, which accepts a bare year, whitespace, year zero and a trailing time.
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def parse_date(text: Column) -> Column:
    """Parse a year-month-day date with optional zero padding; return null if it is invalid."""
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def format_date(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return date_format(date, ISO_DATE)


def spanish_month_name(date: Column | str) -> Column:
    """Return the capitalised Spanish name of the date's month."""
    return try_element_at(lit(SPANISH_MONTHS), month(date))


def format_spanish_date(date: Column | str) -> Column:
    """Format a date in Spanish long form, such as ``7 de Marzo de 2024``."""
    separator = lit(" de ")
    return concat(
        dayofmonth(date), separator, spanish_month_name(date), separator, year(date)
    )


def weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""
    return _weekdays_before(end) - _weekdays_before(date_add(start, 1))


def _weekdays_before(date: Column) -> Column:
    """Count the weekdays from Monday 1969-12-29 up to but excluding ``date``."""
    whole_weeks = floor((unix_date(date) + 3) / 7).cast("int")
    return 5 * whole_weeks + least(weekday(date), lit(5))


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Return a UTC time as a ``timestamp_ntz`` literal; a plain one would be read as local time."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the query start time as a UTC ``timestamp_ntz``, matching all stored timestamps."""
    return convert_timezone(None, lit("UTC"), localtimestamp())
