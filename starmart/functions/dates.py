"""Date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import strip_ws

# Accepted signup texts after outer white space is removed: yyyy-MM-dd, yyyy/MM/dd and
# yyyy-MM-dd HH:mm:ss, every field with its full number of digits.
_DAY_SHAPE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
    r"|^[0-9]{4}/[0-9]{2}/[0-9]{2}$"
    r"|^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
)


def parse_day(c: Column | str) -> Column:
    """Turn a day text into a DATE, or NULL when it names no real calendar day.

    The shape is checked with a regular expression; the calendar check (month 1-12, day within
    the month, leap years) is done by the strict ``try_to_date`` parser, so '2023-02-30' gives
    NULL rather than an error or a rolled-over day. A time part is validated and dropped.
    """
    text = strip_ws(F.col(c) if isinstance(c, str) else c)
    day = F.translate(F.substring(text, 1, 10), "/", "-")
    return F.when(text.rlike(_DAY_SHAPE), F.try_to_date(day, "yyyy-MM-dd")).cast("date")


def iso_date(c: Column | str) -> Column:
    """A date written as yyyy-MM-dd text (NULL stays NULL)."""
    return F.date_format(c, "yyyy-MM-dd")


def date_parts(c: Column | str) -> dict[str, Column]:
    """Year, quarter and month of a date, as integers."""
    return {
        "year": F.year(c).cast("int"),
        "quarter": F.quarter(c).cast("int"),
        "month": F.month(c).cast("int"),
    }


def date_names(c: Column | str) -> dict[str, Column]:
    """Full English month and weekday names ('February', 'Thursday')."""
    return {
        "month_name": F.date_format(c, "MMMM"),
        "day_name": F.date_format(c, "EEEE"),
    }


def month_start(c: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(c, "month")
