"""Delivery-date parsing and ISO week fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quintal.functions.text import WHITESPACE

_EDGE = f"[{WHITESPACE}]*"
# Optional time of day after a date: one space, then H:mm or H:mm:ss (24-hour).
_TIME = r"(?: (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?"
# Any other text matches the last branch, without groups, and is replaced by one that is no date.
_REST = _TIME + _EDGE + "$|^.*$"
# d/M/yyyy (groups 1 to 3) or yyyy-MM-dd (groups 4 to 6).
FULL_YEAR = ("(?s)^" + _EDGE + r"(?:([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})|([0-9]{4})-([0-9]{2})-([0-9]{2}))" + _REST)
# d/M/yy, meaning 20yy.
SHORT_YEAR = "(?s)^" + _EDGE + r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})" + _REST


def parse_delivery_date(raw: Column) -> Column:
    """Date of a sheet delivery-date text, null when it cannot be read.

    Edge whitespace is removed, then the text must be d/M/yyyy, d/M/yy (20yy)
    or yyyy-MM-dd, optionally followed by a time that is dropped. Impossible
    calendar dates (31/02/2024) and month-first texts such as 01/13/2025 fail.
    One regular expression checks the text and puts its parts in order, so that a
    filter on the date, where Spark repeats every repeated step, does little work.
    """
    full = F.regexp_replace(raw.cast("string"), FULL_YEAR, "$3$4-$2$5-$1$6")
    short = F.regexp_replace(raw.cast("string"), SHORT_YEAR, "20$3-$2-$1")
    return F.coalesce(full.try_cast("date"), short.try_cast("date"))


def iso_year(d: Column) -> Column:
    """ISO 8601 week-numbering year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week(d: Column) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(d).cast("int")


def week_start(d: Column) -> Column:
    """Monday on or before the date."""
    return F.trunc(d, "week")


def week_label(year: Column, week: Column) -> Column:
    """Label such as 2025-S01."""
    return F.format_string("%d-S%02d", year, week)


def week_label_of(d: Column) -> Column:
    """Label of the ISO week a date belongs to."""
    return week_label(iso_year(d), iso_week(d))


def week_range(start: Column) -> Column:
    """Printed range of a week: 'dd/MM/yyyy al dd/MM/yyyy'."""
    return F.concat(
        F.date_format(start, "dd/MM/yyyy"),
        F.lit(" al "),
        F.date_format(F.date_add(start, 6), "dd/MM/yyyy"),
    )
