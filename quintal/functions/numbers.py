"""Amount parsing, ratios and local-style number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quintal.functions.text import WHITESPACE

AMOUNT_TYPE = "decimal(20,4)"
# A plain decimal between edge whitespace: optional sign, digits, at most one point, at least one digit.
PLAIN_DECIMAL = f"^[{WHITESPACE}]*" + r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))" + f"[{WHITESPACE}]*$"


def amount_or_null(raw: Column) -> Column:
    """Amount of a text when it is a plain decimal that fits decimal(20,4), else null.

    There is no locale: 15.000 is fifteen, while 1.234.567 and 1,5 fail.
    """
    return F.regexp_extract(raw.cast("string"), PLAIN_DECIMAL, 1).try_cast(AMOUNT_TYPE)


def parse_amount(raw: Column) -> Column:
    """Sheet amount as decimal(20,4); unreadable or oversized texts become 0."""
    return F.coalesce(amount_or_null(raw), F.lit(0).cast(AMOUNT_TYPE))


def safe_ratio(a: Column, b: Column) -> Column:
    """a / b as a double, 0 when b is 0 or null."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def pct_change(cur: Column, prev: Column) -> Column:
    """(cur - prev) / prev * 100 as a double; 0 when prev is 0. A negative base flips the sign."""
    return safe_ratio(cur - prev, prev) * F.lit(100.0)


def format_integer(x: Column) -> Column:
    """Integer text with '.' between thousands: 7000.5 -> 7.000, -0.4 -> 0.

    Rounds half to even first, so the text never reads '-0'. Null counts as 0.
    """
    rounded = F.bround(F.coalesce(x, F.lit(0)).cast("decimal(38,4)"), 0).cast("decimal(38,0)")
    return F.translate(F.format_number(rounded, 0), ",", ".")


def format_decimal(x: Column, places: int = 1) -> Column:
    """Decimal text with ',' as decimal mark and '.' between thousands: 1.234,6.

    The double is rounded by its exact binary value, so 0.35 prints 0,3.
    """
    return F.translate(F.format_number(F.coalesce(x.cast("double"), F.lit(0.0)), places), ",.", ".,")


def format_percent(x: Column) -> Column:
    """Percentage text with one decimal: 1.234,6%, 0,3%, -0,0%."""
    return F.concat(format_decimal(x, 1), F.lit("%"))
