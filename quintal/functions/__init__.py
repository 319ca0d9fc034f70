"""Column expressions: every cleaning and formatting rule is a JVM-side expression."""

from quintal.functions.dates import (
    iso_week,
    iso_year,
    parse_delivery_date,
    week_label,
    week_label_of,
    week_range,
    week_start,
)
from quintal.functions.numbers import (
    amount_or_null,
    format_decimal,
    format_integer,
    format_percent,
    parse_amount,
    pct_change,
    safe_ratio,
)
from quintal.functions.text import (
    customer_key,
    customer_slug,
    drop_accents,
    is_real_seller,
    strip_or_null,
    strip_text,
)

__all__ = [
    "amount_or_null", "customer_key", "customer_slug", "drop_accents", "format_decimal",
    "format_integer", "format_percent", "is_real_seller", "iso_week", "iso_year",
    "parse_amount", "parse_delivery_date", "pct_change", "safe_ratio", "strip_or_null",
    "strip_text", "week_label", "week_label_of", "week_range", "week_start",
]
