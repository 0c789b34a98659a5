"""Column expressions used across operators."""

from marquee.functions.columns import (
    as_date,
    empty_as_null,
    key_text,
    matches,
    month_before,
    parse_iso_date,
    text_length,
    year_month,
)

__all__ = [
    "as_date",
    "empty_as_null",
    "key_text",
    "matches",
    "month_before",
    "parse_iso_date",
    "text_length",
    "year_month",
]
