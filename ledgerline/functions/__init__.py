"""Scalar column expressions: text parsing, date keys, rounding and money."""

from ledgerline.functions.parsing import (
    as_double,
    country_lookup_key,
    date_format_label,
    date_from_key,
    date_key,
    is_return,
    money,
    money_sum,
    month_from_key,
    parse_day_first_date,
    parse_decimal,
    parse_integer,
    parse_iso_prefix_date,
    parse_mixed_date,
    percent,
    round_half_up,
    year_from_key,
)

__all__ = [
    "as_double",
    "country_lookup_key",
    "date_format_label",
    "date_from_key",
    "date_key",
    "is_return",
    "money",
    "money_sum",
    "month_from_key",
    "parse_day_first_date",
    "parse_decimal",
    "parse_integer",
    "parse_iso_prefix_date",
    "parse_mixed_date",
    "percent",
    "round_half_up",
    "year_from_key",
]
