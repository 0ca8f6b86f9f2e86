"""Scalar column expressions: periods, dates, numbers and safe arithmetic."""

from factorlake.functions.columns import (
    announce_date, divide_multiple, nan_to_null, parse_amount, parse_period, period_to_date,
    is_numeric_text, sanitize_growth, sanitize_multiple, scale_market_cap, to_int_or_null,
)
