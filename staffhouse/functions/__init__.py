"""Scalar column functions: parsing landing text and exact measures."""

from staffhouse.functions.measures import (
    EXACT_DECIMAL,
    EXACT_SCALE,
    NO_VALUE_LABEL,
    exact_mean,
    exact_sum,
    integer_sum,
    labelled,
    mean_of,
    plain_decimal_text,
    round_half_even,
)
from staffhouse.functions.parsing import (
    bad_whole_number,
    day_serial_month,
    is_missing_text,
    month_range,
    nan_to_null,
    parse_hire_instant,
    parse_iso_date,
    whole_number,
)

__all__ = [
    "EXACT_DECIMAL",
    "EXACT_SCALE",
    "NO_VALUE_LABEL",
    "bad_whole_number",
    "day_serial_month",
    "exact_mean",
    "exact_sum",
    "integer_sum",
    "is_missing_text",
    "labelled",
    "mean_of",
    "month_range",
    "nan_to_null",
    "parse_hire_instant",
    "parse_iso_date",
    "plain_decimal_text",
    "round_half_even",
    "whole_number",
]
