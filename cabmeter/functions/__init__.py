"""Column expressions shared by the analyses; all are built-in Spark expressions."""

from cabmeter.functions.numbers import finite_non_negative, outside_band, safe_ratio, whole_number
from cabmeter.functions.timestamps import (
    duration_hours,
    duration_seconds,
    pickup_date,
    parse_wallclock,
    year_month_text,
)

__all__ = [
    "duration_hours",
    "duration_seconds",
    "finite_non_negative",
    "outside_band",
    "parse_wallclock",
    "pickup_date",
    "safe_ratio",
    "whole_number",
    "year_month_text",
]
