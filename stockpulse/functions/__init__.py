"""Reusable column expressions: text cleaning, calendar labels, rounding."""

from stockpulse.functions.calendar import (
    SEASON_LABELS,
    WEEKDAY_LABELS,
    with_calendar,
    with_day_labels,
    year_week,
)
from stockpulse.functions.numeric import round_half_even, sample_std_of_array
from stockpulse.functions.text import parse_day, parse_decimal, strip_space

__all__ = [
    "SEASON_LABELS",
    "WEEKDAY_LABELS",
    "parse_day",
    "parse_decimal",
    "round_half_even",
    "sample_std_of_array",
    "strip_space",
    "with_calendar",
    "with_day_labels",
    "year_week",
]
