"""Column expressions shared by the analyses.

They pin down integer arithmetic, exact half-away-from-zero rounding, calendar
differences and name concatenation, so that every analysis computes the same
numbers on every engine and partitioning.
"""

from starlens.functions.exact import int_avg, int_avg_over, int_div, pct2, ratio2
from starlens.functions.dates import (
    calendar_age,
    completed_age,
    day_diff,
    month_diff,
    month_name,
    month_start,
    resolve_as_of,
    year_diff,
)
from starlens.functions.text import full_name

__all__ = [
    "int_avg",
    "int_avg_over",
    "int_div",
    "pct2",
    "ratio2",
    "calendar_age",
    "completed_age",
    "day_diff",
    "month_diff",
    "month_name",
    "month_start",
    "resolve_as_of",
    "year_diff",
    "full_name",
]
