"""Column expressions built only from Spark's built-in functions."""

from tablewise.functions.dates import (
    MONTH_LABELS,
    month_spine,
    month_text,
    read_date_cast,
    read_date_formats,
    read_mdy_strict,
    year_text,
)
from tablewise.functions.numeric import pearson, percent, percent_half_up
from tablewise.functions.text import scrub, split_literal, strip_one_cr

__all__ = [
    "MONTH_LABELS",
    "month_spine",
    "month_text",
    "pearson",
    "percent",
    "percent_half_up",
    "read_date_cast",
    "read_date_formats",
    "read_mdy_strict",
    "scrub",
    "split_literal",
    "strip_one_cr",
    "year_text",
]
