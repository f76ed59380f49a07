"""Column expressions built only from Spark's built-in functions."""

from tablescope.functions.columns import as_column, quote
from tablescope.functions.dates import date_shape, digit_runs, months_between_dates, parse_date, utc_date
from tablescope.functions.text import (
    collapse_whitespace,
    contains_any,
    is_missing,
    is_present,
    parse_count,
    split_literal,
    split_terms,
    trial_id,
)

__all__ = [
    "as_column",
    "collapse_whitespace",
    "contains_any",
    "date_shape",
    "digit_runs",
    "is_missing",
    "is_present",
    "months_between_dates",
    "parse_count",
    "parse_date",
    "quote",
    "split_literal",
    "split_terms",
    "trial_id",
    "utc_date",
]
