"""Date expressions for registry exports.

Registry exports hold dates as free-form strings (``2014-07-09``, ``09/07/2014``,
``2014 / 07 / 09``, ``2014-07-09 10:30:00``, ``unknown`` ...).  The digit-run rule
reads the first three runs of ASCII digits as integers ``p1, p2, p3``:

* ``p1 > 1900``: year-month-day ``p1-p2-p3``;
* else ``p3 > 1900``: day-month-year, giving ``p3-p2-p1``;
* else no date.

A run too large for a 32-bit integer is unknown, a day that does not exist gives
no date, and years above 9999 give no date.  With ``first_day=True`` a string of
exactly two runs whose first is a year (``2014-07``) becomes the 1st of that month.

Everything is built from Spark's own expressions with ``try_*`` variants, so the
result is the same whether ANSI mode is on or off and never raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablescope.functions.columns import as_column

# First three runs of ASCII digits; Java's \d would also be ASCII, spelled out for clarity.
DIGIT_RUN_PATTERN = "[0-9]+"
# Years at or below this value never start a date.
MIN_YEAR_EXCLUSIVE = 1900
# Largest year a date may carry.
MAX_YEAR = 9999


def digit_runs(value: Column | str) -> Column:
    """Array of the runs of ASCII digits in ``value`` (empty for NULL-free text without digits)."""
    return F.regexp_extract_all(as_column(value), F.lit(DIGIT_RUN_PATTERN), 0)


def _date_from_runs(runs: Column, first_day: bool) -> Column:
    p1 = F.get(runs, 0).try_cast("int")
    p2 = F.get(runs, 1).try_cast("int")
    p3 = F.get(runs, 2).try_cast("int")
    year_first = p1 > MIN_YEAR_EXCLUSIVE
    day_first = p3 > MIN_YEAR_EXCLUSIVE
    year = F.when(year_first, p1).when(day_first, p3)
    day = F.when(year_first, p3).when(day_first, p1)
    if first_day:
        month_only = (F.size(runs) == 2) & year_first
        day = F.when(month_only, F.lit(1)).otherwise(day)
    year = F.when(year <= MAX_YEAR, year)
    stamp = F.try_make_timestamp_ntz(year, p2, day, F.lit(0), F.lit(0), F.lit(0))
    return stamp.cast("date")


def parse_date(value: Column | str, first_day: bool = False) -> Column:
    """Parse a mixed-format date string by the digit-run rule; NULL when it gives no date.

    The digit runs are extracted once per value and bound to a lambda variable (a
    one-element ``transform``), so the regular expression is not re-evaluated in
    every branch of the rule when the optimizer inlines the expression into filters
    and projections.
    """
    runs = digit_runs(value)
    return F.get(F.transform(F.array(runs), lambda r: _date_from_runs(r, first_day)), 0)


def months_between_dates(end: Column | str, start: Column | str) -> Column:
    """Fractional months from ``start`` to ``end``, rounded to 8 decimals.

    Whole months when both days of the month match or both are month ends,
    otherwise the day difference counts in 31sts of a month; negative when
    ``end`` precedes ``start``.
    """
    return F.months_between(as_column(end), as_column(start), roundOff=True)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    seconds = F.unix_seconds(as_column(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def date_shape(value: Column | str) -> Column:
    """The string with each ASCII digit replaced by 9 and each ASCII letter by a."""
    digits = F.regexp_replace(as_column(value), "[0-9]", "9")
    return F.regexp_replace(digits, "[A-Za-z]", "a")
