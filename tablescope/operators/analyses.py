"""The four analyses as general operators, with columns and thresholds as parameters.

* category frequencies above a threshold, and the rows they cover;
* durations between two date columns, their mean and summary;
* rows whose text mentions keywords, counted per year.

All are lazy DataFrame transformations; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import as_column
from tablescope.functions.dates import months_between_dates
from tablescope.functions.text import contains_any


def category_frequencies(df: DataFrame, column: str, min_count: int = 8, out: str = "frequency") -> DataFrame:
    """Rows per exact non-NULL value of ``column``, keeping values with at least ``min_count`` rows.

    Ordered most frequent first, ties by value in code-point order.
    """
    col = as_column(column)
    counts = df.where(col.isNotNull()).groupBy(col.alias(column)).agg(F.count(F.lit(1)).alias(out))
    kept = counts.where(F.col(out) >= F.lit(min_count))
    return kept.orderBy(F.col(out).desc(), as_column(column).asc())


def rare_values(df: DataFrame, columns: Iterable[str], below: int = 8) -> DataFrame:
    """Non-NULL values of each column held by fewer than ``below`` rows: anomaly candidates."""
    pairs = [F.struct(F.lit(c).alias("column_name"), as_column(c).cast("string").alias("value")) for c in columns]
    stacked = df.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") < F.lit(below))


def coverage(frequencies: DataFrame, count_column: str = "frequency", out: str = "contributed_rows") -> DataFrame:
    """One row: the total of a count column; NULL when there are no rows."""
    return frequencies.agg(F.sum(count_column).cast("bigint").alias(out))


def row_count(df: DataFrame, out: str = "rows") -> DataFrame:
    """One row: the number of rows (0 for empty input)."""
    return df.agg(F.count(F.lit(1)).alias(out))


def with_duration(df: DataFrame, start: str, end: str, out: str = "duration_months") -> DataFrame:
    """Rows where both dates are known, with the fractional months from ``start`` to ``end``."""
    both = df.where(as_column(start).isNotNull() & as_column(end).isNotNull())
    return both.withColumn(out, months_between_dates(as_column(end), as_column(start)))


def mean_rounded(df: DataFrame, column: str, digits: int = 2, out: str = "mean") -> DataFrame:
    """One row: the mean of ``column`` rounded half away from zero; NULL on empty input."""
    return df.agg(F.round(F.avg(as_column(column)), digits).alias(out))


def keyword_rows(df: DataFrame, text: str, keywords: Iterable[str], status: str | None = None,
                 status_column: str = "study_status", ignore_case: bool = False) -> DataFrame:
    """Rows whose ``text`` contains any keyword (and whose status equals ``status`` exactly)."""
    cond = contains_any(as_column(text), keywords, ignore_case)
    if status is not None:
        cond = (as_column(status_column) == F.lit(status)) & cond
    return df.where(cond)


def yearly_counts(df: DataFrame, date: str, year_out: str = "year", out: str = "rows") -> DataFrame:
    """Rows per calendar year of a date column, oldest first; rows without a date are left out."""
    years = df.where(as_column(date).isNotNull()).select(F.year(as_column(date)).alias(year_out))
    return years.groupBy(year_out).agg(F.count(F.lit(1)).alias(out)).orderBy(year_out)
