"""Small helpers for turning names into columns safely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Backtick-quote a column name so spaces and dots are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    """A column for a name (quoted, so any characters work) or the column itself."""
    if isinstance(value, Column):
        return value
    return F.col(quote(value))
