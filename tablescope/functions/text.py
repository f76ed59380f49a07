"""String expressions: missing values, trial ids, multi-valued fields, keywords."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tablescope.functions.columns import as_column

# Largest number of digits an enrollment may have and still fit a bigint.
MAX_ENROLLMENT_DIGITS = 18


def is_missing(value: Column | str, data_type: DataType | None = None) -> Column:
    """True when the value is NULL or, for strings, the empty string.

    Whitespace-only strings are present.  Pass the column's type when known:
    comparing a non-string column with ``''`` would raise under ANSI mode.
    """
    col = as_column(value)
    if data_type is None or isinstance(data_type, StringType):
        return col.isNull() | (col == F.lit(""))
    return col.isNull()


def is_present(value: Column | str, data_type: DataType | None = None) -> Column:
    """Negation of :func:`is_missing`, never NULL."""
    return ~is_missing(value, data_type)


def trial_id(nct_number: Column | str) -> Column:
    """Canonical trial id: outer spaces (U+0020 only) removed, upper-cased."""
    return F.upper(F.trim(as_column(nct_number)))


def split_literal(value: Column | str, separator: str = "|") -> Column:
    """Split on every occurrence of a literal separator, keeping empty pieces."""
    return F.split(as_column(value), re.escape(separator), -1)


def split_terms(value: Column | str, separator: str = "|") -> Column:
    """Pieces of a delimited field, each trimmed of outer U+0020 spaces.

    Empty pieces are kept (``'a||b|'`` gives ``a, '', b, ''``); no-break spaces
    and letter case are left alone.
    """
    return F.transform(split_literal(value, separator), lambda piece: F.trim(piece))


def parse_count(value: Column | str, max_digits: int = MAX_ENROLLMENT_DIGITS) -> Column:
    """A count written as 1 to ``max_digits`` ASCII digits, outer spaces allowed; else NULL."""
    text = F.trim(as_column(value))
    pattern = r"^[0-9]{1,%d}\z" % max_digits
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def contains_any(value: Column | str, keywords: Iterable[str], ignore_case: bool = False) -> Column:
    """True when the string contains at least one of the literal keywords."""
    col = as_column(value)
    words = list(keywords)
    if not words:
        raise ValueError("at least one keyword is required")
    if ignore_case:
        col = F.lower(col)
        words = [w.lower() for w in words]
    test = col.contains(words[0])
    for word in words[1:]:
        test = test | col.contains(word)
    return test


def collapse_whitespace(value: Column | str) -> Column:
    """Outer ASCII whitespace (space, tab, CR, LF) removed and inner runs made one space."""
    inner = F.regexp_replace(as_column(value), "[ \\t\\r\\n]+", " ")
    return F.regexp_replace(inner, "^ | $", "")
