"""Multi-valued fields: one row per term, term frequencies and top terms.

Terms are produced with ``explode(split(...))`` and trimmed after the explode so the
trim stays inside whole-stage code generation.  Counting is a plain grouped count:
partial aggregation on every task means a term held by a third of all rows costs
no more than any other term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import as_column
from tablescope.functions.text import is_present, split_literal


def explode_terms(
    df: DataFrame,
    column: str,
    separator: str = "|",
    out: str = "term",
    keep: Sequence[str] = (),
    keep_empty: bool = True,
) -> DataFrame:
    """One row per trimmed piece of ``column`` in rows where it is neither NULL nor ''.

    ``'a||b|'`` gives ``a, '', b, ''``; with ``keep_empty=False`` the empty pieces go.
    Columns in ``keep`` are carried along.
    """
    src = as_column(column)
    pieces = df.where(is_present(src)).select(*[as_column(k) for k in keep], F.explode(split_literal(src, separator)).alias(out))
    pieces = pieces.withColumn(out, F.trim(F.col(out)))
    if not keep_empty:
        pieces = pieces.where(F.col(out) != F.lit(""))
    return pieces


def distinct_terms_per_row(df: DataFrame, column: str, row_key: Sequence[str], separator: str = "|", out: str = "term") -> DataFrame:
    """Non-empty trimmed terms of each row, each term once per row.

    ``row_key`` identifies a row; repeats inside a row collapse with ``array_distinct``
    so no shuffle is needed for the per-row de-duplication.
    """
    src = as_column(column)
    trimmed = F.transform(split_literal(src, separator), lambda p: F.trim(p))
    cleaned = F.array_distinct(F.filter(trimmed, lambda p: p != F.lit("")))
    return df.where(src.isNotNull()).select(*[as_column(k) for k in row_key], F.explode(cleaned).alias(out))


def term_counts(terms: DataFrame, term: str = "term", out: str = "frequency") -> DataFrame:
    """Occurrences of each term."""
    return terms.groupBy(term).agg(F.count(F.lit(1)).alias(out))


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """First ``k`` rows in ``order``; Spark plans this as a per-task top-k merged once."""
    return df.orderBy(*order).limit(k)


def top_terms(terms: DataFrame, k: int = 10, term: str = "term", out: str = "frequency") -> DataFrame:
    """The ``k`` most frequent terms, ties by term in code-point order."""
    counts = term_counts(terms, term, out)
    return top_k(counts, k, [F.col(out).desc(), F.col(term).asc()])
