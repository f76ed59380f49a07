"""Trial versions across export files.

A trial's versions are its distinct export records.  They are ordered by the parsed
``last_update_posted`` (unknown dates first), then by the export's ``exported_at``,
``export_id`` and ``row_no``, so a record that lands late with an older update date
never replaces a newer one.

The latest version is found with a grouped ``max`` over a struct that leads with the
order key.  That is an ordinary aggregation: each task keeps one candidate per trial
before the shuffle, so the cost does not depend on how many versions one trial has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.dates import parse_date
from tablescope.functions.text import trial_id

ORDER_FIELDS = ["has_update", "updated", "exported_at", "export_id", "row_no"]


def distinct_records(exports: DataFrame) -> DataFrame:
    """One row per distinct export record.

    Records equal in ``export_id`` and ``row_no`` are copies, so the pair is the key;
    de-duplicating on it hashes two columns instead of all twenty.
    """
    return exports.dropDuplicates(["export_id", "row_no"])


def versions(exports: DataFrame, files: DataFrame, columns: Sequence[str], distinct: bool = True) -> DataFrame:
    """Records with ``trial_id``, the order key fields and ``columns``.

    ``distinct=False`` keeps repeated records and saves a shuffle; the newest version is the same.

    The manifest is joined on ``export_id``; it has one row per file, so the
    optimizer broadcasts it while its measured size is under the broadcast
    threshold and falls back to a shuffle join above it.
    """
    needed = sorted({"nct_number", "export_id", "row_no", "last_update_posted", *columns})
    recs = exports.select(*needed)
    if distinct:
        recs = distinct_records(recs)
    recs = recs.join(files.select("export_id", "exported_at"), "export_id", "left")
    updated = parse_date("last_update_posted")
    return recs.select(
        trial_id("nct_number").alias("trial_id"),
        updated.isNotNull().alias("has_update"),
        updated.alias("updated"),
        "exported_at",
        "export_id",
        "row_no",
        *[c for c in columns if c not in ("export_id", "row_no")],
    )


def order_key(df: DataFrame) -> Column:
    """Struct that sorts versions oldest to newest."""
    return F.struct(*[F.col(c) for c in ORDER_FIELDS])


def latest_versions(vers: DataFrame, columns: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per trial with ``columns`` of its newest version (and its version count)."""
    payload = [c for c in columns if c not in ORDER_FIELDS]
    best = F.max(F.struct(*[F.col(c) for c in ORDER_FIELDS], *[F.col(c) for c in payload])).alias("v")
    aggs = [best]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = vers.groupBy("trial_id").agg(*aggs)
    keep = [F.col("trial_id")] + [F.col(f"v.{c}").alias(c) for c in [*ORDER_FIELDS, *payload]]
    if count_as:
        keep.append(F.col(count_as))
    return out.select(*keep)


def version_window() -> Window:
    """Versions of one trial, oldest first."""
    return Window.partitionBy("trial_id").orderBy(*[F.col(c).asc() for c in ORDER_FIELDS])
