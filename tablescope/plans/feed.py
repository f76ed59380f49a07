"""Batch jobs over the change feed (``trial_updates``).

Deliveries of one change share its ``update_id`` and may differ in any other field, the trial and the posted
time included.  Only the first one received counts, so it is found before anything is chosen by trial.  A
trial's winning change is the one posted last (ties by the larger ``update_id``).  Every reduction here is a
grouped ``min``/``max`` of a struct, so redeliveries and hot trials are absorbed by partial aggregation and the
result does not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.dates import utc_date
from tablescope.functions.text import trial_id
from tablescope.operators import versions as V
from tablescope.plans import duckdb_sql as dq
from tablescope.sources.tables import FEED_FIELDS, export_files, trial_exports, trial_updates

FEED_COLUMNS = ["update_id", "nct_number", "change_kind", "posted_at", "received_at", *FEED_FIELDS]
# A change arriving more than this many seconds after it was posted is late.
LATE_AFTER_SECONDS = 86400


def first_deliveries(updates: DataFrame) -> DataFrame:
    """One row per ``update_id``: its delivery with the smallest ``received_at``."""
    rest = [c for c in updates.columns if c not in ("update_id", "received_at")]
    best = F.min(F.struct(F.col("received_at"), *[F.col(c) for c in rest])).alias("d")
    out = updates.groupBy("update_id").agg(best)
    return out.select("update_id", *[F.col(f"d.{c}").alias(c) for c in ["received_at", *rest]])


def dedupe_trial_updates(spark: SparkSession, base: str) -> DataFrame:
    """The change feed with one row per change, its first delivery."""
    return first_deliveries(trial_updates(spark, base)).select(*FEED_COLUMNS)


def update_lateness_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per posted day: changes, late changes and the largest delay in seconds."""
    first = first_deliveries(trial_updates(spark, base).select("update_id", "posted_at", "received_at"))
    delay = (F.unix_seconds("received_at") - F.unix_seconds("posted_at")).alias("delay")
    d = first.select(utc_date("posted_at").alias("posted_day"), delay)
    return d.groupBy("posted_day").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("late_updates"),
        F.max("delay").cast("bigint").alias("max_delay_seconds"),
    )


def winning_changes(changes: DataFrame) -> DataFrame:
    """Per trial id: the change posted last (ties by larger update_id), with its kind and fields.

    ``changes`` holds one row per change, as :func:`first_deliveries` gives it.
    """
    key = F.struct("posted_at", "update_id", "change_kind", *FEED_FIELDS)
    win = changes.groupBy(trial_id("nct_number").alias("trial_id")).agg(F.max(key).alias("w"))
    return win.select("trial_id", "w.*")


def apply_changes(current: DataFrame, winners: DataFrame) -> DataFrame:
    """Current trials (``trial_id, as_of`` and the feed fields) with the winning change of each trial applied.

    A change applies if its trial is new, if the trial's ``as_of`` is unknown, or if the change's UTC date is
    not before it.  It then replaces all fields or, if it is a ``delete``, removes the trial.

    A feed that arrives in parts gives the same trials if the changes kept so far and the new part go through
    :func:`first_deliveries` together, in any order and more than once.
    """
    joined = current.alias("c").join(winners.alias("w"), F.col("c.trial_id") == F.col("w.trial_id"), "full_outer")
    not_before = F.col("c.as_of").isNull() | (utc_date(F.col("w.posted_at")) >= F.col("c.as_of"))
    applies = F.col("w.trial_id").isNotNull() & (F.col("c.trial_id").isNull() | not_before)
    kept = joined.where(~(applies & F.coalesce(F.col("w.change_kind") == "delete", F.lit(False))))
    return kept.select(
        F.coalesce(F.col("c.trial_id"), F.col("w.trial_id")).alias("trial_id"),
        F.when(applies, "feed").otherwise("export").alias("source"),
        *[F.when(applies, F.col(f"w.{f}")).otherwise(F.col(f"c.{f}")).alias(f) for f in FEED_FIELDS],
    )


def exported_trials(spark: SparkSession, base: str) -> DataFrame:
    """Current trials from the exports in the shape :func:`apply_changes` takes."""
    vers = V.versions(trial_exports(spark, base), export_files(spark, base), FEED_FIELDS, distinct=False)
    return V.latest_versions(vers, FEED_FIELDS).select("trial_id", F.col("updated").alias("as_of"), *FEED_FIELDS)


def apply_trial_updates(spark: SparkSession, base: str) -> DataFrame:
    """Current trials from the exports with the change feed applied."""
    return apply_changes(exported_trials(spark, base), winning_changes(first_deliveries(trial_updates(spark, base))))


# --- reference SQL (DuckDB) -------------------------------------------------------------

DEDUPE_TRIAL_UPDATES_SQL = f"""
SELECT {', '.join(FEED_COLUMNS)} FROM (
    SELECT *, row_number() OVER (PARTITION BY update_id ORDER BY received_at) AS rn FROM trial_updates
) WHERE rn = 1
"""

UPDATE_LATENESS_PROFILE_SQL = f"""
WITH f AS (SELECT update_id, min(posted_at) AS posted_at, min(received_at) AS received_at FROM trial_updates GROUP BY update_id)
SELECT {dq.utc_day('posted_at')} AS posted_day, count(*) AS updates,
       count_if(epoch(received_at) - epoch(posted_at) > 86400) AS late_updates,
       CAST(max(epoch(received_at) - epoch(posted_at)) AS BIGINT) AS max_delay_seconds
FROM f GROUP BY 1
"""

# CTE text: ``firsts`` has each change's first delivery, ``winners`` each trial's winning change.
WINNERS_CTE = f"""
firsts AS (
    SELECT {dq.trial_id()} AS trial_id, * FROM trial_updates
    QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1
),
winners AS (
    SELECT * FROM firsts QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY posted_at DESC, update_id DESC) = 1
)"""

APPLY_TRIAL_UPDATES_SQL = f"""
WITH {dq.latest_versions_cte(FEED_FIELDS)}, {WINNERS_CTE},
j AS (
    SELECT l.trial_id AS b_id, l.updated AS as_of, w.trial_id AS w_id, {dq.utc_day('w.posted_at')} AS posted_day,
           w.change_kind, {', '.join(f'l.{c} AS b_{c}, w.{c} AS w_{c}' for c in FEED_FIELDS)}
    FROM latest l FULL OUTER JOIN winners w ON l.trial_id = w.trial_id
),
a AS (SELECT *, w_id IS NOT NULL AND (b_id IS NULL OR as_of IS NULL OR posted_day >= as_of) AS applies FROM j)
SELECT coalesce(b_id, w_id) AS trial_id, CASE WHEN applies THEN 'feed' ELSE 'export' END AS source,
       {', '.join(f'CASE WHEN applies THEN w_{c} ELSE b_{c} END AS {c}' for c in FEED_FIELDS)}
FROM a WHERE NOT (applies AND change_kind = 'delete')
"""
