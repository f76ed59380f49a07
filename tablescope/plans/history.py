"""Jobs over the version history of trials across export files.

A trial (``nct_number`` trimmed and upper-cased) has one version per distinct export
record.  Versions are ordered by parsed ``last_update_posted`` (unknown first), then
the file's ``exported_at``, ``export_id`` and ``row_no``.  "Latest" jobs take each
trial's newest version with a grouped ``max`` of a struct led by that order, which
is an ordinary partial-then-final aggregation; jobs that compare neighbouring
versions use a window over the trial's versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.functions.dates import parse_date, utc_date
from tablescope.functions.text import contains_any, is_present, trial_id
from tablescope.operators import terms, versions as V
from tablescope.plans import duckdb_sql as dq
from tablescope.plans.trials import COMPLETED, DIABETES_KEYWORDS, TOP_TERMS
from tablescope.sources.tables import FEED_FIELDS, export_files, trial_exports
from tablescope.storage import stored

# Statuses of trials that have not finished.
ACTIVE_STATUSES = ["RECRUITING", "ACTIVE_NOT_RECRUITING", "NOT_YET_RECRUITING", "ENROLLING_BY_INVITATION"]
# The date the registry is reconstructed at by default.
DEFAULT_AS_OF = dt.date(2023, 1, 1)
# Fields a current-trial row carries.
CURRENT_FIELDS = [*FEED_FIELDS, "last_update_posted"]


def _versions(spark: SparkSession, base: str, columns, distinct: bool = True) -> DataFrame:
    return V.versions(trial_exports(spark, base), export_files(spark, base), columns, distinct)


def _latest(spark: SparkSession, base: str, columns, count_as=None) -> DataFrame:
    return V.latest_versions(_versions(spark, base, columns, distinct=count_as is not None), columns, count_as)


def dedupe_export_rows(spark: SparkSession, base: str) -> DataFrame:
    """Export records with exact repeats collapsed to one row."""
    return V.distinct_records(trial_exports(spark, base))


def current_trials_merge(spark: SparkSession, base: str) -> DataFrame:
    """One row per trial with the fields of its newest version and its version count."""
    cur = _latest(spark, base, CURRENT_FIELDS, count_as="versions")
    return cur.select("trial_id", "export_id", "row_no", *CURRENT_FIELDS, "versions")


def merge_exports(current: DataFrame | None, merged: DataFrame | None, exports: DataFrame, files: DataFrame):
    """Merge newly landed export records into a current-trials table; return ``(current, merged)``.

    ``current`` has ``trial_id``, the version order fields, the current fields and
    ``versions`` (as returned here; ``None`` to start empty); ``merged`` lists the
    ``export_id`` values already merged.  Records of files already merged are skipped,
    so merging the same export again changes nothing.  Because a record belongs to
    exactly one file, merging files one at a time in any order gives the table a full
    rebuild gives: newest version by the version order, version counts summed.
    """
    spark = exports.sparkSession
    if merged is None:
        merged = spark.createDataFrame([], "export_id bigint")
    fresh = exports.join(merged, "export_id", "left_anti")
    batch = V.latest_versions(V.versions(fresh, files, CURRENT_FIELDS), CURRENT_FIELDS, count_as="versions")
    both = batch if current is None else current.unionByName(batch)
    key = F.struct(*[F.col(c) for c in V.ORDER_FIELDS], *[F.col(c) for c in CURRENT_FIELDS])
    out = both.groupBy("trial_id").agg(F.max(key).alias("v"), F.sum("versions").cast("bigint").alias("versions"))
    out = out.select("trial_id", *[F.col(f"v.{c}").alias(c) for c in [*V.ORDER_FIELDS, *CURRENT_FIELDS]], "versions")
    ledger = merged.unionByName(fresh.select("export_id").distinct())
    return out, ledger


def current_trials_view(current: DataFrame) -> DataFrame:
    """The published columns of a current-trials table built by :func:`merge_exports`."""
    return current.select("trial_id", "export_id", "row_no", *CURRENT_FIELDS, "versions")


def trial_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every trial with its validity interval."""
    w = V.version_window()
    vers = _versions(spark, base, [])
    nxt = F.lead("updated").over(w)
    return vers.select(
        "trial_id",
        F.row_number().over(w).cast("int").alias("version_no"),
        "export_id",
        "row_no",
        F.col("updated").alias("valid_from"),
        nxt.alias("valid_to"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_current"),
    )


def trial_status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Status changes between consecutive versions of a trial, counted per status pair."""
    w = V.version_window()
    vers = _versions(spark, base, ["study_status"])
    pairs = vers.select(
        F.lag("study_status").over(w).alias("from_status"),
        F.col("study_status").alias("to_status"),
        F.lag(F.lit(1)).over(w).isNotNull().alias("has_prev"),
    )
    changed = pairs.where(F.col("has_prev") & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def export_change_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per export file, versions that are new, changed or unchanged against the trial's previous one."""
    w = V.version_window()
    vers = _versions(spark, base, FEED_FIELDS)
    fields = F.struct(*[F.col(c) for c in FEED_FIELDS])
    prev = F.lag(fields).over(w)
    first = F.lag(F.lit(1)).over(w).isNull()
    kind = F.when(first, "new").when(~prev.eqNullSafe(fields), "changed").otherwise("unchanged")
    marked = vers.select("export_id", kind.alias("kind"))
    return marked.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("kind") == "new").alias("new_records"),
        F.count_if(F.col("kind") == "changed").alias("changed_records"),
        F.count_if(F.col("kind") == "unchanged").alias("unchanged_records"),
    )


def new_trials_per_export(spark: SparkSession, base: str) -> DataFrame:
    """Trials seen for the first time in each export file."""
    recs = trial_exports(spark, base).select(trial_id("nct_number").alias("trial_id"), "export_id")
    files = export_files(spark, base).select("export_id", "exported_at")
    present = recs.select("export_id").distinct()
    tagged = recs.join(files, "export_id", "left")
    first_key = F.min(F.struct(F.col("exported_at").isNull(), F.col("exported_at"), F.col("export_id")))
    firsts = tagged.groupBy("trial_id").agg(first_key.alias("f")).select(F.col("f.export_id").alias("export_id"))
    counts = firsts.groupBy("export_id").agg(F.count(F.lit(1)).alias("new_trials"))
    out = present.join(files, "export_id", "left").join(counts, "export_id", "left")
    return out.select("export_id", "exported_at", F.coalesce("new_trials", F.lit(0)).alias("new_trials"))


def _as_of_date(files: DataFrame):
    """Scalar subquery: UTC date of the newest export."""
    return files.agg(utc_date(F.max("exported_at"))).scalar()


def overdue_active_trials(spark: SparkSession, base: str) -> DataFrame:
    """Trials still active in their newest version although their completion date has passed."""
    cur = _latest(spark, base, ["study_status", "completion_date"])
    as_of = _as_of_date(export_files(spark, base))
    done = parse_date("completion_date")
    active = cur.where(F.col("study_status").isin(ACTIVE_STATUSES)).select("trial_id", "study_status", done.alias("completion_date"))
    late = active.where(F.col("completion_date") < as_of)
    return late.select("trial_id", "study_status", "completion_date", F.datediff(as_of, F.col("completion_date")).alias("days_overdue"))


def trials_as_of(spark: SparkSession, base: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each trial's state on ``as_of``: its newest version updated on or before that date."""
    vers = _versions(spark, base, ["study_status", "completion_date"], distinct=False).where(F.col("updated") <= F.lit(as_of))
    cur = V.latest_versions(vers, ["study_status", "completion_date"])
    return cur.select("trial_id", "export_id", "row_no", "study_status", "completion_date", F.col("updated").alias("last_updated"))


def diabetes_trials_by_year_current(spark: SparkSession, base: str) -> DataFrame:
    """Completed diabetes-related trials per completion year, by each trial's newest version."""
    cur = _latest(spark, base, ["study_status", "conditions", "completion_date"])
    hit = (F.col("study_status") == F.lit(COMPLETED)) & contains_any("conditions", DIABETES_KEYWORDS)
    years = cur.where(hit).select(F.year(parse_date("completion_date")).alias("completion_year"))
    years = years.where(F.col("completion_year").isNotNull())
    return years.groupBy("completion_year").agg(F.count(F.lit(1)).alias("diabetes_trials")).orderBy("completion_year")


def top_conditions_current(spark: SparkSession, base: str) -> DataFrame:
    """Ten most frequent condition terms over trials' newest versions."""
    cur = _latest(spark, base, ["conditions"])
    t = terms.explode_terms(cur, "conditions", out="condition", keep_empty=False)
    return terms.top_terms(t, TOP_TERMS, term="condition")


def registrations_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Trials first posted per year and how many are interventional, by newest version."""
    cur = _latest(spark, base, ["first_posted", "study_type"])
    yr = cur.select(F.year(parse_date("first_posted")).alias("first_year"), "study_type").where(F.col("first_year").isNotNull())
    return yr.groupBy("first_year").agg(
        F.count(F.lit(1)).alias("trials"), F.count_if(F.col("study_type") == F.lit("INTERVENTIONAL")).alias("interventional")
    )


def completion_date_slippage(spark: SparkSession, base: str) -> DataFrame:
    """How far each trial's completion date moved from its first to its newest version that has one."""
    vers = _versions(spark, base, ["completion_date"]).withColumn("done", parse_date("completion_date")).where("done IS NOT NULL")
    steps = vers.withColumn("before", F.lag("done").over(V.version_window()))
    order = V.order_key(steps)
    out = steps.groupBy("trial_id").agg(
        F.min_by("done", order).alias("first_completion"), F.max_by("done", order).alias("last_completion"),
        F.count_if(F.col("done") != F.col("before")).alias("moves"), F.count(F.lit(1)).alias("dated"),
    )
    return out.where("dated >= 2").drop("dated").withColumn("slip_days", F.date_diff("last_completion", "first_completion"))


def trials_running_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Trials that run, start and complete in each calendar month, by their newest version."""
    cur = _latest(spark, base, ["start_date", "completion_date"])
    dates = cur.select(parse_date("start_date").alias("start"), parse_date("completion_date").alias("done")).where("done >= start")
    ends = F.array(F.struct(F.col("start").alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("completes")),
                   F.struct(F.col("done").alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("completes")))
    events = dates.select(F.explode(ends).alias("e")).groupBy(F.trunc("e.day", "month").alias("month"))
    events = stored(events.agg(F.sum("e.starts").alias("starting_trials"), F.sum("e.completes").alias("completing_trials")), "months")
    months = events.agg(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")).alias("all"))
    months = months.select(F.explode("all").alias("month")).join(events, "month", "left").na.fill(0)
    # One task adds the months up: the years 1901 to 9999 have fewer than 100,000.
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum(F.col("starting_trials") - F.col("completing_trials")).over(upto) + F.col("completing_trials")
    return months.select("month", running.alias("running_trials"), "starting_trials", "completing_trials").where("running_trials > 0")


def late_export_files(spark: SparkSession, base: str) -> DataFrame:
    """Files that landed after a file exported later than them, with how many overtook them."""
    return overtaken_files(export_files(spark, base))


def overtaken_files(files: DataFrame) -> DataFrame:
    """Files of a manifest that were received after a file exported later than them.

    A file g overtakes f when g was exported after f but received before it.  So g's export lies between
    f's export and f's receipt, or later by as many days as any file was received before its own export.
    Each file is spread over the UTC days of that interval and joined to the files exported on those days:
    the cost follows each file's lateness, not the square of the manifest.
    """
    files = files.select("export_id", "exported_at", "received_at")
    early = files.agg(F.max(F.date_diff(utc_date("exported_at"), utc_date("received_at")))).first()[0] or 0
    last_day = F.date_add(F.greatest(utc_date("exported_at"), utc_date("received_at")), max(0, early))
    window_days = files.select(
        "export_id",
        "exported_at",
        "received_at",
        F.explode(F.sequence(utc_date("exported_at"), last_day)).alias("day"),
    )
    others = files.select(
        F.col("export_id").alias("g_id"),
        F.col("exported_at").alias("g_exported"),
        F.col("received_at").alias("g_received"),
        utc_date("exported_at").alias("day"),
    )
    hits = window_days.join(others, "day").where(
        (F.col("g_id") != F.col("export_id"))
        & (F.col("g_exported") > F.col("exported_at"))
        & (F.col("g_received") < F.col("received_at"))
    )
    counts = hits.groupBy("export_id").agg(F.count(F.lit(1)).alias("overtaken_by"))
    return files.join(counts, "export_id").select("export_id", "exported_at", "received_at", "overtaken_by")


# --- reference SQL (DuckDB) -------------------------------------------------------------

_EXPORT_COLUMNS = "nct_number, export_id, row_no, study_title, acronym, study_status, conditions, interventions, sponsor, collaborators, phases, enrollment, funder_type, study_type, start_date, primary_completion_date, completion_date, first_posted, last_update_posted, locations"

DEDUPE_EXPORT_ROWS_SQL = f"SELECT DISTINCT {_EXPORT_COLUMNS} FROM trial_exports"

CURRENT_TRIALS_MERGE_SQL = f"""
WITH {dq.latest_versions_cte(CURRENT_FIELDS)}
SELECT trial_id, export_id, row_no, {', '.join(CURRENT_FIELDS)}, versions FROM latest
"""

_ORDERED = f"""
WITH {dq.latest_versions_cte(['study_status', *FEED_FIELDS[1:]])},
seq AS (
    SELECT *, row_number() OVER w AS version_no, lead(updated) OVER w AS next_updated,
           lead(1) OVER w IS NULL AS is_last, lag(1) OVER w IS NULL AS is_first,
           lag(study_status) OVER w AS prev_status,
           lag(study_type) OVER w AS prev_type, lag(conditions) OVER w AS prev_conditions,
           lag(enrollment) OVER w AS prev_enrollment, lag(start_date) OVER w AS prev_start,
           lag(completion_date) OVER w AS prev_completion
    FROM ranked
    WINDOW w AS (PARTITION BY trial_id ORDER BY updated ASC NULLS FIRST, exported_at ASC NULLS FIRST, export_id, row_no)
)
"""

TRIAL_VERSION_HISTORY_SQL = _ORDERED + """
SELECT trial_id, CAST(version_no AS INTEGER) AS version_no, export_id, row_no, updated AS valid_from,
       next_updated AS valid_to, is_last AS is_current FROM seq
"""

TRIAL_STATUS_TRANSITIONS_SQL = _ORDERED + """
SELECT prev_status AS from_status, study_status AS to_status, count(*) AS transitions FROM seq
WHERE NOT is_first AND prev_status IS DISTINCT FROM study_status GROUP BY 1, 2
"""

EXPORT_CHANGE_COUNTS_SQL = _ORDERED + """
SELECT export_id, count(*) AS records, count_if(is_first) AS new_records,
       count_if(NOT is_first AND (prev_status IS DISTINCT FROM study_status OR prev_type IS DISTINCT FROM study_type
            OR prev_conditions IS DISTINCT FROM conditions OR prev_enrollment IS DISTINCT FROM enrollment
            OR prev_start IS DISTINCT FROM start_date OR prev_completion IS DISTINCT FROM completion_date)) AS changed_records,
       count_if(NOT is_first AND NOT (prev_status IS DISTINCT FROM study_status OR prev_type IS DISTINCT FROM study_type
            OR prev_conditions IS DISTINCT FROM conditions OR prev_enrollment IS DISTINCT FROM enrollment
            OR prev_start IS DISTINCT FROM start_date OR prev_completion IS DISTINCT FROM completion_date)) AS unchanged_records
FROM seq GROUP BY export_id
"""

NEW_TRIALS_PER_EXPORT_SQL = f"""
WITH r AS (SELECT {dq.trial_id()} AS trial_id, e.export_id, f.exported_at
           FROM trial_exports e LEFT JOIN export_files f USING (export_id)),
firsts AS (SELECT trial_id, arg_min(export_id, (exported_at IS NULL, exported_at, export_id)) AS export_id FROM r GROUP BY trial_id),
present AS (SELECT DISTINCT export_id FROM trial_exports)
SELECT p.export_id, f.exported_at, (SELECT count(*) FROM firsts x WHERE x.export_id = p.export_id) AS new_trials
FROM present p LEFT JOIN export_files f USING (export_id)
"""

OVERDUE_ACTIVE_TRIALS_SQL = f"""
WITH {dq.latest_versions_cte(['study_status', 'completion_date'])},
cutoff AS (SELECT {dq.utc_day('max(exported_at)')} AS d FROM export_files)
SELECT trial_id, study_status, {dq.date_rule('completion_date')} AS completion_date,
       CAST(date_diff('day', {dq.date_rule('completion_date')}, (SELECT d FROM cutoff)) AS INTEGER) AS days_overdue
FROM latest
WHERE study_status IN ('RECRUITING', 'ACTIVE_NOT_RECRUITING', 'NOT_YET_RECRUITING', 'ENROLLING_BY_INVITATION')
  AND {dq.date_rule('completion_date')} < (SELECT d FROM cutoff)
"""

TRIALS_AS_OF_SQL = f"""
WITH recs AS (SELECT DISTINCT ON (export_id, row_no) * FROM trial_exports ORDER BY export_id, row_no),
v AS (SELECT {dq.trial_id('r.nct_number')} AS trial_id, {dq.date_rule('r.last_update_posted')} AS updated, f.exported_at,
             r.export_id, r.row_no, r.study_status, r.completion_date
      FROM recs r LEFT JOIN export_files f USING (export_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY updated DESC, exported_at DESC NULLS LAST,
                 export_id DESC, row_no DESC) AS rn FROM v WHERE updated <= DATE '2023-01-01')
SELECT trial_id, export_id, row_no, study_status, completion_date, updated AS last_updated FROM k WHERE rn = 1
"""

DIABETES_TRIALS_BY_YEAR_CURRENT_SQL = f"""
WITH {dq.latest_versions_cte(['study_status', 'conditions', 'completion_date'])}
SELECT CAST(year({dq.date_rule('completion_date')}) AS INTEGER) AS completion_year, count(*) AS diabetes_trials
FROM latest WHERE study_status = 'COMPLETED' AND (conditions LIKE '%Diabetes%' OR conditions LIKE '%diabetes%')
  AND {dq.date_rule('completion_date')} IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

TOP_CONDITIONS_CURRENT_SQL = f"""
WITH {dq.latest_versions_cte(['conditions'])},
t AS (SELECT unnest({dq.terms('conditions')}) AS condition FROM latest WHERE conditions IS NOT NULL AND conditions <> '')
SELECT condition, count(*) AS frequency FROM t WHERE condition <> '' GROUP BY condition
ORDER BY frequency DESC, condition LIMIT 10
"""

REGISTRATIONS_PER_YEAR_SQL = f"""
WITH {dq.latest_versions_cte(['first_posted', 'study_type'])}
SELECT CAST(year({dq.date_rule('first_posted')}) AS INTEGER) AS first_year, count(*) AS trials,
       count_if(study_type = 'INTERVENTIONAL') AS interventional
FROM latest WHERE {dq.date_rule('first_posted')} IS NOT NULL GROUP BY 1
"""

LATE_EXPORT_FILES_SQL = """
SELECT f.export_id, f.exported_at, f.received_at, count(*) AS overtaken_by
FROM export_files f JOIN export_files g
  ON g.export_id <> f.export_id AND g.exported_at > f.exported_at AND g.received_at < f.received_at
GROUP BY 1, 2, 3
"""

COMPLETION_DATE_SLIPPAGE_SQL = f"""
WITH {dq.latest_versions_cte(['completion_date'])},
d AS (SELECT *, {dq.date_rule('completion_date')} AS done FROM ranked WHERE {dq.date_rule('completion_date')} IS NOT NULL),
s AS (SELECT trial_id, done, lag(done) OVER w AS before, first_value(done) OVER w AS first_completion, lead(1) OVER w IS NULL AS is_last
      FROM d WINDOW w AS (PARTITION BY trial_id ORDER BY rn DESC))
SELECT trial_id, min(first_completion) AS first_completion, max(done) FILTER (is_last) AS last_completion,
       count_if(done <> before) AS moves,
       CAST(date_diff('day', min(first_completion), max(done) FILTER (is_last)) AS INTEGER) AS slip_days
FROM s GROUP BY trial_id HAVING count(*) >= 2
"""

TRIALS_RUNNING_PER_MONTH_SQL = f"""
WITH {dq.latest_versions_cte(['start_date', 'completion_date'])},
d AS (SELECT {dq.date_rule('start_date')} AS s, {dq.date_rule('completion_date')} AS c FROM latest),
m AS (SELECT s, c, CAST(unnest(generate_series(date_trunc('month', s), date_trunc('month', c), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM d WHERE c >= s)
SELECT month, count(*) AS running_trials, count_if(date_trunc('month', s) = month) AS starting_trials,
       count_if(date_trunc('month', c) = month) AS completing_trials
FROM m GROUP BY month
"""
