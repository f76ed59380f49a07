"""How long trials run, and which run at the same time.

Both jobs look at each trial's latest version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.functions.dates import parse_date
from tablescope.functions.text import split_terms
from tablescope.operators import versions as V
from tablescope.plans import duckdb_sql as dq
from tablescope.plans.trials import COMPLETED
from tablescope.sources.tables import export_files, trial_exports
from tablescope.storage import stored


def overlapping(rows: DataFrame, group: str, start: str, end: str, out: str) -> DataFrame:
    """Adds ``out``: how many other rows of the same group have a period that shares a day with this one's.

    These are the rows that started by this one's end, less those that ended before its start and less itself.
    Starts and ends are counted by day and added up along the days, so no pairs are formed and a group's
    size in one task is bounded by the number of days, not of rows.
    """
    events = rows.select(group, F.inline(F.array(
        F.struct(F.col(start).alias("day"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(F.col(end).alias("day"), F.lit(0).alias("started"), F.lit(1).alias("ended")))))
    days = events.groupBy(group, "day").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
    upto = Window.partitionBy(group).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.select(group, "day", F.sum("started").over(upto).alias("started_by"), (F.sum("ended").over(upto) - F.col("ended")).alias("ended_before"))
    counted = rows.join(days.select(group, F.col("day").alias(end), "started_by"), [group, end])
    counted = counted.join(days.select(group, F.col("day").alias(start), "ended_before"), [group, start])
    return counted.withColumn(out, F.col("started_by") - F.col("ended_before") - 1).select(*rows.columns, out)


def competing_trials(spark: SparkSession, base: str) -> DataFrame:
    """Per trial and condition, the number of other trials that study it at the same time."""
    fields = ["start_date", "completion_date", "conditions"]
    latest = V.latest_versions(V.versions(trial_exports(spark, base), export_files(spark, base), fields, distinct=False), fields)
    periods = latest.select("trial_id", "conditions", *[parse_date(c).alias(c) for c in fields[:2]]).where("start_date <= completion_date")
    terms = F.array_distinct(F.filter(split_terms("conditions"), lambda term: term != ""))
    studied = periods.select("trial_id", F.explode(terms).alias("condition"), "start_date", "completion_date")
    return overlapping(stored(studied, "studied_conditions"), "condition", "start_date", "completion_date", "competing_trials")


def open_share_curve(months: Column, completed: Column, rows: DataFrame) -> DataFrame:
    """The share of rows still open after each number of months, where some were only observed up to theirs.

    Each month's rate of completion counts only the rows observed that long (``at_risk``), so unfinished rows
    count for as long as they were observed.
    """
    by_month = rows.groupBy(months.alias("months")).agg(F.count_if(completed).alias("completed"), F.count_if(~completed).alias("uncompleted"))
    # One row a month from here on, whatever the number of trials.
    onward = Window.orderBy("months").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    by_month = by_month.withColumn("at_risk", F.sum(F.col("completed") + F.col("uncompleted")).over(onward))
    upto = Window.orderBy("months").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.product(1 - F.col("completed") / F.col("at_risk")).over(upto)
    return by_month.select("months", "at_risk", "completed", "uncompleted", share.alias("open_share"))


def completion_time_curve(spark: SparkSession, base: str) -> DataFrame:
    """Share of trials not completed after so many calendar months; unfinished ones were observed to their last update."""
    fields = ["start_date", "completion_date", "study_status"]
    latest = V.latest_versions(V.versions(trial_exports(spark, base), export_files(spark, base), fields, distinct=False), fields)
    completed = F.coalesce(F.col("study_status") == F.lit(COMPLETED), F.lit(False))
    spans = latest.select(parse_date("start_date").alias("start"), F.when(completed, parse_date("completion_date")).otherwise(F.col("updated")).alias("end"),
                          completed.alias("completed")).where("start <= end")
    months = (F.year("end") - F.year("start")) * 12 + F.month("end") - F.month("start")
    return open_share_curve(months, F.col("completed"), spans)


# --- reference SQL (DuckDB) -------------------------------------------------------------

COMPETING_TRIALS_SQL = f"""
WITH {dq.latest_versions_cte(['start_date', 'completion_date', 'conditions'])},
t AS (
    SELECT DISTINCT trial_id, unnest({dq.terms('conditions')}) AS condition, {dq.date_rule('start_date')} AS start_date,
           {dq.date_rule('completion_date')} AS completion_date FROM latest
),
p AS (SELECT * FROM t WHERE condition <> '' AND start_date <= completion_date)
SELECT a.trial_id, a.condition, a.start_date, a.completion_date, count(b.trial_id) AS competing_trials
FROM p a LEFT JOIN p b ON a.condition = b.condition AND a.trial_id <> b.trial_id
     AND a.start_date <= b.completion_date AND b.start_date <= a.completion_date
GROUP BY ALL
"""

COMPLETION_TIME_CURVE_SQL = f"""
WITH {dq.latest_versions_cte(['start_date', 'completion_date', 'study_status'])},
s AS (
    SELECT {dq.date_rule('start_date')} AS s, coalesce(study_status = 'COMPLETED', false) AS done,
           CASE WHEN done THEN {dq.date_rule('completion_date')} ELSE updated END AS e FROM latest
),
m AS (
    SELECT CAST((year(e) - year(s)) * 12 + month(e) - month(s) AS INTEGER) AS months, count_if(done) AS completed, count_if(NOT done) AS uncompleted
    FROM s WHERE s <= e GROUP BY 1
),
r AS (SELECT *, CAST(sum(completed + uncompleted) OVER (ORDER BY months DESC) AS BIGINT) AS at_risk FROM m)
SELECT months, at_risk, completed, uncompleted, product(1 - completed / at_risk) OVER (ORDER BY months) AS open_share FROM r
"""
