"""SQL views of the cleaned trials and of the rows that each question is answered from."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tablescope.plans import trials

VIEWS = {
    "trials": trials.clean_trial_dates,
    "q1_filtered": trials.study_type_frequency,
    "q2_filtered": trials.condition_terms,
    "q3_filtered": trials.trial_durations,
    "q4_filtered": trials.diabetes_completion_years,
}
# Column metadata that tells these views from a user's own.
MARK = "trial_view"


def _is_free(spark: SparkSession, name: str) -> bool:
    return not spark.catalog.tableExists(name) or MARK in spark.table(name).schema[0].metadata


def register_views(spark: SparkSession, base: str, prefix: str | None = None) -> dict[str, str]:
    """Registers the ``VIEWS`` over the folder ``base`` as temporary views; returns their full names.

    Views that an earlier call registered are replaced, but never other tables or views.  Without
    ``prefix`` the names are used as they are, or with the first of ``trials1_``, ``trials2_``, ... for
    which all are free.
    """
    free = lambda start: all(_is_free(spark, start + name) for name in VIEWS)
    if prefix is None:
        prefix = "" if free("") else next(p for p in (f"trials{i}_" for i in count(1)) if free(p))
    elif not free(prefix):
        raise ValueError(f"there are tables or views with the prefix {prefix!r} already")
    for name, job in VIEWS.items():
        rows = job(spark, base)
        rows.withMetadata(rows.columns[0], {MARK: name}).createOrReplaceTempView(prefix + name)
    return {name: prefix + name for name in VIEWS}


def trial_sql_views(spark: SparkSession, base: str, prefix: str | None = None) -> DataFrame:
    """Registers the views and counts the rows of each in SQL."""
    names = register_views(spark, base, prefix)
    counts = [spark.sql(f"SELECT '{name}' AS view_name, count(*) AS row_count FROM `{full}`") for name, full in names.items()]
    return reduce(DataFrame.unionByName, counts)


# --- reference SQL (DuckDB) -------------------------------------------------------------

TRIAL_SQL_VIEWS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({sql})" for name, sql in {
        "trials": trials.CLEAN_TRIAL_DATES_SQL, "q1_filtered": trials.STUDY_TYPE_FREQUENCY_SQL, "q2_filtered": trials.CONDITION_TERMS_SQL,
        "q3_filtered": trials.TRIAL_DURATIONS_SQL, "q4_filtered": trials.DIABETES_COMPLETION_YEARS_SQL}.items())
