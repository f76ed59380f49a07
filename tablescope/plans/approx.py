"""Approximate answers for very large inputs: distinct counts and frequent terms.

All use Spark's mergeable sketches, so the shuffle carries one sketch per task and group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.dates import parse_date
from tablescope.functions.text import trial_id
from tablescope.operators import terms
from tablescope.plans import duckdb_sql as dq
from tablescope.plans.trials import TOP_TERMS
from tablescope.sources.tables import trial_exports

# Relative standard error of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Sketches of 2^13 slots at most (about 1% error), which stay small for small groups.
SKETCH_BITS = 13
# Terms that a task keeps counts of.  A count is off by less than N / 10,000 with this many.
TRACKED_TERMS = 50_000


def distinct_condition_terms_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct non-empty condition terms per completion year."""
    df = trial_exports(spark, base).select("conditions", F.year(parse_date("completion_date")).alias("completion_year"))
    df = df.where(F.col("completion_year").isNotNull())
    t = terms.explode_terms(df, "conditions", out="term", keep=["completion_year"], keep_empty=False)
    return t.groupBy("completion_year").agg(F.approx_count_distinct("term", DISTINCT_RSD).alias("distinct_terms"))


def distinct_trials_per_sponsor_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct trials per exact sponsor."""
    df = trial_exports(spark, base).select("sponsor", trial_id("nct_number").alias("trial_id"))
    return df.groupBy("sponsor").agg(F.hll_sketch_estimate(F.hll_sketch_agg("trial_id", SKETCH_BITS)).alias("trials"))


def frequent_values(df: DataFrame, column: str, k: int, tracked: int = TRACKED_TERMS) -> DataFrame:
    """The ``k`` most frequent values of a column with estimated counts, most frequent first."""
    top = df.where(F.col(column).isNotNull()).agg(F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(tracked)).alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias(column), F.col("count").alias("frequency"))


def top_conditions_approx(spark: SparkSession, base: str) -> DataFrame:
    """Ten most frequent condition terms from mergeable frequent-item sketches."""
    t = terms.explode_terms(trial_exports(spark, base), "conditions", out="condition", keep_empty=False)
    return frequent_values(t, "condition", TOP_TERMS).orderBy(F.col("frequency").desc(), F.col("condition").asc())


# --- exact statements the estimates are checked against (DuckDB) ------------------------

DISTINCT_CONDITION_TERMS_EXACT_SQL = f"""
WITH t AS (SELECT CAST(year({dq.date_rule('completion_date')}) AS INTEGER) AS completion_year,
                  unnest({dq.terms('conditions')}) AS term
           FROM trial_exports WHERE conditions IS NOT NULL AND conditions <> '')
SELECT completion_year, count(DISTINCT term) AS distinct_terms FROM t
WHERE completion_year IS NOT NULL AND term <> '' GROUP BY 1
"""

DISTINCT_TRIALS_PER_SPONSOR_EXACT_SQL = f"""
SELECT sponsor, count(DISTINCT {dq.trial_id()}) AS trials FROM trial_exports GROUP BY sponsor
"""

CONDITION_FREQUENCIES_EXACT_SQL = f"""
WITH t AS (SELECT unnest({dq.terms('conditions')}) AS condition FROM trial_exports
           WHERE conditions IS NOT NULL AND conditions <> '')
SELECT condition, count(*) AS frequency FROM t WHERE condition <> '' GROUP BY condition
"""
