"""The whole analysis end to end: load all delivered exports, profile, clean, audit, answer.

The loaded records, parsed ones and those that landed as text alike, are stored once as Parquet; every
later step reads only the columns that it needs from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.operators import analyses, profile, terms
from tablescope.plans import trials
from tablescope.sources import registry
from tablescope.sources.tables import export_files, registry_lines, trial_exports
from tablescope.storage import stored


def all_records(spark: SparkSession, base: str) -> DataFrame:
    """Parsed export records plus the records of text-landed files, as one all-string table."""
    parsed = trial_exports(spark, base)
    text = registry.load(registry_lines(spark, base), export_files(spark, base)).records
    return parsed.unionByName(text.withColumnRenamed("record_no", "row_no").select(*parsed.columns))


def question_rows(records: DataFrame) -> dict[str, DataFrame]:
    """The rows that each question is answered from, by a name that can serve as that of a view."""
    cleaned = trials.normalize_dates(records)
    asked = analyses.keyword_rows(cleaned, "conditions", trials.DIABETES_KEYWORDS, status=trials.COMPLETED)
    return {
        "study_types": analyses.category_frequencies(records, "study_type", trials.MIN_STUDY_TYPE_ROWS),
        "condition_terms": terms.explode_terms(records, "conditions", out="condition"),
        "durations": analyses.with_duration(cleaned, "start_date", "completion_date"),
        "diabetes_trials": asked.where(F.col("completion_date").isNotNull()),
    }


def answers(records: DataFrame) -> DataFrame:
    """All four answers in full: ``question, position, item, value, contributed_rows``."""
    rows = question_rows(records)
    types, conditions = rows["study_types"], rows["condition_terms"]
    top = terms.top_terms(conditions.where("condition <> ''"), trials.TOP_TERMS, term="condition").toDF("item", "value")
    mean = analyses.mean_rounded(rows["durations"], "duration_months").select(F.lit(None).cast("string").alias("item"), F.col("mean").alias("value"))
    years = analyses.yearly_counts(rows["diabetes_trials"], "completion_date").toDF("item", "value")
    count = F.count(F.lit(1))
    parts = [
        (types.toDF("item", "value"), [F.desc("value"), "item"], types.agg(F.sum("frequency"))),
        (top, [F.desc("value"), "item"], conditions.agg(count)),
        (mean, ["item"], rows["durations"].agg(count)),
        (years, ["item"], rows["diabetes_trials"].agg(count)),
    ]
    numbered = [
        # Each answer is a short list, so one task can number it.
        found.select(F.lit(i).alias("question"), F.row_number().over(Window.orderBy(*order)).alias("position"),
                     F.col("item").cast("string").alias("item"), F.col("value").cast("double").alias("value")).join(
            total.toDF("contributed_rows"), how="cross")
        for i, (found, order, total) in enumerate(parts, 1)
    ]
    return reduce(DataFrame.unionByName, numbered)


def four_answers_report(spark: SparkSession, base: str) -> DataFrame:
    """The four answers over all delivered exports, written to shared storage and read back."""
    return stored(answers(stored(all_records(spark, base), "records")), "four_answers")


def trial_analysis_run(spark: SparkSession, base: str) -> DataFrame:
    """Runs the whole analysis and returns every figure as ``(step, item, value)``."""
    records = stored(all_records(spark, base), "records")
    shape = profile.shape(records).select(F.lit("profile").alias("step"), F.expr("stack(2, 'rows', row_count, 'columns', CAST(column_count AS BIGINT)) AS (item, value)"))
    missing = profile.missing_counts(records).select(F.lit("missing").alias("step"), F.col("column_name").alias("item"), F.col("missing").alias("value"))
    blank = trials._blank_required(records).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("audit").alias("step"), F.lit("blank_required_rows").alias("item"), "value")
    found = answers(records)
    answer = found.select(F.format_string("answer %d", "question").alias("step"), F.coalesce("item", F.lit("mean_duration_months")).alias("item"), "value")
    used = found.select("question", "contributed_rows").distinct().select(
        F.format_string("answer %d", "question").alias("step"), F.lit("contributed_rows").alias("item"), F.col("contributed_rows").alias("value"))
    return reduce(DataFrame.unionByName, [x.withColumn("value", F.col("value").cast("double")) for x in (shape, missing, blank, answer, used)])
