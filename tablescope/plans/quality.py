"""Data-quality jobs: record checks, code validation and missing-value rates.

Checks run inside each row (no shuffle); results per file are one grouped
aggregation whose single row per file is unpivoted afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.dates import parse_date
from tablescope.functions.text import is_missing, is_present
from tablescope.plans import duckdb_sql as dq
from tablescope.sources.tables import EXPORT_FIELDS, code_lists, trial_exports

# A well-formed trial id.
TRIAL_ID_PATTERN = r"^TRX[0-9]{8}\z"
# A readable enrollment: 1 to 18 ASCII digits, nothing else.
ENROLLMENT_PATTERN = r"^[0-9]{1,18}\z"
# Categorical fields validated against the code lists, in report order.
CODED_FIELDS = ["study_status", "study_type", "funder_type"]


def row_checks(df: DataFrame) -> DataFrame:
    """One row per record and failed check: ``nct_number, export_id, row_no, check_name``."""
    start = parse_date("start_date")
    end = parse_date("completion_date")
    checks = [
        ("bad_id", ~F.coalesce(F.col("nct_number").rlike(TRIAL_ID_PATTERN), F.lit(False))),
        ("bad_enrollment", is_present("enrollment") & ~F.col("enrollment").rlike(ENROLLMENT_PATTERN)),
        ("bad_start_date", is_present("start_date") & start.isNull()),
        ("bad_completion_date", is_present("completion_date") & end.isNull()),
        ("completion_before_start", F.coalesce(end < start, F.lit(False))),
    ]
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return df.select("nct_number", "export_id", "row_no", F.explode(failed).alias("check_name"))


def export_row_validation(spark: SparkSession, base: str) -> DataFrame:
    """Records failing a check on id, enrollment or dates, one row per failed check."""
    return row_checks(trial_exports(spark, base))


def invalid_codes(df: DataFrame, codes: DataFrame, fields=CODED_FIELDS) -> DataFrame:
    """One row per record and field whose present value is not an allowed code of that field.

    The code list is joined on ``(field, code)``; it is a small registry vocabulary,
    so the optimizer broadcasts it by its measured size.
    """
    pairs = [F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value")) for f in fields]
    stacked = df.select("nct_number", "export_id", "row_no", F.inline(F.array(*pairs)))
    present = stacked.where(is_present("raw_value"))
    allowed = codes.select("field", F.col("code").alias("raw_value"))
    return present.join(allowed, ["field", "raw_value"], "left_anti").select(
        "nct_number", "export_id", "row_no", "field", "raw_value"
    )


def split_by_codes(df: DataFrame, codes: DataFrame, fields=CODED_FIELDS) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: records with all coded fields valid, and the offending fields.

    Records equal in ``export_id`` and ``row_no`` are copies, so a record is clean
    exactly when its key has no quarantined field.
    """
    bad = invalid_codes(df, codes, fields)
    clean = df.join(bad.select("export_id", "row_no").distinct(), ["export_id", "row_no"], "left_anti")
    return clean.select(*df.columns), bad


def invalid_code_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Records whose status, study type or funder type is not an allowed code."""
    return invalid_codes(trial_exports(spark, base), code_lists(spark, base))


def missing_rate_by_export(spark: SparkSession, base: str) -> DataFrame:
    """Missing-value share of every string field per export file."""
    fields = EXPORT_FIELDS[1:]
    per_file = trial_exports(spark, base).groupBy("export_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(is_missing(c)).alias(f"m_{i}") for i, c in enumerate(fields)]
    )
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"m_{i}").alias("missing")) for i, c in enumerate(fields)]
    out = per_file.select("export_id", "rows", F.inline(F.array(*pairs)))
    return out.select(
        "export_id", "column_name", "rows", "missing", (F.col("missing") / F.col("rows")).alias("missing_share")
    )


# --- reference SQL (DuckDB) -------------------------------------------------------------

_SD = dq.date_rule("start_date")
_CD = dq.date_rule("completion_date")

EXPORT_ROW_VALIDATION_SQL = f"""
WITH r AS (SELECT nct_number, export_id, row_no, enrollment, start_date, completion_date, {_SD} AS s, {_CD} AS c FROM trial_exports)
SELECT nct_number, export_id, row_no, 'bad_id' AS check_name FROM r WHERE NOT coalesce(regexp_full_match(nct_number, 'TRX[0-9]{{8}}'), false)
UNION ALL SELECT nct_number, export_id, row_no, 'bad_enrollment' FROM r
    WHERE enrollment IS NOT NULL AND enrollment <> '' AND NOT regexp_full_match(enrollment, '[0-9]{{1,18}}')
UNION ALL SELECT nct_number, export_id, row_no, 'bad_start_date' FROM r WHERE start_date IS NOT NULL AND start_date <> '' AND s IS NULL
UNION ALL SELECT nct_number, export_id, row_no, 'bad_completion_date' FROM r
    WHERE completion_date IS NOT NULL AND completion_date <> '' AND c IS NULL
UNION ALL SELECT nct_number, export_id, row_no, 'completion_before_start' FROM r WHERE c < s
"""

INVALID_CODE_QUARANTINE_SQL = " UNION ALL ".join(
    f"""SELECT nct_number, export_id, row_no, '{f}' AS field, {f} AS raw_value FROM trial_exports
    WHERE {f} IS NOT NULL AND {f} <> '' AND {f} NOT IN (SELECT code FROM code_lists WHERE field = '{f}')"""
    for f in CODED_FIELDS
)

MISSING_RATE_BY_EXPORT_SQL = " UNION ALL ".join(
    f"""SELECT export_id, '{c}' AS column_name, count(*) AS rows, count_if({c} IS NULL OR {c} = '') AS missing,
    count_if({c} IS NULL OR {c} = '') / count(*) AS missing_share FROM trial_exports GROUP BY export_id"""
    for c in EXPORT_FIELDS[1:]
)

