"""Profiles of the export records: what a data team looks at before cleaning.

Each job reads ``trial_exports`` once.  Per-column statistics come from a single
aggregation whose one result row is unpivoted; value-level work (value counts,
distinct counts, date shapes) unpivots the needed columns and shares one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.dates import date_shape, parse_date
from tablescope.operators import profile
from tablescope.plans import duckdb_sql as dq
from tablescope.plans.trials import CATEGORY_FIELDS
from tablescope.sources.tables import EXPORT_FIELDS, trial_exports

# Rows shown by the preview.
PREVIEW_ROWS = 20
# Order of the preview.
PREVIEW_ORDER = ["nct_number", "export_id", "row_no"]
# Date columns whose raw shapes are audited.
AUDITED_DATE_FIELDS = ["start_date", "primary_completion_date", "completion_date"]


def trial_preview(spark: SparkSession, base: str) -> DataFrame:
    """First twenty records by trial id, export and row."""
    return profile.preview(trial_exports(spark, base), PREVIEW_ORDER, PREVIEW_ROWS)


def trial_schema_table(spark: SparkSession, base: str) -> DataFrame:
    """Name, position, type and nullability of each stored column."""
    return profile.schema_table(spark, trial_exports(spark, base))


def describe_trials(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, stddev, min and max per column, one typed row each."""
    return profile.describe(trial_exports(spark, base))


def trial_shape(spark: SparkSession, base: str) -> DataFrame:
    """Rows and columns of the export records."""
    return profile.shape(trial_exports(spark, base))


def missing_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing values (NULL or '') per column, in table order."""
    return profile.missing_counts(trial_exports(spark, base))


def category_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per exact value of study type, status and funder type."""
    return profile.value_counts(trial_exports(spark, base), CATEGORY_FIELDS)


def trial_profile_report(spark: SparkSession, base: str) -> DataFrame:
    """Type, rows, non-null, missing, distinct values, min and max of every column."""
    return profile.column_report(trial_exports(spark, base))


def date_format_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows per raw date shape, and how many of them parse with and without day-1 completion.

    Equal strings are counted first, so that each is parsed once.
    """
    df = trial_exports(spark, base)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in AUDITED_DATE_FIELDS]
    raw = df.select(F.inline(F.array(*pairs))).groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("n"))
    parsed = parse_date("raw").isNotNull(), parse_date("raw", first_day=True).isNotNull()
    return raw.groupBy("column_name", date_shape("raw").alias("shape")).agg(
        F.sum("n").alias("rows"),
        *[F.sum(F.when(ok, F.col("n")).otherwise(0)).alias(name) for ok, name in zip(parsed, ("parsed", "parsed_first_day"))],
    )


# --- reference SQL (DuckDB) -------------------------------------------------------------

# Stored columns of trial_exports with their types, in table order.
_COLUMNS = [("nct_number", "string"), ("export_id", "bigint"), ("row_no", "bigint")] + [
    (c, "string") for c in EXPORT_FIELDS[1:]
]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


TRIAL_PREVIEW_SQL = "SELECT * FROM trial_exports ORDER BY nct_number, export_id, row_no LIMIT 20"

TRIAL_SCHEMA_TABLE_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type,
       is_nullable = 'YES' AS nullable
FROM information_schema.columns WHERE table_name = 'trial_exports' ORDER BY ordinal_position
"""

TRIAL_SHAPE_SQL = f"SELECT count(*) AS row_count, CAST({len(_COLUMNS)} AS INTEGER) AS column_count FROM trial_exports"


def _missing(c: str, kind: str) -> str:
    return f"({c} IS NULL OR {c} = '')" if kind == "string" else f"({c} IS NULL)"


MISSING_VALUE_COUNTS_SQL = _union(
    [f"SELECT '{c}' AS column_name, count_if({_missing(c, k)}) AS missing FROM trial_exports" for c, k in _COLUMNS]
)

CATEGORY_VALUE_COUNTS_SQL = (
    "SELECT column_name, value, count(*) AS count FROM ("
    + _union([f"SELECT '{c}' AS column_name, {c} AS value FROM trial_exports" for c in CATEGORY_FIELDS])
    + ") GROUP BY column_name, value ORDER BY column_name, count DESC, value ASC NULLS LAST"
)

_NUM = "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _describe(c: str, kind: str) -> str:
    num = _NUM.format(c=c) if kind == "string" else f"CAST({c} AS DOUBLE)"
    return (
        f"SELECT '{c}' AS column_name, count({c}) AS count, avg({num}) AS mean, stddev_samp({num}) AS stddev, "
        f"CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value FROM trial_exports"
    )


DESCRIBE_TRIALS_SQL = _union([_describe(c, k) for c, k in _COLUMNS])


def _report(i: int, c: str, kind: str) -> str:
    return (
        f"SELECT '{c}' AS column_name, CAST({i} AS INTEGER) AS position, '{kind}' AS data_type, count(*) AS row_count, "
        f"count({c}) AS non_null, count_if({_missing(c, kind)}) AS missing, count(DISTINCT {c}) AS distinct_values, "
        f"CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value FROM trial_exports"
    )


TRIAL_PROFILE_REPORT_SQL = _union([_report(i + 1, c, k) for i, (c, k) in enumerate(_COLUMNS)])

DATE_FORMAT_AUDIT_SQL = (
    "SELECT column_name, regexp_replace(regexp_replace(raw, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape, "
    f"count(*) AS rows, count_if({dq.date_rule('raw')} IS NOT NULL) AS parsed, "
    f"count_if({dq.date_rule('raw', True)} IS NOT NULL) AS parsed_first_day FROM ("
    + _union([f"SELECT '{c}' AS column_name, {c} AS raw FROM trial_exports" for c in AUDITED_DATE_FIELDS])
    + ") GROUP BY 1, 2"
)
