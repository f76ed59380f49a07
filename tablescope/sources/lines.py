"""Checks on export files that landed as text, before they are parsed.

These look at physical lines only: the first lines of each file (header and
delimiter) and, per file, how many comma-separated fields its lines have.  They
are grouped aggregations over ``(export_id, ...)`` keys, pre-aggregated on every
task, so one very large file costs no more than many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.sources import registry
from tablescope.sources.tables import EXPORT_FIELDS, export_files, registry_lines, trial_exports

# Lines shown from the top of each file.
HEAD_LINES = 2


def head_lines(lines: DataFrame, n: int = HEAD_LINES) -> DataFrame:
    """The first ``n`` lines of every file, unchanged (byte order marks and CRs kept)."""
    return lines.where(F.col("line_no") <= n).select("export_id", "line_no", "line")


def raw_line_head(spark: SparkSession, base: str) -> DataFrame:
    """First two lines of each text export file."""
    return head_lines(registry_lines(spark, base))


def field_count_histogram(lines: DataFrame, delimiter: str = ",") -> DataFrame:
    """Lines per file and naive field count (delimiters + 1, quotes ignored)."""
    fields = (F.length("line") - F.length(F.replace(F.col("line"), F.lit(delimiter), F.lit("")))) / F.lit(len(delimiter)) + 1
    return lines.groupBy("export_id", fields.cast("int").alias("fields")).agg(F.count(F.lit(1)).alias("lines"))


def line_layout_profile(spark: SparkSession, base: str) -> DataFrame:
    """Histogram of naive comma-separated field counts per text export file."""
    return field_count_histogram(registry_lines(spark, base))


def manifest_check(files: DataFrame, parsed: DataFrame, text_counts: DataFrame) -> DataFrame:
    """Declared against landed record counts per manifest row."""
    parsed_counts = parsed.groupBy("export_id").agg(F.count(F.lit(1)).alias("parsed_rows"))
    j = files.select("export_id", "landing", "declared_rows").join(parsed_counts, "export_id", "left").join(
        text_counts.withColumnRenamed("records", "text_rows"), "export_id", "left"
    )
    actual = F.coalesce(
        F.when(F.col("landing") == "parsed", F.col("parsed_rows")).when(F.col("landing") == "text", F.col("text_rows")),
        F.lit(0),
    ).cast("bigint")
    status = F.when(F.col("declared_rows").isNull(), "undeclared").when(F.col("declared_rows") == actual, "ok").otherwise("mismatch")
    return j.select("export_id", "landing", "declared_rows", actual.alias("actual_rows"), status.alias("status"))


def export_manifest_check(spark: SparkSession, base: str) -> DataFrame:
    """Each export file's declared record count against the records that landed."""
    files = export_files(spark, base)
    text_counts = registry.record_counts(registry_lines(spark, base), files)
    return manifest_check(files, trial_exports(spark, base).select("export_id"), text_counts)


# Types tried for each field, narrowest first, as CSV schema inference does.
INFERRED_TYPES = ["int", "bigint", "double", "timestamp", "boolean"]


def infer_types(records: DataFrame, columns) -> DataFrame:
    """Narrowest type every non-NULL value of each column reads as, one row per column.

    Integers must be plain digit strings (optional sign); doubles any decimal number;
    timestamps what Spark casts to a timestamp (this includes ``yyyy-MM`` and
    ``yyyy-MM-dd``); booleans ``true``/``false``.  A column without values, or with a
    value fitting none of these, is ``string``.  The columns are unpivoted into
    ``(column_name, value)`` pairs and aggregated per column in one pass.
    """
    pairs = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(c).alias("v")) for i, c in enumerate(columns)]
    stacked = records.select(F.inline(F.array(*pairs)))
    v = F.col("v")
    integral = v.rlike("^[+-]?[0-9]+$")
    tests = {
        "int": integral & v.try_cast("int").isNotNull(),
        "bigint": integral & v.try_cast("bigint").isNotNull(),
        "double": v.rlike("^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"),
        "timestamp": v.try_cast("timestamp").isNotNull() & v.rlike("^[0-9]{4}"),
        "boolean": F.lower(v).isin("true", "false"),
    }
    counts = stacked.groupBy("position", "column_name").agg(
        F.count(v).alias("values"), *[F.count_if(v.isNotNull() & ~t).alias(f"x_{k}") for k, t in tests.items()]
    )
    chosen = F.lit("string")
    for k in reversed(INFERRED_TYPES):
        chosen = F.when((F.col("values") > 0) & (F.col(f"x_{k}") == 0), F.lit(k)).otherwise(chosen)
    return counts.select("column_name", F.col("position").cast("int").alias("position"), "values", chosen.alias("inferred_type"))


def infer_export_types(spark: SparkSession, base: str) -> DataFrame:
    """Inferred type of each export field from the text-landed records."""
    recs = registry.load(registry_lines(spark, base), export_files(spark, base)).records
    return infer_types(recs, EXPORT_FIELDS)


# --- reference SQL (DuckDB) -------------------------------------------------------------

RAW_LINE_HEAD_SQL = "SELECT export_id, line_no, line FROM registry_lines WHERE line_no <= 2"

LINE_LAYOUT_PROFILE_SQL = """
SELECT export_id, CAST(length(line) - length(replace(line, ',', '')) + 1 AS INTEGER) AS fields, count(*) AS lines
FROM registry_lines GROUP BY 1, 2
"""
