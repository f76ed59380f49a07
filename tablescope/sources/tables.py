"""Reading the registry tables from a folder of Parquet files.

A folder holds one ``<name>.parquet`` per table.  The loaders only declare the
scan; Spark prunes columns and pushes filters into it when the plan is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The export's string fields in file order, as snake-case names of its CSV header.
EXPORT_FIELDS = [
    "nct_number",
    "study_title",
    "acronym",
    "study_status",
    "conditions",
    "interventions",
    "sponsor",
    "collaborators",
    "phases",
    "enrollment",
    "funder_type",
    "study_type",
    "start_date",
    "primary_completion_date",
    "completion_date",
    "first_posted",
    "last_update_posted",
    "locations",
]

# The header line every text export must start with, field by field.
EXPORT_HEADER = [
    "NCT Number",
    "Study Title",
    "Acronym",
    "Study Status",
    "Conditions",
    "Interventions",
    "Sponsor",
    "Collaborators",
    "Phases",
    "Enrollment",
    "Funder Type",
    "Study Type",
    "Start Date",
    "Primary Completion Date",
    "Completion Date",
    "First Posted",
    "Last Update Posted",
    "Locations",
]

# Fields of a trial that a change-feed row carries.
FEED_FIELDS = ["study_status", "study_type", "conditions", "enrollment", "start_date", "completion_date"]


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Lazy scan of one table of the folder."""
    return spark.read.parquet(table_path(base, name))


def trial_exports(spark: SparkSession, base: str) -> DataFrame:
    """Export records as landed: one row per record, raw strings."""
    return read_table(spark, base, "trial_exports")


def export_files(spark: SparkSession, base: str) -> DataFrame:
    """Manifest of export files."""
    return read_table(spark, base, "export_files")


def registry_lines(spark: SparkSession, base: str) -> DataFrame:
    """Physical lines of export files that landed as text."""
    return read_table(spark, base, "registry_lines")


def trial_updates(spark: SparkSession, base: str) -> DataFrame:
    """Change feed of trial versions."""
    return read_table(spark, base, "trial_updates")


def code_lists(spark: SparkSession, base: str) -> DataFrame:
    """Allowed codes of the categorical export fields."""
    return read_table(spark, base, "code_lists")
