"""Writes the tables that other teams read: cleaned, current and historical trials, and what was rejected."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tablescope.plans import analysis_run, feed, history, organisations, profiling, quality, trials
from tablescope.plans.analysis_run import all_records
from tablescope.plans.imputer import fit_and_predict
from tablescope.plans.master import DETAIL_FIELDS, build_master, detail_rows
from tablescope.sources import registry
from tablescope.sources.tables import code_lists, export_files, registry_lines, trial_exports
from tablescope.storage import stored

PUBLISHED = {
    "clean_trials": trials.clean_trial_dates,
    "distinct_exports": history.dedupe_export_rows,
    "distinct_updates": feed.dedupe_trial_updates,
    "current_trials": history.current_trials_merge,
    "trial_versions": history.trial_version_history,
    "column_report": profiling.trial_profile_report,
    "failed_checks": quality.export_row_validation,
    "live_trials": feed.apply_trial_updates,
    "four_answers": analysis_run.four_answers_report,
    "organisation_names": organisations.sponsor_name_variants,
}


def publish(spark: SparkSession, base: str, out_dir: str) -> None:
    """Writes all published tables of the folder ``base`` under ``out_dir``; running it again replaces them.

    ``master_trials`` covers parsed and text exports, and ``unidentified_versions`` counts the records without a
    trial id that it leaves out; ``trial_conditions`` and the like hold the trials' multi-valued fields.  ``valid_codes`` and ``invalid_codes`` split the export records by the code lists.  ``text_exports`` holds
    the records, quarantined records and rejected files of exports that landed as text.
    """
    tables = {name: job(spark, base) for name, job in PUBLISHED.items()}
    tables["valid_codes"], tables["invalid_codes"] = quality.split_by_codes(trial_exports(spark, base), code_lists(spark, base))
    tables["master_trials"], tables["unidentified_versions"] = build_master(all_records(spark, base), export_files(spark, base))
    tables["predicted_study_types"], tables["prediction_accuracy"] = fit_and_predict(trial_exports(spark, base), code_lists(spark, base))
    details = stored(detail_rows(all_records(spark, base), export_files(spark, base)), "trial_details")
    tables |= {f"trial_{field}": details.where(F.col("field") == field) for field in DETAIL_FIELDS}
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")
    registry.write_load(registry.load(registry_lines(spark, base), export_files(spark, base)), f"{out_dir.rstrip('/')}/text_exports")
