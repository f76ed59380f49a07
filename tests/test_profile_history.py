"""Profiles and version-history jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from tablescope.plans import history as h
from tablescope.plans import profiling as p
from tests.oracle import assert_same

CASES = [
    (p.trial_preview, p.TRIAL_PREVIEW_SQL, True),
    (p.trial_schema_table, p.TRIAL_SCHEMA_TABLE_SQL, True),
    (p.describe_trials, p.DESCRIBE_TRIALS_SQL, False),
    (p.trial_shape, p.TRIAL_SHAPE_SQL, False),
    (p.missing_value_counts, p.MISSING_VALUE_COUNTS_SQL, True),
    (p.category_value_counts, p.CATEGORY_VALUE_COUNTS_SQL, True),
    (p.trial_profile_report, p.TRIAL_PROFILE_REPORT_SQL, True),
    (p.date_format_audit, p.DATE_FORMAT_AUDIT_SQL, False),
    (h.dedupe_export_rows, h.DEDUPE_EXPORT_ROWS_SQL, False),
    (h.current_trials_merge, h.CURRENT_TRIALS_MERGE_SQL, False),
    (h.trial_version_history, h.TRIAL_VERSION_HISTORY_SQL, False),
    (h.trial_status_transitions, h.TRIAL_STATUS_TRANSITIONS_SQL, False),
    (h.export_change_counts, h.EXPORT_CHANGE_COUNTS_SQL, False),
    (h.new_trials_per_export, h.NEW_TRIALS_PER_EXPORT_SQL, False),
    (h.overdue_active_trials, h.OVERDUE_ACTIVE_TRIALS_SQL, False),
    (h.trials_as_of, h.TRIALS_AS_OF_SQL, False),
    (h.diabetes_trials_by_year_current, h.DIABETES_TRIALS_BY_YEAR_CURRENT_SQL, True),
    (h.top_conditions_current, h.TOP_CONDITIONS_CURRENT_SQL, True),
    (h.registrations_per_year, h.REGISTRATIONS_PER_YEAR_SQL, False),
    (h.completion_date_slippage, h.COMPLETION_DATE_SLIPPAGE_SQL, False),
    (h.trials_running_per_month, h.TRIALS_RUNNING_PER_MONTH_SQL, False),
    (h.late_export_files, h.LATE_EXPORT_FILES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql, ordered):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), base, sql, ordered=ordered)


def test_merging_files_one_at_a_time_equals_full_rebuild(spark, odd):
    import os

    exports = spark.read.parquet(os.path.join(odd, "trial_exports.parquet"))
    files = spark.read.parquet(os.path.join(odd, "export_files.parquet"))
    order = [r.export_id for r in files.orderBy("received_at").select("export_id").collect()]
    current, merged = None, None
    for eid in order:
        current, merged = h.merge_exports(current, merged, exports.where(f"export_id = {eid}"), files)
        current, merged = current.checkpoint(), merged.checkpoint()
    # Merging an export that was already merged changes nothing.
    again, _ = h.merge_exports(current, merged, exports.where(f"export_id = {order[0]}"), files)
    full = {tuple(r) for r in h.current_trials_merge(spark, odd).collect()}
    assert {tuple(r) for r in h.current_trials_view(current).collect()} == full
    assert {tuple(r) for r in h.current_trials_view(again).collect()} == full
