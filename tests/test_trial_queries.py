"""Record-level jobs against their DuckDB statements, on the tables and the odd copy."""

from __future__ import annotations

import math
import statistics

import pytest

from tablescope.plans import trials as t
from tests.oracle import assert_same

CASES = [
    (t.clean_trial_dates, t.CLEAN_TRIAL_DATES_SQL, False),
    (t.normalize_dates_first_day, t.NORMALIZE_DATES_FIRST_DAY_SQL, False),
    (t.blank_required_rows, t.BLANK_REQUIRED_ROWS_SQL, False),
    (t.blank_required_count, t.BLANK_REQUIRED_COUNT_SQL, False),
    (t.study_type_frequency, t.STUDY_TYPE_FREQUENCY_SQL, True),
    (t.study_type_coverage, t.STUDY_TYPE_COVERAGE_SQL, False),
    (t.condition_terms, t.CONDITION_TERMS_SQL, False),
    (t.condition_term_count, t.CONDITION_TERM_COUNT_SQL, False),
    (t.top_conditions, t.TOP_CONDITIONS_SQL, True),
    (t.trial_durations, t.TRIAL_DURATIONS_SQL, False),
    (t.duration_coverage, t.DURATION_COVERAGE_SQL, False),
    (t.mean_trial_duration, t.MEAN_TRIAL_DURATION_SQL, False),
    (t.exact_duration_quartiles, t.EXACT_DURATION_QUARTILES_SQL, False),
    (t.duration_by_study_type, t.DURATION_BY_STUDY_TYPE_SQL, False),
    (t.diabetes_completion_years, t.DIABETES_COMPLETION_YEARS_SQL, False),
    (t.diabetes_trial_count, t.DIABETES_TRIAL_COUNT_SQL, False),
    (t.diabetes_trials_by_year, t.DIABETES_TRIALS_BY_YEAR_SQL, True),
    (t.keyword_trials_by_year, t.KEYWORD_TRIALS_BY_YEAR_SQL, True),
    (t.condition_trends_by_year, t.CONDITION_TRENDS_BY_YEAR_SQL, False),
    (t.start_year_counts, t.START_YEAR_COUNTS_SQL, False),
    (t.rare_category_values, t.RARE_CATEGORY_VALUES_SQL, False),
    (t.enrollment_by_funder_type, t.ENROLLMENT_BY_FUNDER_TYPE_SQL, False),
    (t.sponsor_trial_counts, t.SPONSOR_TRIAL_COUNTS_SQL, True),
    (t.phase_distribution, t.PHASE_DISTRIBUTION_SQL, False),
    (t.intervention_type_counts, t.INTERVENTION_TYPE_COUNTS_SQL, False),
    (t.location_country_counts, t.LOCATION_COUNTRY_COUNTS_SQL, False),
    (t.condition_case_variants, t.CONDITION_CASE_VARIANTS_SQL, False),
    (t.condition_cooccurrence, t.CONDITION_COOCCURRENCE_SQL, False),
    (t.duplicate_titles, t.DUPLICATE_TITLES_SQL, False),
    (t.condition_term_normalisation, t.CONDITION_TERM_NORMALISATION_SQL, False),
    (t.enrollment_outliers, t.ENROLLMENT_OUTLIERS_SQL, False),
    (t.resolve_malformed_trial_ids, t.RESOLVE_MALFORMED_TRIAL_IDS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql, ordered):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), base, sql, ordered=ordered)


def quartiles(values) -> list:
    """The smallest values that a quarter, half and three quarters of the values do not exceed."""
    ranked = sorted(values)
    return [ranked[math.ceil(p * len(ranked)) - 1] for p in (0.25, 0.5, 0.75)]


def test_duration_summary_has_the_right_figures(spark, sf01):
    months = [r.duration_months for r in t.trial_durations(spark, sf01).collect()]
    want = [len(months), statistics.mean(months), statistics.stdev(months), min(months), *quartiles(months), max(months)]
    assert list(t.duration_summary(spark, sf01).first()) == pytest.approx(want)


def test_enrollment_quartiles_have_the_right_figures(spark, sf01):
    groups = {}
    for kind, n in t.trial_exports(spark, sf01).select("study_type", t.parse_count("enrollment")).collect():
        if n is not None:
            groups.setdefault(kind, []).append(n)
    got = {r.study_type: list(r)[1:] for r in t.enrollment_quartiles_by_type(spark, sf01).collect()}
    assert {kind: found[0] for kind, found in got.items()} == {kind: len(ns) for kind, ns in groups.items()}
    for kind, ns in groups.items():
        ranked = sorted(ns)
        for p, value in zip((0.25, 0.5, 0.75), got[kind][1:]):
            place = math.ceil(p * len(ns)) - 1
            # The quartiles are approximate: by one place at most for so few values.
            assert ranked[max(place - 1, 0)] <= value <= ranked[min(place + 1, len(ns) - 1)]
