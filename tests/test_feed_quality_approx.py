"""Change-feed, quality and approximate jobs against DuckDB statements or exact answers."""

from __future__ import annotations

import pytest

from tablescope.plans import approx as a
from tablescope.plans import feed as f
from tablescope.plans import quality as q
from tests.oracle import assert_same, duck

CASES = [
    (f.dedupe_trial_updates, f.DEDUPE_TRIAL_UPDATES_SQL),
    (f.update_lateness_profile, f.UPDATE_LATENESS_PROFILE_SQL),
    (f.apply_trial_updates, f.APPLY_TRIAL_UPDATES_SQL),
    (q.export_row_validation, q.EXPORT_ROW_VALIDATION_SQL),
    (q.invalid_code_quarantine, q.INVALID_CODE_QUARANTINE_SQL),
    (q.missing_rate_by_export, q.MISSING_RATE_BY_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), base, sql)


def _within(est: int, exact: int) -> bool:
    return abs(est - exact) <= 1 if exact < 20 else abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_terms_estimates_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {r[0]: r[1] for r in a.distinct_condition_terms_approx(spark, base).collect()}
    want = dict(duck(base, a.DISTINCT_CONDITION_TERMS_EXACT_SQL).itertuples(index=False, name=None))
    assert set(got) == set(want)
    assert all(_within(got[k], want[k]) for k in want)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_trials_per_sponsor_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {r[0]: r[1] for r in a.distinct_trials_per_sponsor_approx(spark, base).collect()}
    want = dict(duck(base, a.DISTINCT_TRIALS_PER_SPONSOR_EXACT_SQL).itertuples(index=False, name=None))
    assert set(got) == set(want)
    assert all(_within(got[k], want[k]) for k in want)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_top_conditions_approx_bounds(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {r[0]: r[1] for r in a.top_conditions_approx(spark, base).collect()}
    exact = dict(duck(base, a.CONDITION_FREQUENCIES_EXACT_SQL).itertuples(index=False, name=None))
    n = sum(exact.values())
    assert len(got) == min(10, len(exact))
    assert all(abs(got[t] - exact[t]) <= 0.001 * n for t in got)
    tenth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    must = {t for t, c in exact.items() if c > tenth + 0.002 * n}
    assert must <= set(got)


def test_frequent_values_with_more_values_than_counters(spark):
    # One value in three is "hot" and one in ten "warm"; the other values are all different.
    item = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 = 1 THEN 'warm' ELSE string(id) END AS item"
    df = spark.range(0, 300_000, numPartitions=4).selectExpr(item)
    exact = {r.item: r[1] for r in df.where("item IN ('hot', 'warm')").groupBy("item").count().collect()}
    got = {r.item: r.frequency for r in a.frequent_values(df, "item", 2, tracked=10_000).collect()}
    assert set(got) == {"hot", "warm"}
    assert all(abs(got[k] - exact[k]) <= 0.001 * 300_000 for k in got)
