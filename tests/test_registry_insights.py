"""Name variants, running periods, drift, dependencies, search and details against SQL or brute force.

Names, values and dates in the small tables are made up.
"""

from __future__ import annotations

import random
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablescope.plans import consistency, master, organisations, periods, search
from tablescope.sources.tables import export_files, read_table, trial_exports
from tests.oracle import assert_same

CASES = [
    (periods.competing_trials, periods.COMPETING_TRIALS_SQL),
    (periods.completion_time_curve, periods.COMPLETION_TIME_CURVE_SQL),
    (consistency.export_drift, consistency.EXPORT_DRIFT_SQL),
    (consistency.field_dependencies, consistency.FIELD_DEPENDENCIES_SQL),
    (search.trial_search, search.TRIAL_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_details_of_parsed_exports(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(master.detail_rows(trial_exports(spark, base), export_files(spark, base)), base, master.PARSED_DETAILS_SQL)


def test_every_detail_belongs_to_a_trial(spark, odd):
    details = master.trial_detail_tables(spark, odd)
    assert details.count() and details.join(master.trials_master_table(spark, odd), "trial_id", "left_anti").count() == 0


def one_error_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        return len(differ) == 1 or len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def standardised(names: dict[str, int]) -> dict[str, str]:
    """Every form compared with every other."""
    form = {n: "".join(c for c in unicodedata.normalize("NFD", n.lower()) if unicodedata.category(c)[0] in "LN") for n in names}
    spelt = defaultdict(list)
    for name, f in form.items():
        spelt[f].append(name)
    size = {f: sum(names[n] for n in ns) for f, ns in spelt.items()}
    best = {f: min(ns, key=lambda n: (-names[n], n)) for f, ns in spelt.items()}
    means = {}
    for a in size:
        near = [b for b in size if min(len(a), len(b)) >= 10 and size[b] >= 10 * size[a] and one_error_apart(a, b)]
        if near:
            means[a] = min(near, key=lambda b: (-size[b], b))

    def root(f: str) -> str:
        return root(means[f]) if f in means else f

    return {n: best[root(f)] if f else n for n, f in form.items()}


def test_names_take_the_standard_name_of_what_they_misspell(spark):
    pick = random.Random(1)
    names = {"University Hospital": 2000, "UNIVERSITY  hospital": 3, "Universitý Hospital": 1, "Universty Hospital": 150, "Universyt Hospital": 5, "Univresity Hospital": 7,
             "niversity Hospitalu": 3, "Short Name": 500, "Shrt Name": 1, "***": 4, "...": 2, "Ünïted Lábs AG": 30, "United Labs A.G.": 30, "United Labz AG": 6}
    for _ in range(300):
        base = list(pick.choice(["universityhospital", "aaaaaaaaaaaab", "unitedlabsag"]))
        for _ in range(pick.randint(1, 2)):
            i = pick.randrange(len(base) - 1)
            base[i : i + 2] = pick.choice([[base[i]], [base[i + 1], base[i]], [base[i], "x", base[i + 1]], ["y", base[i + 1]]])
        names.setdefault("".join(base), pick.choice([1, 2, 15, 160]))
    rows = spark.createDataFrame(list(names.items()), "organisation string, occurrences long")
    got = {r.organisation: r.standard_name for r in organisations.standard_names(rows).collect()}
    assert got == standardised(names)
    assert all(got[n] == n for n in set(got.values())) and got["Universyt Hospital"] == "University Hospital"


def test_all_organisation_names_are_mapped(spark, odd):
    got = {r.organisation: r for r in organisations.sponsor_name_variants(spark, odd).collect()}
    count = Counter()
    for r in trial_exports(spark, odd).select("sponsor", "collaborators").collect():
        count.update(x.strip(" ") for x in [r.sponsor or "", *(r.collaborators or "").split("|")])
    count.update((r.organisation or "").strip(" ") for r in read_table(spark, odd, "registration_parties").collect())
    del count[""]
    assert {k: r.occurrences for k, r in got.items()} == dict(count)
    assert {k: r.standard_name for k, r in got.items()} == standardised(count)


def test_periods_that_share_a_day_overlap(spark):
    day = lambda d: date(2024, 1, d)
    rows = [("a", 1, day(1), day(5)), ("a", 2, day(5), day(5)), ("a", 3, day(6), day(9)), ("a", 4, day(1), day(9)), ("b", 5, day(1), day(9))]
    got = periods.overlapping(spark.createDataFrame(rows, "g string, id int, s date, e date"), "g", "s", "e", "others").collect()
    assert {r.id: r.others for r in got} == {1: 2, 2: 2, 3: 1, 4: 3, 5: 0}


def test_unfinished_rows_count_for_as_long_as_they_were_observed(spark):
    rows = spark.createDataFrame([(1, True), (1, False), (2, True), (3, False), (4, True)], "m int, done boolean")
    got = periods.open_share_curve(F.col("m"), F.col("done"), rows).orderBy("months").collect()
    assert [tuple(r)[:4] for r in got] == [(1, 5, 1, 1), (2, 3, 1, 0), (3, 2, 0, 1), (4, 1, 1, 0)]
    assert [r.open_share for r in got] == pytest.approx([4 / 5, 4 / 5 * 2 / 3, 4 / 5 * 2 / 3, 0])


def test_drift_and_dependencies_of_small_tables(spark):
    files = spark.createDataFrame([(1, datetime(2024, 1, 2)), (2, datetime(2024, 1, 1)), (3, datetime(2024, 1, 1)), (4, datetime(2024, 1, 1))], "export_id long, exported_at timestamp")
    rows = spark.createDataFrame([(2, "x", "1"), (2, "x", None), (3, "x", "1"), (3, None, ""), (1, "y", "2"), (1, "", "2")], "export_id long, a string, b string")
    got = {(r.export_id, r.previous_export_id, r.drift, r.new_values) for r in consistency.drift(rows, files, ["a"]).collect()}
    assert got == {(3, 2, 0.5, 1), (1, 3, 1.0, 2)}
    found = {(r.determinant, r.dependent): (r.shared_rows, r.violations) for r in consistency.dependencies(rows, ["a", "b"]).collect()}
    assert found == {("a", "b"): (3, 1), ("b", "a"): (4, 1)}


def test_pairs_of_values_that_meet_once_are_not_passed_on():
    rows = pa.record_batch({"a": pa.array([0] * 5, pa.int32()), "value": [7, 7, 7, 8, 9], "rest": [[5, 1], [5, 2], [6, 3], [5, 4], [5, 5]]})
    parts = [rows.slice(0, 2), rows.slice(2)]  # a group may go on in the next batch
    found = pa.Table.from_batches(list(consistency._repeats_of_groups(iter(parts)))).to_pylist()
    assert [(r["a"], r["b"], r["value"], r["repeats"]) for r in found if r["value"] is not None] == [(1, 0, 5, 1)]
    sums = Counter()
    for r in found:
        if r["value"] is None:
            sums[r["a"], r["b"]] += r["repeats"]
    assert sums == {(0, 0): 2, (0, 1): 1, (0, 2): 0}


@pytest.mark.parametrize("many", [0, 3])
def test_dependencies_do_not_depend_on_how_fields_are_counted(spark, monkeypatch, many):
    monkeypatch.setattr(consistency, "MANY_VALUES", many)
    draw = random.Random(3)
    rows = [tuple(draw.choice([None, "", *"abcdefgh"[:n]]) for n in (1, 4, 8)) for _ in range(60)]
    found = consistency.dependencies(spark.createDataFrame(rows, "x string, y string, z string"), ["x", "y", "z"]).collect()
    want = {}
    for a, b in [(a, b) for a in range(3) for b in range(3) if a != b]:
        groups = defaultdict(Counter)
        for row in rows:
            if row[a]:
                groups[row[a]][row[b]] += 1
        shared = [g for g in groups.values() if g.total() > 1]
        want["xyz"[a], "xyz"[b]] = sum(g.total() for g in shared), sum(g.total() - max(g.values()) for g in shared)
    assert {(r.determinant, r.dependent): (r.shared_rows, r.violations) for r in found} == want
