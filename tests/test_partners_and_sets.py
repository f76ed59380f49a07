"""Central organisations and sets of conditions against brute force.  Names and terms in the small tables are made up."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tablescope.plans import condition_sets, network
from tablescope.sources.tables import trial_exports


def test_sets_equal_all_combinations(spark):
    baskets = [["a", "b", "c", "d"], ["d", "c", "b", "a", "a"], ["a", "b", "c", None], ["a", "b", "e"], ["b", "c", "d"], [], None, ["e"]]
    rows = spark.createDataFrame(list(enumerate(baskets)), "id long, terms array<string>")
    counts = Counter(s for b in baskets for n in range(1, 5) for s in combinations(sorted({x for x in b or [] if x}), n))
    for at_least in (1, 2, 3):
        got = {tuple(r["items"]): (r["size"], r["baskets"]) for r in condition_sets.frequent_sets(rows, "id", "terms", at_least).collect()}
        assert got == {s: (len(s), n) for s, n in counts.items() if n >= at_least}
    assert condition_sets.frequent_sets(rows.where("id > 4"), "id", "terms", 2).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_condition_sets_equal_those_of_all_trials(spark, request, folder):
    base = request.getfixturevalue(folder)
    latest = condition_sets.studied_conditions(spark, base).collect()
    counts = Counter(s for r in latest for n in range(3, 6) for s in combinations(sorted(set(r.terms or [])), n))
    got = {tuple(r.conditions): r.trials for r in condition_sets.frequent_condition_sets(spark, base, min_trials=4).collect()}
    assert got and got == {s: n for s, n in counts.items() if n >= 4}


def long_walk(links: set[tuple[str, str]]) -> dict[str, float]:
    """The shares solved as one system of equations."""
    both = {(a, b) for a, b in links if a and b and a != b} | {(b, a) for a, b in links if a and b and a != b}
    nodes = sorted({a for a, _ in both})
    at = {n: i for i, n in enumerate(nodes)}
    step = np.zeros((len(nodes), len(nodes)))
    for a, b in both:
        step[at[b], at[a]] = 1
    step /= step.sum(0)
    shares = np.linalg.solve(np.eye(len(nodes)) - 0.85 * step, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, shares))


def test_influence_equals_the_exact_solution(spark, odd):
    small = [("hub", "a"), ("hub", "b"), ("c", "hub"), ("hub", "c"), ("hub", "hub"), ("x", "y"), ("alone", "alone"), ("a", None), (None, "b")]
    given = {(r.src, r.dst) for r in network.organisation_links(trial_exports(spark, odd)).collect()}
    for links in (set(small), given):
        want = long_walk(links)
        got = {r.node: r for r in network.influence(spark.createDataFrame(list(links), "src string, dst string")).collect()}
        assert got.keys() == want.keys()
        assert sum(abs(got[n].influence - want[n]) for n in want) < 1e-3
    assert network.influence(spark.createDataFrame([], "src string, dst string")).count() == 0
