"""Numbers and types read from text, with results written down by hand.  All values are made up."""

from __future__ import annotations

import pytest

from tablescope.operators.profile import describe
from tablescope.sources.lines import infer_types

NUMBERS = [
    ([" 45 ", "12.0", "12.", ".5"], 17.375), (["20140709", "99999999999"], 50010070354.0), (["+3", "-1", "1e2", "2.E-1"], 25.55),
    (["7", ".", "1,200", "n/a", "", "1.2.3", "e5", "0x10", "NaN", "5d", "- 1"], 7.0), ([None, "."], None),
]


@pytest.mark.parametrize("values,mean", NUMBERS)
def test_describe_reads_every_form_of_number(spark, values, mean):
    got = describe(spark.createDataFrame([(v,) for v in values], "`a.b` string")).first()
    assert got["mean"] == (pytest.approx(mean) if mean is not None else None)
    assert got["count"] == sum(v is not None for v in values)


def test_describe_keeps_columns_apart(spark):
    df = spark.createDataFrame([("2", 1, None), ("4", 3, None), ("x", None, None)], "a string, b long, c string")
    assert [tuple(r) for r in describe(df).collect()] == [
        ("a", 3, 3.0, pytest.approx(2**0.5), "2", "x"), ("b", 2, 2.0, pytest.approx(2**0.5), "1", "3"), ("c", 0, None, None, None, None)]


TYPES = {
    "int": ["1", "-7", None, "+3"],
    "bigint": ["1", "3000000000"],
    "double": ["1", "2.5", ".5", "3.", "1e3"],
    "timestamp": ["2024-01-31", "2024-02", "2024-01-31 10:00:00"],
    "boolean": ["true", "FALSE"],
    "string": ["1", "2024-01-31"],
}


def test_types_fit_every_value(spark):
    names = [*TYPES, "blank", "none", "too_large"]
    columns = [*TYPES.values(), ["1", ""], [None], ["99999999999999999999"]]
    longest = max(map(len, columns))
    rows = list(zip(*[c + [None] * (longest - len(c)) for c in columns]))
    found = infer_types(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)), names).collect()
    expected = {n: n for n in TYPES} | {"blank": "string", "none": "string", "too_large": "double"}
    assert {r.column_name: (r.position, r["values"], r.inferred_type) for r in found} == {
        n: (i + 1, sum(v is not None for v in c), expected[n]) for i, (n, c) in enumerate(zip(names, columns))}
