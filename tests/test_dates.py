"""The digit-run date rule, durations and missing values on hand-written cases."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablescope.functions import dates, text

CASES = [
    ("2014-07-09", dt.date(2014, 7, 9), dt.date(2014, 7, 9)),
    ("09/07/2014", dt.date(2014, 7, 9), dt.date(2014, 7, 9)),
    ("2014 / 07 / 09", dt.date(2014, 7, 9), dt.date(2014, 7, 9)),
    ("2014-07-09 10:30:00", dt.date(2014, 7, 9), dt.date(2014, 7, 9)),
    ("2016-02-29", dt.date(2016, 2, 29), dt.date(2016, 2, 29)),
    ("1901-01-01", dt.date(1901, 1, 1), dt.date(1901, 1, 1)),
    ("2014-07", None, dt.date(2014, 7, 1)),
    ("2014/07", None, dt.date(2014, 7, 1)),
    ("2014 07", None, dt.date(2014, 7, 1)),
    ("2014-13", None, None),
    ("07/2014", None, None),
    ("2014", None, None),
    ("20140709", None, None),
    ("07/25/2014", None, None),
    ("July 9, 2014", None, None),
    ("2014-02-30", None, None),
    ("1900-06-01", None, None),
    ("09/07/14", None, None),
    ("2014-07-99999999999", None, None),
    ("99999999999-07-2014", None, None),
    ("12014-07-09", None, None),
    ("20140709 10 30", None, None),
    ("unknown", None, None),
    ("", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_date_rule_cases_in_both_ansi_modes(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(c[0],) for c in CASES], "s string")
        got = df.select("s", dates.parse_date("s").alias("d"), dates.parse_date("s", first_day=True).alias("f")).collect()
        assert [(r.s, r.d, r.f) for r in got] == CASES
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=30))
def test_any_string_parses_without_error(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(dates.parse_date("s").alias("d"), dates.parse_date("s", True).alias("f")).collect()
    assert len(rows) == len(values)


@settings(max_examples=40, deadline=None)
@given(st.dates(min_value=dt.date(1901, 1, 1), max_value=dt.date(9999, 12, 31)))
def test_full_dates_survive_each_format(spark, d):
    shapes = [
        d.strftime("%Y-%m-%d"),
        f"{d.day:02d}/{d.month:02d}/{d.year:04d}",
        f"{d.year:04d} / {d.month:02d} / {d.day:02d}",
        f"{d.day:02d} / {d.month:02d} / {d.year:04d}",
        f"{d.year:04d}-{d.month:02d}-{d.day:02d} 10:30:00",
    ]
    df = spark.createDataFrame([(s,) for s in shapes], "s string")
    assert {r.d for r in df.select(dates.parse_date("s").alias("d")).collect()} == {d}


def test_duration_months(spark):
    df = spark.createDataFrame(
        [(dt.date(2014, 2, 28), dt.date(2014, 3, 31)), (dt.date(2014, 1, 10), dt.date(2014, 1, 10)),
         (dt.date(2014, 1, 1), dt.date(2014, 1, 2)), (dt.date(2015, 1, 1), dt.date(2014, 1, 1))],
        "s date, e date",
    )
    got = [r.m for r in df.select(dates.months_between_dates("e", "s").alias("m")).collect()]
    assert got == [1.0, 0.0, round(1 / 31, 8), -12.0]


def test_utc_date_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP '2020-01-01 03:00:00 UTC' AS ts")
        assert df.select(dates.utc_date("ts").alias("d")).collect()[0].d == dt.date(2020, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_missing_and_terms(spark):
    df = spark.createDataFrame([("a||b|",), (" x | x ",), ("",), (None,), ("   ",)], "c string")
    missing = [r.m for r in df.select(text.is_missing("c").alias("m")).collect()]
    assert missing == [False, False, True, True, False]
    pieces = [r.t for r in df.select(text.split_terms("c").alias("t")).collect()]
    assert pieces[0] == ["a", "", "b", ""] and pieces[1] == ["x", "x"]


def test_operators_keep_other_columns(spark):
    from tablescope.plans.trials import normalize_dates

    # A table with its own columns named like internal helpers must keep them.
    df = spark.createDataFrame([("2014-07-09", "x", 1)], "start_date string, year string, parts int")
    out = normalize_dates(df, ["start_date"])
    assert out.columns == ["start_date", "year", "parts"]
    assert out.collect()[0].year == "x"


def test_empty_input(spark):
    from tablescope.operators import analyses

    df = spark.createDataFrame([], "study_type string, s date, e date")
    assert analyses.category_frequencies(df, "study_type").count() == 0
    assert analyses.coverage(analyses.category_frequencies(df, "study_type")).collect()[0][0] is None
    dur = analyses.with_duration(df, "s", "e")
    assert analyses.mean_rounded(dur, "duration_months").collect()[0][0] is None
    assert analyses.row_count(dur).collect()[0][0] == 0


def test_ties_break_on_key(spark):
    from tablescope.operators import terms

    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "term string")
    assert [r.term for r in terms.top_terms(df, 2).collect()] == ["c", "a"]
