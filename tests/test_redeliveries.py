"""Changes delivered again with other contents: only the first delivery counts.  All rows are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from pyspark.sql import functions as F

from tablescope.functions.dates import parse_date
from tablescope.plans import feed

DAY = timedelta(days=1)
START = datetime(2020, 1, 1)
SCHEMA = ("update_id long, nct_number string, change_kind string, posted_at timestamp, received_at timestamp, study_status string, "
          "study_type string, conditions string, enrollment string, start_date string, completion_date string")


def change(update, trial, posted, received, kind="update", status="COMPLETED", year=2021):
    return (update, trial, kind, START + posted * DAY, START + received * DAY, status, None, "Diabetes", None, None, f"{year}-05-01")


# In the order of arrival; the first delivery of a change may arrive after a later one.
DELIVERIES = [
    change(1, "TRX1", 10, 11, year=2021),
    change(2, " trx1 ", 20, 21, year=2022),
    change(1, "TRX1", 30, 31, year=2023),  # a later posted time does not make it the newest change
    change(3, "TRX2", 5, 9),  # named another trial at first, see below
    change(3, "TRX3", 5, 6),
    change(4, "TRX4", 7, 7),
    change(5, "TRX4", 8, 8, kind="delete"),
    change(5, "TRX4", 8, 12, kind="update"),
    change(6, "TRX5", 500, 500, status="RECRUITING"),
    change(7, "TRX6", 1, 1),
    change(8, "TRX6", 366, 366),  # 365 days are no silence yet
    change(9, "TRX6", 800, 800),
]
CURRENT = {("TRX1", 2), ("TRX3", 3), ("TRX5", 6), ("TRX6", 9)}
SILENCES = {("TRX1", 2, None), ("TRX3", 3, None), ("TRX6", 8, START + 800 * DAY)}


@pytest.fixture(scope="module")
def updates(spark):
    return spark.createDataFrame(DELIVERIES, SCHEMA)


def test_only_first_deliveries_are_applied(spark, updates):
    exported = spark.createDataFrame([("TRX1", "2020-01-22", "old"), ("TRX3", "2020-01-06", "old"), ("TRX4", "2020-01-10", "old"), ("TRX9", None, "old")],
                                     "trial_id string, day string, study_status string")
    empty = [F.lit(None).cast("string").alias(f) for f in feed.FEED_FIELDS if f != "study_status"]
    exported = exported.select("trial_id", parse_date("day").alias("as_of"), "study_status", *empty)
    got = feed.apply_changes(exported, feed.winning_changes(feed.first_deliveries(updates)))
    # The change to TRX1 is a day older than its export, the deletion of TRX4 too; that of TRX3 has the same day.
    assert {(r.trial_id, r.source, r.study_status) for r in got.collect()} == {
        ("TRX1", "export", "old"), ("TRX3", "feed", "COMPLETED"), ("TRX4", "export", "old"), ("TRX5", "feed", "RECRUITING"),
        ("TRX6", "feed", "COMPLETED"), ("TRX9", "export", "old")}
