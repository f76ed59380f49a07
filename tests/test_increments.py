"""Jobs whose input arrives in parts or in odd order give what they give at once."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablescope.functions.text import parse_count
from tablescope.operators.quantiles import exact_quantiles
from tablescope.plans import feed
from tablescope.plans.history import overtaken_files
from tablescope.plans.quality import row_checks
from tablescope.sources import registry
from tablescope.sources.tables import EXPORT_FIELDS, registry_lines, trial_updates
from tablescope.storage import stored
from tablescope.streaming import ingest


@pytest.mark.parametrize("order", [(0, 1), (1, 0), (0, 1, 0)])
def test_feed_in_parts_equals_feed_at_once(spark, odd, order):
    updates = trial_updates(spark, odd)
    kept = updates.where("false")
    for part in order:
        some = updates.where(F.pmod(F.xxhash64("update_id", "received_at"), F.lit(2)) == part)
        kept = stored(feed.first_deliveries(kept.unionByName(some)), "test")
    got = feed.apply_changes(feed.exported_trials(spark, odd), feed.winning_changes(kept))
    want = feed.apply_trial_updates(spark, odd)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingest_waits_for_lines_that_land_late(spark, sf01, tmp_path):
    lines = registry_lines(spark, sf01)
    landed = [lines.where("false")]
    for _ in range(2):  # the second run finds the lines, and no new manifest row
        ingest.run_ingest(spark, ingest.read_manifest_stream(spark, sf01), lambda: landed[0], str(tmp_path))
        if landed[0] is not lines:
            assert ingest.ingested_records(spark, str(tmp_path)).count() == 0
        landed[0] = lines
    got = ingest.ingested_records(spark, str(tmp_path)).select("export_id", *EXPORT_FIELDS)
    want = registry.load_registry_export(spark, sf01).select("export_id", *EXPORT_FIELDS)
    assert want.count() and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_file_received_before_its_export_overtakes_others(spark):
    day = lambda d: datetime(2024, 1, d)
    files = spark.createDataFrame([(1, day(1), day(3)), (2, day(9), day(2)), (3, day(10), day(12))], "export_id long, exported_at timestamp, received_at timestamp")
    assert [(r.export_id, r.overtaken_by) for r in overtaken_files(files).collect()] == [(1, 1)]


def test_a_final_newline_is_no_part_of_a_number_or_id(spark):
    row = {"nct_number": "TRX00000001\n", "export_id": 1, "row_no": 1, "enrollment": "45\n", "start_date": None, "completion_date": None}
    df = spark.createDataFrame([row], "nct_number string, export_id long, row_no long, enrollment string, start_date string, completion_date string")
    assert {r.check_name for r in row_checks(df).collect()} == {"bad_id", "bad_enrollment"}
    assert df.select(parse_count("enrollment")).first()[0] is None


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_exact_quantiles_do_not_depend_on_exchange_reuse(spark, reuse):
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        values = spark.range(20_000).select((F.col("id") * 7919 % 20_000).alias("v"))
        assert tuple(exact_quantiles(values, "v", [0.25, 0.5, 0.75]).first()) == (20_000, 4999, 9999, 14_999)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_publishing_twice_gives_the_same_tables(spark, odd, tmp_path):
    from tablescope.plans import publish, quality
    from tablescope.sources import registry
    from tablescope.sources.tables import trial_exports

    def contents():
        names = [*publish.PUBLISHED, "valid_codes", "invalid_codes"]
        found = {name: sorted(map(str, spark.read.parquet(f"{tmp_path}/{name}").collect())) for name in names}
        found["text"] = sorted(map(str, registry.read_load(spark, f"{tmp_path}/text_exports", "records").collect()))
        return found

    publish.publish(spark, odd, str(tmp_path))
    first = contents()
    publish.publish(spark, odd, str(tmp_path))
    assert contents() == first and first["text"]
    bad = {(r.export_id, r.row_no) for r in quality.invalid_code_quarantine(spark, odd).collect()}
    rows = [str(r) for r in trial_exports(spark, odd).collect() if (r.export_id, r.row_no) not in bad]
    assert bad and first["valid_codes"] == sorted(rows)
