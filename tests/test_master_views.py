"""The typed trials table, the SQL views, and small cases of the jobs that compare spellings and ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablescope.plans import master, trials, views
from tablescope.sources.tables import EXPORT_FIELDS, export_files, trial_exports
from tests.oracle import assert_same


def write_exports(spark, folder, rows: list[dict]) -> str:
    """Made-up export records; fields not given are NULL."""
    names = ["export_id", "row_no", *EXPORT_FIELDS]
    schema = "export_id long, row_no long, " + ", ".join(f"{name} string" for name in EXPORT_FIELDS)
    values = [tuple({"export_id": 1, "row_no": i, **row}.get(name) for name in names) for i, row in enumerate(rows, 1)]
    spark.createDataFrame(values, schema).write.parquet(f"{folder}/trial_exports.parquet")
    return str(folder)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_master_of_parsed_exports_matches_reference_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = master.build_master(trial_exports(spark, base), export_files(spark, base)).trials
    assert found.where("conditions IS NULL").count() == 0
    assert_same(found.withColumn("conditions", F.array_join("conditions", "|")), base, master.PARSED_MASTER_SQL)


def test_master_counts_versions_without_id_and_ignores_order(spark, sf001, odd):
    records, files = trial_exports(spark, odd), export_files(spark, odd)
    nameless = records.limit(3).withColumn("nct_number", F.lit(" "))
    result = master.build_master(records.unionByName(nameless).orderBy(F.desc("export_id")), files)
    assert result.unidentified.agg(F.sum("versions")).first()[0] == nameless.select("export_id", "row_no").distinct().count()
    assert {str(r) for r in result.trials.collect()} == {str(r) for r in master.build_master(records, files).trials.collect()}
    both = master.trials_master_table(spark, sf001)
    assert both.count() == both.select("trial_id").distinct().count() > 0


def test_views_answer_in_sql_and_spare_other_views(spark, sf001, sf01):
    spark.range(3).createOrReplaceTempView("trials")
    try:
        assert_same(views.trial_sql_views(spark, sf01), sf01, views.TRIAL_SQL_VIEWS_SQL)
        assert spark.table("trials").count() == 3
        with pytest.raises(ValueError):
            views.register_views(spark, sf01, prefix="")
    finally:
        spark.catalog.dropTempView("trials")
    first = views.register_views(spark, sf01, prefix="mine_")
    assert views.register_views(spark, sf001, prefix="mine_") == first
    assert spark.sql("SELECT count(*) FROM mine_trials").first()[0] == trial_exports(spark, sf001).count()


def test_spellings_differ_in_any_white_space_and_case(spark, tmp_path):
    base = write_exports(spark, tmp_path, [{"conditions": c} for c in ("Lung\u00a0Cancer|lung  cancer", "lung  cancer|\u00a0| ", "LUNG\ncancer\u2003|lung-cancer", None, "")])
    got = {r.condition: (r.occurrences, r.normalised_condition) for r in trials.condition_term_normalisation(spark, base).collect()}
    assert got == {"Lung\u00a0Cancer": (1, "lung  cancer"), "lung  cancer": (2, "lung  cancer"), "LUNG\ncancer\u2003": (1, "lung  cancer"),
                   "lung-cancer": (1, "lung-cancer")}


def test_malformed_ids_are_resolved_only_if_one_trial_fits(spark, tmp_path):
    ids = ["TRX00000001", "TRX00000012", "TRX0000000", "TRX000000", "TRX9", None, "trx00000001 ", "TRX00000001\n"]
    base = write_exports(spark, tmp_path, [{"nct_number": i, "study_title": "t", "sponsor": "s"} for i in ids])
    got = {r.nct_number: (r.candidates, r.resolved_trial_id) for r in trials.resolve_malformed_trial_ids(spark, base).collect()}
    assert got == {"TRX0000000": (1, "TRX00000001"), "TRX000000": (2, None), "TRX9": (0, None), None: (0, None), "TRX00000001\n": (0, None)}


def test_outliers_are_found_in_the_group_without_type(spark, tmp_path):
    rows = [{"enrollment": str(n), "study_type": kind} for kind in (None, "") for n in (10, 10, 11, 12, 12, 18, 19)]
    base = write_exports(spark, tmp_path, [*rows, {"enrollment": "many"}])
    got = trials.enrollment_outliers(spark, base).collect()
    # Quartiles 10 and 18: the bounds are -14 and 42.
    assert got == []
    base = write_exports(spark, tmp_path / "more", [*rows[:7], {"enrollment": "43"}, {"enrollment": "1000"}])
    assert [(r.enrollment, r.q25, r.q75) for r in trials.enrollment_outliers(spark, base).collect()] == [(1000, 11, 19)]
