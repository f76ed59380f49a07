"""Streaming, network, model, line-level and end-to-end jobs."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tablescope.plans import analysis_run, imputer, network
from tablescope.sources import lines
from tablescope.streaming import ingest
from tests.oracle import assert_same, duck


def _split_feed(spark, base, parts):
    """Copy the feed into ``parts`` files in arrival order, as it would land over time."""
    folder = tempfile.mkdtemp(prefix="feed-")
    feed = spark.read.parquet(os.path.join(base, "trial_updates.parquet"))
    ordered = feed.withColumn("part", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy("received_at", "update_id")))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(folder, f"part{i}")
        ordered.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(p)
        paths.append(p)
    return folder, paths, feed.schema


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_stream_export_ingest_equals_batch_load(spark, request, folder):
    from tablescope.sources import registry

    base = request.getfixturevalue(folder)
    streamed = {tuple(r) for r in ingest.stream_export_ingest(spark, base).collect()}
    batch = {tuple(r) for r in registry.load_registry_export(spark, base).collect()}
    assert streamed == batch and len(batch) > 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_components_match_recursive_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(network.sponsor_collaboration_components(spark, base), base, network.SPONSOR_COLLABORATION_COMPONENTS_SQL)


def test_components_small_graph(spark):
    from tablescope.operators.components import connected_components

    # A long path needs several rounds; an isolated node stays alone.
    edges = spark.createDataFrame([(f"n{i:02d}", f"n{i + 1:02d}") for i in range(30)] + [("x", "y")], "src string, dst string")
    nodes = spark.createDataFrame([("lonely",)], "node string")
    got = {r.node: r.component for r in connected_components(edges, nodes).collect()}
    assert all(got[f"n{i:02d}"] == "n00" for i in range(31))
    assert got["x"] == got["y"] == "x" and got["lonely"] == "lonely"


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_imputer_accuracy_and_predictions(spark, request, folder):
    base = request.getfixturevalue(folder)
    ex = spark.read.parquet(os.path.join(base, "trial_exports.parquet"))
    codes = spark.read.parquet(os.path.join(base, "code_lists.parquet"))
    result = imputer.fit_and_predict(ex, codes)
    acc = result.holdout_accuracy.collect()[0]
    assert acc.held_out_rows > 0 and acc.accuracy >= 0.9
    preds = result.predictions
    allowed = {r.code for r in codes.where("field = 'study_type'").collect()}
    got = preds.collect()
    assert {r.predicted_study_type for r in got} <= allowed
    want = duck(base, """SELECT count(*) FROM (SELECT DISTINCT export_id, row_no FROM trial_exports
        WHERE study_type IS NULL OR study_type NOT IN (SELECT code FROM code_lists WHERE field = 'study_type'))""").iloc[0, 0]
    assert len(got) == want == len({(r.export_id, r.row_no) for r in got})


@pytest.mark.parametrize("job,sql", [(lines.raw_line_head, lines.RAW_LINE_HEAD_SQL), (lines.line_layout_profile, lines.LINE_LAYOUT_PROFILE_SQL)])
def test_line_checks(spark, sf01, job, sql):
    assert_same(job(spark, sf01), sf01, sql)


def test_manifest_check(spark, sf01):
    from tests.test_registry import expected

    _, _, counts = expected(sf01)
    rows = {r.export_id: r for r in lines.export_manifest_check(spark, sf01).collect()}
    parsed = dict(duck(sf01, "SELECT export_id, count(*) FROM trial_exports GROUP BY 1").itertuples(index=False, name=None))
    files = duck(sf01, "SELECT export_id, landing, declared_rows FROM export_files")
    for eid, landing, declared in files.itertuples(index=False, name=None):
        actual = counts.get(eid, 0) if landing == "text" else parsed.get(eid, 0)
        assert rows[eid].actual_rows == actual
        declared = None if declared != declared else int(declared)
        assert rows[eid].status == ("undeclared" if declared is None else "ok" if declared == actual else "mismatch")


def test_infer_export_types(spark, sf01):
    got = {r.column_name: r.inferred_type for r in lines.infer_export_types(spark, sf01).collect()}
    assert got["nct_number"] == "string" and got["study_title"] == "string"
    assert len(got) == 18


def test_analysis_run_reports_all_answers(spark, sf01):
    from tablescope.plans import trials

    out = {(r.step, r.item): r.value for r in analysis_run.trial_analysis_run(spark, sf01).collect()}
    assert out[("profile", "columns")] == 20
    assert out[("answer 4", "contributed_rows")] >= trials.diabetes_trial_count(spark, sf01).first()[0]
    assert {step for step, _ in out} == {"profile", "missing", "audit", "answer 1", "answer 2", "answer 3", "answer 4"}


def test_answers_equal_the_single_queries(spark, sf01):
    from tablescope.plans import trials
    from tablescope.sources.tables import trial_exports

    found = analysis_run.answers(trial_exports(spark, sf01)).orderBy("question", "position").collect()
    for question, job in enumerate((trials.study_type_frequency, trials.top_conditions, None, trials.diabetes_trials_by_year), 1):
        if job:
            want = [(str(r[0]), float(r[1])) for r in job(spark, sf01).collect()]
            assert [(r.item, r.value) for r in found if r.question == question] == want
    assert [r.value for r in found if r.question == 3] == [trials.mean_trial_duration(spark, sf01).first()[0]]
    counts = {r.question: r.contributed_rows for r in found}
    singles = (trials.study_type_coverage, trials.condition_term_count, trials.duration_coverage, trials.diabetes_trial_count)
    assert counts == {i: job(spark, sf01).first()[0] for i, job in enumerate(singles, 1)}
