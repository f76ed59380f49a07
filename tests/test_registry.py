"""The text-export loader against a plain sequential CSV reading of each file."""

from __future__ import annotations

import csv
import os
import random

import duckdb
import pytest

from tablescope.sources import registry
from tablescope.sources.tables import EXPORT_FIELDS, EXPORT_HEADER


def reference_parse(lines: list[str]):
    """Records of one file as Python's ``csv`` reads them: ``(first_line_no, fields)``, or ``"unclosed"`` for fields."""
    text = [ln.removesuffix("\r") for ln in lines]
    text[:1] = [ln.removeprefix("\ufeff") for ln in text[:1]]
    reader = csv.reader(ln + "\n" for ln in text)
    out, start = [], 1
    for fields in reader:
        if fields:
            out.append((start, [f or None for f in fields]))
        start = reader.line_num + 1
    # A strict reader fails where the file ends inside quotes; the last record is then the open one.
    if out and _left_open(text[out[-1][0] - 1:]):
        out[-1] = (out[-1][0], "unclosed")
    return out


def _left_open(record: list[str]) -> bool:
    closed_by_quote = list(csv.reader([ln + "\n" for ln in record] + ['"\n', "x\n"]))
    return len(closed_by_quote) == 2 and closed_by_quote[0][-1].endswith("\n") and closed_by_quote[1] == ["x"]


def expected(base: str):
    con = duckdb.connect()
    files = con.execute(f"SELECT export_id FROM '{base}/export_files.parquet' WHERE landing = 'text'").fetchall()
    accepted, quarantined, counts = {}, set(), {}
    for (eid,) in files:
        lines = [r[0] for r in con.execute(
            f"SELECT line FROM '{base}/registry_lines.parquet' WHERE export_id = {eid} ORDER BY line_no").fetchall()]
        recs = reference_parse(lines)
        counts[eid] = max(len(recs) - 1, 0)
        if not recs or recs[0][1] in (None, "unclosed") or recs[0][1] != EXPORT_HEADER:
            continue
        for idx, (start, fields) in enumerate(recs[1:], start=1):
            if fields in (None, "unclosed") or len(fields) != len(EXPORT_FIELDS):
                quarantined.add((eid, idx, start))
            else:
                accepted[(eid, idx)] = tuple(fields)
    return accepted, quarantined, counts


@pytest.mark.parametrize("folder", ["sf01", "odd", "sf001"])
def test_loader_matches_sequential_reading(spark, request, folder):
    base = request.getfixturevalue(folder)
    result = registry.load(
        spark.read.parquet(os.path.join(base, "registry_lines.parquet")),
        spark.read.parquet(os.path.join(base, "export_files.parquet")),
    )
    want_ok, want_bad, _ = expected(base)
    got_ok = {(r[0], r[1]): tuple(r[2:]) for r in result.records.collect()}
    got_bad = {(r.export_id, r.record_no, r.first_line_no) for r in result.quarantine.collect()}
    assert got_ok == want_ok
    assert got_bad == want_bad
    assert result.records.columns == ["export_id", "record_no", *EXPORT_FIELDS]


def test_small_blocks_give_same_records(spark, sf01, monkeypatch):
    from tablescope.operators import ordered

    base = sf01
    lines = spark.read.parquet(os.path.join(base, "registry_lines.parquet"))
    files = spark.read.parquet(os.path.join(base, "export_files.parquet"))
    full = {tuple(r) for r in registry.load(lines, files).records.collect()}
    monkeypatch.setattr(ordered, "DEFAULT_BLOCK", 7)
    monkeypatch.setattr(ordered.running_sum, "__defaults__", (True, 7))
    monkeypatch.setattr(ordered.running_max, "__defaults__", (True, 7))
    small = {tuple(r) for r in registry.load(lines, files).records.collect()}
    assert full == small


def test_quoting_edge_cases(spark):
    header = ",".join(EXPORT_HEADER)
    rest = "," * (len(EXPORT_FIELDS) - 2)
    # Made-up export lines exercising quoting: a BOM, CRLF endings, an embedded newline,
    # doubled quotes, an empty line, a short record and an unclosed quote at the end.
    lines = [
        "﻿" + header + "\r",
        'TRX00000001,"Title, with comma"' + rest + "\r",
        'TRX00000002,"Line one' + "\r",
        'line two ""quoted"""' + rest + "\r",
        "",
        "TRX00000003,short",
        'TRX00000004,"never closed' + rest,
    ]
    df = spark.createDataFrame([(9, i + 1, ln) for i, ln in enumerate(lines)], "export_id long, line_no long, line string")
    files = spark.createDataFrame([(9, "text")], "export_id long, landing string")
    result = registry.load(df, files)
    ok = {r.record_no: r for r in result.records.collect()}
    assert set(ok) == {1, 2}
    assert ok[1].study_title == "Title, with comma"
    assert ok[2].study_title == 'Line one\nline two "quoted"'
    assert ok[1].acronym is None
    bad = {(r.record_no, r.first_line_no, r.reason) for r in result.quarantine.collect()}
    assert bad == {(3, 6, "2 fields"), (4, 7, "unclosed quote at end of file")}
    assert result.rejected_files.count() == 0


def _load(spark, files: dict[int, list[str]]):
    rows = [(eid, i + 1, ln) for eid, lines in files.items() for i, ln in enumerate(lines)]
    df = spark.createDataFrame(rows, "export_id long, line_no long, line string")
    return registry.load(df, spark.createDataFrame([(eid, "text") for eid in files], "export_id long, landing string"))


def test_quotes_inside_bare_fields_are_text(spark):
    # Made-up lines: random mixes of quotes, commas and letters, each file read by the csv module too.
    rng = random.Random(5)
    header = ",".join(EXPORT_HEADER)
    files = {}
    for eid in range(60):
        lines = ["".join(rng.choice('"",,ab') for _ in range(rng.randrange(9))) for _ in range(12)]
        files[eid] = [header, 'TRX00000001,The "big" trial,5" pipe' + "," * 15, *lines]
    result = _load(spark, files)
    ok = {(r[0], r[1]): list(r[2:]) for r in result.records.collect()}
    bad = {(r.export_id, r.record_no, r.first_line_no, r.reason) for r in result.quarantine.collect()}
    want = set()
    for eid, lines in files.items():
        assert ok.pop((eid, 1))[:3] == ["TRX00000001", 'The "big" trial', '5" pipe']
        for no, (start, fields) in enumerate(reference_parse(lines)[2:], start=2):
            want.add((eid, no, start, "unclosed quote at end of file" if fields == "unclosed" else f"{len(fields)} fields"))
    assert not ok and bad == want


def test_loading_a_corrected_file_replaces_what_it_left(spark, tmp_path):
    header, row = ",".join(EXPORT_HEADER), "TRX00000001" + "," * 17
    registry.write_load(_load(spark, {1: [header, row, "short"], 2: ["other header", row], 3: [header, "short"]}), str(tmp_path))
    assert registry.read_load(spark, str(tmp_path), "rejected_files").first().reason == "header mismatch"
    registry.write_load(_load(spark, {1: [header, row, row], 2: [header, row]}), str(tmp_path))
    records = registry.read_load(spark, str(tmp_path), "records")
    assert sorted((r.export_id, r.record_no) for r in records.collect()) == [(1, 1), (1, 2), (2, 1)]
    assert [r.export_id for r in registry.read_load(spark, str(tmp_path), "quarantine").collect()] == [3]
    assert registry.read_load(spark, str(tmp_path), "rejected_files").count() == 0


def test_csv_files_become_tables(spark, tmp_path):
    from tablescope.plans import history, trials
    from tablescope.sources import csv_files

    # Made-up files: a quoted comma, line breaks of both kinds, doubled and bare quotes, a byte order mark,
    # another header and a record cut off.
    empty = "," * 16
    header = ",".join(EXPORT_HEADER)
    lines = ['TRX00000001,"A, ""b""\r\nc"' + empty, "", 'TRX00000002,The "big" trial' + empty, 'TRX00000003,"cut', "off"]
    texts = {"a": "\ufeff" + "\r\n".join([header, *lines]), "b": "\n".join([header, *lines[:3]]), "c": "NCT Number\nTRX00000004"}
    (tmp_path / "in").mkdir()
    for name, text in texts.items():
        (tmp_path / "in" / f"{name}.csv").write_bytes(text.encode())
    tables = str(tmp_path / "tables")
    csv_files.import_csv(spark, str(tmp_path / "in"), tables)
    got = [(r.row_no, r.nct_number, r.study_title) for r in trials.trial_exports(spark, tables).collect()]
    assert sorted(got) == [(1, "TRX00000001", 'A, "b"\r\nc')] * 2 + [(2, "TRX00000002", 'The "big" trial')] * 2
    assert history.current_trials_merge(spark, tables).count() == 2
    bad = spark.read.parquet(f"{tables}/quarantined_records.parquet").collect()
    assert [(r.record_no, r.file[-5:], r.reason) for r in bad] == [(3, "a.csv", "unclosed quote at end of file")]
    rejected = spark.read.parquet(f"{tables}/rejected_files.parquet").collect()
    assert {(r.file[-5:], r.reason) for r in rejected} == {("c.csv", "header mismatch")}


def test_lines_keep_their_order_when_a_file_is_read_in_parts(spark, tmp_path):
    from tablescope.sources import csv_files

    lines = [str(i) * (i % 4) for i in range(3000)]
    (tmp_path / "lines.txt").write_text("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "501")
    try:
        got = csv_files.read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len({r.line_no for r in got}) == len(got)
    assert [r.line for r in sorted(got, key=lambda r: r.line_no)] == lines and min(r.line_no for r in got) == 1


def test_quotes_that_span_parts_of_a_file_are_followed(spark, tmp_path):
    from tablescope.sources import csv_files

    # Made-up lines: random mixes of quotes, commas and letters, in files that are read in many parts.
    rng = random.Random(8)
    header = ",".join(EXPORT_HEADER)
    files = {}
    for eid in range(12):
        lines = [header, *["".join(rng.choice('"",,abc') for _ in range(rng.randrange(12))) for _ in range(40)]]
        files[f"{eid:02}.csv"] = lines
        (tmp_path / f"{eid:02}.csv").write_bytes("\n".join(lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "67")
    try:
        result, names = csv_files.load_csv(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {(r.file[-6:], r.record_no, r.reason) for r in result.quarantine.join(names, "export_id").collect()}
    want = {(name, no, "unclosed quote at end of file" if fields == "unclosed" else f"{len(fields)} fields")
            for name, lines in files.items() for no, (_, fields) in enumerate(reference_parse(lines)[1:], start=1)}
    assert got == want and result.records.count() == 0
    # Lines stay where they were read: nothing orders or joins them by shuffling.
    plan = result.records._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan
