"""A backlog of many small files costs a stream job one batch, not one for each file."""

from __future__ import annotations

import os

import pytest

from tablescope.sources.tables import export_files, registry_lines
from tablescope.streaming import ingest


def _batches(state: str) -> int:
    return len([name for name in os.listdir(f"{state}/checkpoint/commits") if name.isdigit()])


def test_manifest_backlog_is_one_batch(spark, sf01, tmp_path):
    export_files(spark, sf01).repartition(4).write.parquet(str(tmp_path / "export_files.parquet"))
    registry_lines(spark, sf01).write.parquet(str(tmp_path / "registry_lines.parquet"))
    state = str(tmp_path / "state")
    found = ingest.stream_export_ingest(spark, str(tmp_path), state_dir=state)
    assert found.count() == ingest.stream_export_ingest(spark, sf01).count() > 0
    assert _batches(state) == 1
