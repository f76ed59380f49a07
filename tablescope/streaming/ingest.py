"""Ingest export files that land as text, as a stream, into the all-string trials table.

The manifest (``export_files``) is read as a stream, in the order files arrive; a file
whose lines have not landed with its manifest row waits for them.  Each micro-batch joins its manifest rows to the landed lines, parses
them with the batch loader (:func:`tablescope.sources.registry.load`) and writes
records, quarantined records and rejected files into tables partitioned by
``export_id``, overwriting those files' partitions.  The checkpoint records which
manifest rows are done; a batch replayed after a stop rewrites its files'
partitions, so nothing is lost and nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.sources import registry
from tablescope.sources.tables import EXPORT_FIELDS, registry_lines, table_path
from tablescope.storage import new_run_dir, stored
from tablescope.streaming.feed_stream import read_table_stream


def read_manifest_stream(spark: SparkSession, base: str, files_per_batch: int | None = 1) -> DataFrame:
    """The export manifest as a stream of new files."""
    return read_table_stream(spark, base, "export_files", files_per_batch)


def run_ingest(spark: SparkSession, manifest: DataFrame, read_lines: Callable[[], DataFrame], out_dir: str):
    """Run the ingest stream to the end of its input; return the finished query.

    ``read_lines`` lists the landed lines anew for each batch.  A file whose lines are still absent waits
    in the folder ``waiting`` of ``out_dir`` and is tried again at the end of each run.
    """

    def load_files(files: DataFrame, waiting: str) -> None:
        lines = read_lines().join(files, "export_id", "left_semi")
        landed = files.join(lines.select("export_id").distinct(), "export_id", "left_semi").withColumn("landing", F.lit("text"))
        landed = stored(landed, "ingest")
        registry.write_load(registry.load(lines, landed), out_dir)
        files.join(landed, "export_id", "left_anti").write.mode("overwrite").parquet(f"{out_dir}/waiting/{waiting}")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        load_files(batch.where(F.col("landing") == F.lit("text")).select("export_id").distinct(), f"batch={batch_id}")

    query = (
        manifest.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        held = spark.read.schema("export_id long").option("recursiveFileLookup", True).parquet(f"{out_dir}/waiting")
    except AnalysisException:  # no batch has run yet
        return query
    done = ingested_records(spark, out_dir).select("export_id")
    held = stored(held.distinct().join(done, "export_id", "left_anti"), "ingest")
    if held.limit(1).count():
        load_files(held, "last")
    return query


def ingested_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The all-string trials table written by the ingest stream."""
    try:
        return registry.read_load(spark, out_dir, "records").select("export_id", "record_no", *EXPORT_FIELDS)
    except AnalysisException:  # nothing has been loaded yet
        return spark.createDataFrame([], "export_id long, record_no long, " + ", ".join(f"{c} string" for c in EXPORT_FIELDS))


def stream_export_ingest(spark: SparkSession, base: str, state_dir: str | None = None) -> DataFrame:
    """Records of the text-landed export files, ingested as a stream.

    With ``state_dir``, a later call with the same folder goes on where this one stopped.
    """
    out_dir = state_dir or new_run_dir(spark, "stream_export_ingest")
    run_ingest(spark, read_manifest_stream(spark, base, files_per_batch=None), lambda: registry_lines(spark, base), out_dir)
    return ingested_records(spark, out_dir)
