"""Registry exports delivered as CSV files, read by Spark and landed as the tables that the jobs take.

Spark reads a large file in several parts, each in one task and in order.  So a task can say of each line of its
part whether it starts inside a quoted field and how many records began before it, once for a part that starts
outside quotes and once for one that starts inside.  Which of the two holds follows from the parts before, of which
only a summary is needed.  The lines themselves are never shuffled, but for records of several lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.sources import registry
from tablescope.sources.tables import EXPORT_FIELDS, table_path
from tablescope.storage import stored


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a path that are not empty, numbered from 1 by time and name: ``export_id, file, modified``."""
    found = spark.read.format("binaryFile").load(path)
    found = found.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("modified"))
    by_time = Window.orderBy("modified", "file")  # one row a file
    return found.select(F.row_number().over(by_time).cast("bigint").alias("export_id"), "file", "modified")


def _starts_inside(outside: np.ndarray, inside: np.ndarray, before: bool) -> np.ndarray:
    """Whether each line starts inside quotes, and at the end whether the last one ends there.

    ``outside`` and ``inside`` say where a line ends that starts there, ``before`` where the first one starts.
    """
    swaps = np.append(0, np.cumsum(outside & ~inside))
    # The last line before each that ends alike wherever it starts, counted from 1.
    setter = np.maximum.accumulate(np.append(0, np.where(outside == inside, np.arange(1, len(outside) + 1), 0)))
    return np.append(before, outside)[setter] ^ ((swaps - swaps[setter]) % 2 == 1)


def _place_lines(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """The place of each line in its part of a file, where it starts and the records begun before it, for both starts of the part."""
    part, place, state, begun = None, 0, [False, True], [0, 0]
    for columns in batches:
        parts, outside, inside, blank = (x.to_numpy(zero_copy_only=False) for x in columns)
        n = len(parts)
        places, starts, counts = np.zeros(n, np.int64), np.zeros((2, n), bool), np.zeros((2, n), np.int64)
        cuts = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1), n] if n else []
        for x, y in zip(cuts, cuts[1:]):
            if parts[x] != part:
                part, place, state, begun = parts[x], 0, [False, True], [0, 0]
            places[x:y] = np.arange(place, place + y - x)
            place += y - x
            for k in (0, 1):
                inner = _starts_inside(outside[x:y], inside[x:y], state[k])
                first = np.append(begun[k], ~inner[:-1] & ~blank[x:y]).cumsum()
                starts[k, x:y], counts[k, x:y] = inner[:-1], first[:-1]
                state[k], begun[k] = bool(inner[-1]), int(first[-1])
        yield pa.StructArray.from_arrays([pa.array(x) for x in (places, *starts, *counts)], ["place", "in_0", "in_1", "begun_0", "begun_1"])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The physical lines of text files: ``file, line_no, line`` and what :func:`csv_records` needs to know of them.

    ``line_no`` starts at 1 and rises, with gaps: it is the byte at which the line's part of the file starts plus
    its place in the part.  Spark drops a byte order mark at the start of a file.
    """
    meta = {"file": "file_path", "start": "file_block_start"}
    lines = spark.read.text(path, lineSep="\n").select(
        *[F.col(f"_metadata.{field}").alias(name) for name, field in meta.items()], F.col("value").alias("line"))
    lines = lines.withColumns(registry.line_ends("line"))
    blank = registry.without_cr("line") == F.lit("")
    place = F.arrow_udf(_place_lines, "struct<place: long, in_0: boolean, in_1: boolean, begun_0: long, begun_1: long>")
    lines = lines.withColumn("at", place(F.xxhash64(*meta), "from_outside", "from_inside", blank))
    lines = stored(lines.select("*", "at.*").drop("at"), "csv_lines")
    # The line that begins exactly where a later part starts belongs to the part before.
    later = F.when(F.col("start") > 0, 1).otherwise(0)
    return lines.withColumn("line_no", F.col("start") + later + F.col("place") + 1)


def _file_parts(lines: DataFrame) -> DataFrame:
    """For each part of a file whether it starts inside quotes and how many records began before it.

    ``open_index`` is the record that is still inside quotes when the file ends, if there is one.
    """
    ends = lambda k: F.when(F.col(f"in_{k}"), F.col("from_inside")).otherwise(F.col("from_outside"))
    begins = lambda k: (~F.col(f"in_{k}") & (registry.without_cr("line") != F.lit(""))).cast("long")
    last = F.max(F.struct("place", *[x.alias(f"{name}_{k}") for k in (0, 1) for name, x in
                                    (("end", ends(k)), ("n", F.col(f"begun_{k}") + begins(k)))])).alias("last")
    parts = lines.groupBy("file", "start").agg(last).select("file", "start", "last.*")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)  # one row a part
    parts = parts.withColumn("swaps", F.coalesce(F.sum((F.col("end_0") & ~F.col("end_1")).cast("int")).over(before), F.lit(0)))
    setter = F.when(F.col("end_0") == F.col("end_1"), F.col("end_0").cast("int") + F.col("swaps"))
    parts = parts.withColumn("setter", setter)
    parts = parts.withColumn("inside", (F.coalesce(F.last("setter", ignorenulls=True).over(before), F.lit(0)) + F.col("swaps")) % 2 == 1)
    parts = parts.withColumn("n", F.when(F.col("inside"), F.col("n_1")).otherwise(F.col("n_0")))
    parts = parts.withColumn("earlier", F.coalesce(F.sum("n").over(before), F.lit(0)))
    whole = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    still_open = F.last(F.when(F.col("inside"), F.col("end_1")).otherwise(F.col("end_0"))).over(whole)
    return parts.select("file", "start", "inside", "earlier", F.when(still_open, F.sum("n").over(whole) - 1).alias("open_index"))


def csv_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The CSV records of :func:`read_lines`, in the form of :func:`tablescope.sources.registry.records`.

    Line breaks inside quoted fields stay as they are.
    """
    # Stored: few rows, whose size Spark then knows, so that it need not shuffle the lines to join them.
    parts = stored(_file_parts(lines).join(files.select("file", "export_id"), "file"), "csv_parts")
    pick = lambda name: F.when(F.col("inside"), F.col(f"{name}_1")).otherwise(F.col(f"{name}_0"))
    d = lines.join(parts, ["file", "start"]).withColumns({"in_start": pick("in"), "begun": F.col("earlier") + pick("begun")})
    d = d.withColumn("in_end", F.when(F.col("in_start"), F.col("from_inside")).otherwise(F.col("from_outside")))
    text = F.when(F.col("in_end"), F.col("line")).otherwise(registry.without_cr("line"))
    # A line that starts inside quotes belongs to the record that began last.
    index = F.col("begun") - F.col("in_start").cast("int")
    d = d.select("export_id", "line_no", index.alias("record_index"), text.alias("text"), "in_start", "in_end", "open_index")
    one_line = ~F.col("in_start") & ~F.col("in_end")
    left_open = F.coalesce(F.col("record_index") == F.col("open_index"), F.lit(False))
    whole = d.where(~F.col("in_start") & (F.col("text") != F.lit("")) & (one_line | left_open)).select(
        "export_id", F.col("line_no").alias("start_line"), "record_index", "text", (~left_open).alias("closed"))
    joined = d.where(~one_line & ~left_open).groupBy("export_id", "record_index").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("parts"))
    joined = joined.select("export_id", F.col("parts")[0]["line_no"].alias("start_line"), "record_index",
                           F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("text"), F.lit(True).alias("closed"))
    return whole.unionByName(joined)


def load_csv(spark: SparkSession, path: str) -> tuple[registry.RegistryLoad, DataFrame]:
    """The records of CSV files, what was quarantined or rejected, and the list of files.

    Files may start with a byte order mark and end their lines with LF or CRLF; line breaks inside quoted
    fields stay as they are.
    """
    files = stored(read_files(spark, path), "csv_files")
    return registry.judge_records(csv_records(read_lines(spark, path), files), files.select("export_id")), files


def import_csv(spark: SparkSession, path: str, base: str) -> None:
    """Writes CSV exports into the folder ``base`` as the tables ``trial_exports`` and ``export_files``.

    A file counts as exported and received when it was last modified.  Broken records go to the table
    ``quarantined_records``, files without the export header to ``rejected_files``.  Existing tables are not
    overwritten.
    """
    result, files = load_csv(spark, path)
    records = result.records.withColumnRenamed("record_no", "row_no").select("nct_number", "export_id", "row_no", *EXPORT_FIELDS[1:])
    manifest = files.select("export_id", F.col("file").alias("file_name"), F.col("modified").alias("exported_at"),
                            F.col("modified").alias("received_at"), F.lit("parsed").alias("landing"),
                            F.lit(None).cast("bigint").alias("declared_rows"))
    names = files.select("export_id", "file")
    tables = {"trial_exports": records, "export_files": manifest, "quarantined_records": result.quarantine.join(names, "export_id"),
              "rejected_files": result.rejected_files.join(names, "export_id")}
    for name, table in tables.items():
        table.write.parquet(table_path(base, name))
