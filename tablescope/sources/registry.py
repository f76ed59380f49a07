"""Export files that landed as text lines, parsed into CSV records on Spark.

The lines of a file are never gathered in one place.  A quote opens a field only at the
field's start; elsewhere in a bare field it is text.  So each line is read twice, as if it
began outside and inside a quoted field, and the two end states say what the line does:
it leaves the state alone, swaps it, or sets it.  The state before a line follows from the
last line that set it and the number of swaps since, which are a running maximum and a
running sum along the line numbers, computed block-wise (:mod:`tablescope.operators.ordered`).
Then:

* a line outside quotes that is not empty starts a record; an empty line outside
  quotes belongs to no record; a line inside quotes continues the record before it;
* a record that starts and ends on one line (nearly all of them) is used as is;
  only lines of multi-line records are grouped, by their record's first line;
* of a record that is still inside quotes when its file ends, only the first line is kept;
* records are numbered per file by a block-wise running count: the first is the
  header, the rest are data records ``1, 2, ...``;
* fields come from one tokenising regular expression; a record with another field
  count, or one that its file leaves open, is quarantined.

A file whose header is missing or differs from the 18 export names is rejected.
"""

from __future__ import annotations

import uuid
from collections import namedtuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import ordered
from tablescope.sources.tables import EXPORT_FIELDS, EXPORT_HEADER, export_files, registry_lines
from tablescope.storage import stored

# A quoted field up to its closing quote (doubled quotes inside), and one CSV field with the comma before it:
# quoted, with any text that follows the closing quote, or bare.
QUOTED = '"([^"]*+(?:""[^"]*+)*+)"'
FIELD_TOKEN = f',(?:{QUOTED}[^,]*+|(?!")[^,]*+)'
# The byte order mark some files start with.
BOM = "﻿"

RegistryLoad = namedtuple("RegistryLoad", ["records", "quarantine", "rejected_files", "loads"])


def text_landed_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of files whose manifest says they landed as text."""
    text_files = files.where(F.col("landing") == F.lit("text")).select("export_id")
    return lines.join(text_files, "export_id", "left_semi")


def without_cr(text: Column | str) -> Column:
    return F.regexp_replace(text, r"\r\z", "")


def _clean_lines(lines: DataFrame) -> DataFrame:
    line = without_cr("line")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(line, "^" + BOM, "")).otherwise(line)
    return lines.select("export_id", "line_no", text.alias("text"))


def _ends_inside(text: Column, start: str) -> Column:
    """Whether a quoted field is open after ``start`` and ``text``."""
    return ~F.concat(F.lit(start), text).rlike(f"^(?:{FIELD_TOKEN})*+\\z")


def line_ends(text: str) -> dict[str, Column]:
    """Whether a line ends inside a quoted field if it starts outside one, and if it starts inside."""
    quoted = F.col(text).contains('"')
    return {
        "from_outside": quoted & _ends_inside(F.col(text), ","),
        "from_inside": ~quoted | _ends_inside(F.col(text), ',"'),
    }


def _quote_states(lines: DataFrame) -> DataFrame:
    """Adds ``in_start`` and ``in_end``: whether each line starts and ends inside a quoted field."""
    d = lines.withColumns(line_ends("text"))
    d = d.withColumn("swaps", (F.col("from_outside") & ~F.col("from_inside")).cast("bigint"))
    d = ordered.running_sum(d, ["export_id"], "line_no", "swaps", "swaps_before", inclusive=False)
    # A line that sets the state, with the state it sets and the parity of the swaps before it in the last two bits.
    sets = F.col("from_outside") == F.col("from_inside")
    setter = F.col("line_no") * 4 + F.col("from_outside").cast("int") * 2 + F.col("swaps_before") % 2
    d = d.withColumn("setter", F.when(sets, setter))
    d = ordered.running_max(d, ["export_id"], "line_no", "setter", "last_setter", inclusive=False)
    last = F.coalesce("last_setter", F.lit(0))
    in_start = (F.shiftright(last, 1) + last + F.col("swaps_before")) % 2 == 1
    d = d.select("export_id", "line_no", "text", "from_outside", "from_inside", in_start.alias("in_start"))
    return d.select("export_id", "line_no", "text", "in_start",
                    F.when(F.col("in_start"), F.col("from_inside")).otherwise(F.col("from_outside")).alias("in_end"))


def records(lines: DataFrame) -> DataFrame:
    """CSV records of each file: ``export_id, start_line, record_index, text, closed``.

    ``record_index`` counts records from 0 in file order; ``closed`` is false for a record that is still
    inside quotes when its file ends, whose ``text`` is its first line.  A carriage return at the end of a
    line goes.
    """
    # Stored: several steps below read these lines.
    d = stored(_quote_states(_clean_lines(lines)), "export_lines")
    opens = ~F.col("in_start") & F.col("in_end")
    left_open = d.groupBy("export_id").agg(
        F.max_by("in_end", "line_no").alias("open"), F.max(F.when(opens, F.col("line_no"))).alias("open_line")
    )
    left_open = left_open.where("open").select("export_id", "open_line")
    single = d.where(~F.col("in_start") & ~F.col("in_end") & (F.col("text") != F.lit(""))).select(
        "export_id", F.col("line_no").alias("start_line"), "text", F.lit(True).alias("closed")
    )
    multi_lines = d.where(F.col("in_start") | F.col("in_end")).join(left_open, "export_id", "left")
    unclosed = multi_lines.where(F.col("line_no") == F.col("open_line")).select(
        "export_id", F.col("line_no").alias("start_line"), "text", F.lit(False).alias("closed")
    )
    multi_lines = multi_lines.where(F.col("open_line").isNull() | (F.col("line_no") < F.col("open_line")))
    # The record of a continuation line starts at the last line before it that began outside quotes.
    marked = multi_lines.withColumn("opener", F.when(~F.col("in_start"), F.col("line_no")))
    marked = ordered.running_max(marked, ["export_id"], "line_no", "opener", "start_line")
    multi = marked.groupBy("export_id", "start_line").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "text"))).alias("parts")
    )
    multi = multi.select(
        "export_id", "start_line", F.array_join(F.transform("parts", lambda p: p["text"]), "\n").alias("text"),
        F.lit(True).alias("closed"),
    )
    recs = stored(single.unionByName(multi).unionByName(unclosed).withColumn("one", F.lit(1)), "export_records")
    recs = ordered.running_sum(recs, ["export_id"], "start_line", "one", "record_index", inclusive=False)
    return recs.drop("one")


def _unquote(token: Column) -> Column:
    """Value of one token: leading comma dropped, outer quotes removed, doubled quotes undone, '' as NULL."""
    raw = F.substring(token, 2, 1 << 30)
    inner = F.regexp_extract(raw, "^" + QUOTED, 1)
    after = F.substring(raw, F.length(inner) + 3, F.lit(1 << 30))
    value = F.when(raw.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), after)).otherwise(raw)
    return F.when(value != F.lit(""), value)


def parse_fields(recs: DataFrame) -> DataFrame:
    """Add ``fields`` (values, NULL for empty) and ``n_fields`` to records.

    The record is tokenised once and the token array unquoted once; later steps
    only index into ``fields``.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(FIELD_TOKEN), 0)
    return recs.select("*", tokens.alias("tokens")).select(
        *recs.columns, F.size("tokens").alias("n_fields"), F.transform("tokens", _unquote).alias("fields")
    )


def load(lines: DataFrame, files: DataFrame) -> RegistryLoad:
    """Parse text-landed export files into accepted records, quarantined records, rejected files and all files read."""
    text_files = files.where(F.col("landing") == F.lit("text")).select("export_id")
    return judge_records(records(text_landed_lines(lines, files)), text_files)


def judge_records(recs: DataFrame, text_files: DataFrame) -> RegistryLoad:
    """Parse the fields of CSV records, as :func:`records` gives them, and sort out what is broken."""
    recs = parse_fields(recs)
    header_ok = (
        F.col("closed")
        & (F.col("n_fields") == F.lit(len(EXPORT_HEADER)))
        & (F.col("fields") == F.array(*[F.lit(h) for h in EXPORT_HEADER]))
    )
    headers = recs.where(F.col("record_index") == 0).select("export_id", header_ok.alias("header_ok"))
    verdict = text_files.join(headers, "export_id", "left").select(
        "export_id", F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"), F.col("header_ok").isNull().alias("empty")
    )
    # Stored: one row a file, whose size Spark then knows, so that it need not shuffle the records to join them.
    verdict = stored(verdict, "export_headers")
    rejected = verdict.where(~F.col("header_ok")).select(
        "export_id", F.when(F.col("empty"), "no header").otherwise("header mismatch").alias("reason")
    )
    data = recs.where(F.col("record_index") > 0).join(verdict.where(F.col("header_ok")).select("export_id"), "export_id", "left_semi")
    good = F.col("closed") & (F.col("n_fields") == F.lit(len(EXPORT_FIELDS)))
    accepted = data.where(good).select(
        "export_id",
        F.col("record_index").alias("record_no"),
        *[F.get("fields", i).alias(name) for i, name in enumerate(EXPORT_FIELDS)],
    )
    reason = F.when(~F.col("closed"), "unclosed quote at end of file").otherwise(F.format_string("%d fields", F.col("n_fields")))
    quarantine = data.where(~good).select(
        "export_id", F.col("record_index").alias("record_no"), F.col("start_line").alias("first_line_no"),
        reason.alias("reason"), "text",
    )
    return RegistryLoad(accepted, quarantine, rejected, text_files)


def load_registry_export(spark: SparkSession, base: str) -> DataFrame:
    """Accepted records of the export files that landed as text, all fields as strings."""
    return load(registry_lines(spark, base), export_files(spark, base)).records


def record_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Data records (after the header, malformed ones included) per text-landed file."""
    recs = records(text_landed_lines(lines, files))
    return recs.groupBy("export_id").agg(F.count_if(F.col("record_index") > 0).alias("records"))


def write_load(result: RegistryLoad, out_dir: str) -> None:
    """Write the outputs under ``out_dir``, one partition per export file, for :func:`read_load`.

    ``loads`` names the last load of each file and is written last.  So a load that stopped half-way does
    not show, and a file that is loaded again replaces all it left before, rejected or quarantined rows too.
    """
    load_id = uuid.uuid4().hex
    for name, df in result._asdict().items():
        df = df.withColumn("load_id", F.lit(load_id))
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("export_id").parquet(f"{out_dir.rstrip('/')}/{name}")


def read_load(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One of the outputs that :func:`write_load` wrote: the rows of each file's last load."""
    rows = spark.read.parquet(f"{out_dir.rstrip('/')}/{name}")
    loads = spark.read.parquet(f"{out_dir.rstrip('/')}/loads").select("export_id", "load_id")
    rows = rows.join(loads, ["export_id", "load_id"], "left_semi").drop("load_id")
    return rows.select(F.col("export_id").cast("bigint").alias("export_id"), *[c for c in rows.columns if c != "export_id"])
