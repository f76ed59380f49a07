"""Mixing the documents of several sources to target weights, without sorting them.

Every document has a fixed hash.  A source's documents are taken whole as often as its target allows,
and for the rest those with hashes below a threshold once more.  The threshold comes from a histogram:
words by source and leading bits of the hash.  Only the bucket in which a source reaches its target is
split by further bits, until it holds a document or so.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablescope.sources.tables import table_path
from tablescope.storage import stored

BITS = 12  # of the hash, by which a bucket is split
LEVELS = 3
SENT_WHOLE = 100_000  # rows of a table with a few numbers each


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(total: float, weights: list[float], limits: list[float]) -> list[float]:
    """Shares ``total`` by weight; what goes beyond a limit is shared again among the others."""
    out, open_ = [0.0] * len(weights), set(range(len(weights)))
    while open_:
        unit = total / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= limits[i]}
        for i in full or open_:
            out[i] = limits[i] if full else unit * weights[i]
        total -= sum(out[i] for i in full)
        open_ -= full or open_
    return out


def _whole(table: DataFrame, rows: int) -> DataFrame:
    """Sends a table of one row per source to all tasks, unless the sources are very many."""
    return F.broadcast(table) if rows <= SENT_WHOLE else table


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of the given rows.

    They are sent as Arrow data: for plain Python rows each executor would start further Python workers.
    """
    names = StructType.fromDDL(schema).names
    return spark.createDataFrame(pa.table({c: [r[i] for r in rows] for i, c in enumerate(names)}), schema)


def _place(key: str, bits: int) -> Column:
    """The leading bits of the key's hash, as a number from 0."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - bits)


def plan_mix(sizes: DataFrame, key: str, source: str, size: str, weights: list[float], most_repeats: int = 3) -> DataFrame:
    """How often each source's documents are taken: a row per source for ``take``.

    Sources in order of their code points, null last, have the ``weights``, which start anew after the
    last.  The mix is as large as all sizes together; no document is taken more than ``most_repeats``
    times.  One row per source passes the driver.  Rows with equal keys are taken together, and a source
    misses its target by half the size of one such group at most.  Sources without words are not taken.
    """
    spark = sizes.sparkSession
    rows = sizes.select(F.col(source).alias("source"), F.col(size).alias("size"), _place(key, BITS * LEVELS).alias("place"))
    totals = rows.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r.source is None, (r.source or "").encode()))
    own = [r["size"] or 0 for r in totals]
    targets = share_out(sum(own), [weights[i % len(weights)] for i in range(len(own))], [most_repeats * s for s in own])
    # of each source: whole rounds, words still to take, and the buckets passed so far
    state = {r.source: [int(t // s) if s else 0, float(t % s) if s else 0.0, 0] for r, s, t in zip(totals, own, targets)}
    schema = f"source {sizes.schema[source].dataType.simpleString()}, rounds int, missing double, below long"
    for level in range(1, LEVELS + 1):
        left = _table(spark, [(s, *x) for s, x in state.items()], schema)
        part = rows.join(_whole(left.withColumnRenamed("source", "at"), len(state)), F.col("source").eqNullSafe(F.col("at")))
        if level > 1:
            part = part.where(F.shiftright("place", BITS * (LEVELS - level + 1)) == F.col("below"))
        bucket = F.shiftright("place", BITS * (LEVELS - level))
        filled = part.groupBy("source", "missing", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
        so_far = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        reached = filled.withColumn("so_far", so_far).where(F.col("so_far") > F.col("missing"))
        found = {r.source: r for r in reached.groupBy("source").agg(
            F.min_by(F.struct("bucket", "size", "so_far"), "bucket").alias("at")).collect()}
        for name, x in state.items():
            if name not in found:  # nothing left to take from, at the first level
                x[1:] = [0.0, x[2] << BITS]
                continue
            at = found[name]["at"]
            x[1] -= at["so_far"] - at["size"]
            x[2] = at["bucket"]
            if level == LEVELS and x[1] > at["size"] / 2:
                x[2] += 1
    return _table(
        spark, [(r.source, s, t, state[r.source][0], state[r.source][2]) for r, s, t in zip(totals, map(int, own), map(float, targets))],
        f"source {sizes.schema[source].dataType.simpleString()}, source_size long, target double, rounds int, below long")


def take(rows: DataFrame, plan: DataFrame, key: str, source: str, copies: str = "copies") -> DataFrame:
    """Adds to each row how often the mix takes it, as column ``copies``, which may be 0."""
    names = {c: f"_mix_{i}" for i, c in enumerate(plan.columns)}
    plan = plan.select(*(F.col(c).alias(n) for c, n in names.items()))
    joined = rows.join(_whole(plan, plan.count()), rows[source].eqNullSafe(F.col(names["source"])), "left")
    extra = (_place(key, BITS * LEVELS) < F.col(names["below"])).cast("int")
    joined = joined.withColumn(copies, F.coalesce(F.col(names["rounds"]) + extra, F.lit(0)))
    return joined.drop(*names.values())


def document_mix(spark: SparkSession, base: str, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """The words that a mix of all documents' sources takes from each document."""
    docs = spark.read.parquet(table_path(base, "documents"))
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix_sizes")
    plan = plan_mix(sizes, "doc_id", "source", "size", list(weights))
    known = plan.select(F.col("source").alias("_source"), "source_size", "target")
    taken = take(sizes, plan, "doc_id", "source").join(
        _whole(known, plan.count()), F.col("source").eqNullSafe(F.col("_source")))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
