"""Whether the exports still look as they did, and whether their fields agree with each other."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.operators.versions import distinct_records
from tablescope.sources.tables import EXPORT_FIELDS, export_files, trial_exports
from tablescope.storage import stored

DRIFT_FIELDS = ["study_status", "study_type", "funder_type", "phases"]
# Fields with more different values than this have too many pairs of values to count them on each task.
MANY_VALUES = 1000
_REPEATS = pa.schema([("a", pa.int32()), ("b", pa.int32()), ("value", pa.int64()), ("repeats", pa.int64()), ("shared", pa.int64())])


def drift(records: DataFrame, files: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per export except the first and per field: how far its values' shares moved since the export before.

    Exports with records are numbered in the order of ``exported_at``, then ``export_id``.  A value's share
    counts for its own export and, negated, for the next one, so that the difference is one sum per value.
    """
    pairs = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]))
    counts = records.select("export_id", pairs).groupBy("export_id", "field", "value").agg(F.count(F.lit(1)).alias("n"))
    sizes = records.groupBy("export_id").agg(F.count(F.lit(1)).alias("size")).join(files.select("export_id", "exported_at"), "export_id", "left")
    # One row per export file.
    order = Window.orderBy("exported_at", "export_id")
    numbered = sizes.select("export_id", "size", F.row_number().over(order).alias("number"), F.lag("export_id").over(order).alias("previous_export_id"))
    shares = counts.join(numbered, "export_id").select("field", "value", "number", (F.col("n") / F.col("size")).alias("share"))
    moved = shares.select("field", "value", F.inline(F.array(
        F.struct("number", "share", F.col("number").alias("seen")),
        F.struct((F.col("number") + 1).alias("number"), (-F.col("share")).alias("share"), F.lit(None).cast("int").alias("seen")))))
    moved = moved.groupBy("field", "value", "number").agg(F.abs(F.sum("share")).alias("moved"))
    first = shares.groupBy("field", "value").agg(F.min("number").alias("number")).groupBy("field", "number").agg(F.count(F.lit(1)).alias("new_values"))
    total = moved.groupBy("field", "number").agg((F.sum("moved") / 2).alias("drift"))
    out = total.join(numbered.where("previous_export_id IS NOT NULL"), "number").join(first, ["field", "number"], "left")
    return out.select("export_id", "field", "previous_export_id", "drift", F.coalesce("new_values", F.lit(0)).alias("new_values"))


def export_drift(spark: SparkSession, base: str) -> DataFrame:
    """Shift of the categorical fields' values from one export file to the next, and values never seen before."""
    return drift(distinct_records(trial_exports(spark, base)), export_files(spark, base), DRIFT_FIELDS)


def _repeats(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """How often values meet again in whole groups of equal ``a, value``, which come sorted; see :func:`dependencies`."""
    fields = rows.column("a").to_numpy()
    for a in np.unique(fields):
        low, high = np.searchsorted(fields, [a, a + 1])
        part = rows.slice(low, high - low).combine_chunks()
        rest = part.column("rest").combine_chunks().flatten().to_numpy()
        rest = rest.reshape(high - low, len(rest) // (high - low))
        _, group, size = np.unique(part.column("value").to_numpy(), return_inverse=True, return_counts=True)
        again = size[group] > 1
        rest, group = rest[again], group[again]
        found = [(a, a, None, (size - 1).sum(), (size > 1).sum())]
        for b, column in enumerate(rest.T, a + 1):
            order = np.lexsort((column, group))
            x, y = group[order], column[order]
            first = np.flatnonzero(np.append(len(x) > 0, (x[1:] != x[:-1]) | (y[1:] != y[:-1])))
            repeats = np.diff(np.append(first, len(x))) - 1
            first, repeats = first[repeats > 0], repeats[repeats > 0]
            most = np.zeros(len(size), np.int64)
            np.maximum.at(most, x[first], repeats)
            found.append((a, b, None, most.sum(), 0))
            yield pa.RecordBatch.from_pydict({
                "a": np.full(len(first), b, np.int32), "b": np.full(len(first), a, np.int32), "value": y[first],
                "repeats": repeats.astype(np.int64), "shared": np.zeros(len(first), np.int64)}, _REPEATS)
        yield pa.RecordBatch.from_pydict(dict(zip(_REPEATS.names, map(list, zip(*found)))), _REPEATS)


def _repeats_of_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passes sorted rows on to :func:`_repeats` so that no group is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        a, value = batch.column("a").to_numpy(), batch.column("value").to_numpy()
        starts = np.flatnonzero((a[1:] != a[:-1]) | (value[1:] != value[:-1])) + 1
        if len(starts):
            yield from _repeats(pa.Table.from_batches([*held, batch.slice(0, starts[-1])]))
            held, batch = [], batch.slice(starts[-1])
        held.append(batch)
    if held:
        yield from _repeats(pa.Table.from_batches(held))


def dependencies(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per ordered pair of string fields, how nearly the first determines the second.

    ``shared_rows`` have a determinant value that others have too; ``violations`` are the fewest rows to remove so
    that each such value goes with one dependent value.  Rows without a determinant value don't count for it.

    Values are compared by 64-bit hashes.  One row of each determinant value can always stay, so only pairs of
    values that meet more than once matter; the others are not passed on.  The fields are ordered by their number of
    values.  For a field with many, each row is shuffled once by its value, with the values of all fields after it.
    Fields with few values, and missing values, have few pairs with those after them: these are counted on each task
    before the shuffle, so no task gets all rows of a frequent value.
    """
    # Missing and empty values have numbers of their own, which no hash is likely to take.
    hashes = [F.when(F.col(f).isNull(), 0).when(F.col(f) == "", 1).otherwise(F.xxhash64(f)).alias(f"v{i}") for i, f in enumerate(fields)]
    values = stored(records.select(*hashes), "field_values")
    sizes = values.agg(*[F.approx_count_distinct(c).alias(c) for c in values.columns]).first()
    order = sorted(range(len(fields)), key=lambda i: -sizes[i])
    many = sum(size > MANY_VALUES for size in sizes)
    values = values.select(F.array(*[f"v{i}" for i in order]).alias("v"))

    met = []
    if many:
        keyed = [F.struct(F.lit(a).alias("a"), F.get("v", a).alias("value"), F.slice("v", a + 2, len(fields)).alias("rest")) for a in range(many)]
        keyed = values.select(F.inline(F.array(*keyed))).where("value NOT IN (0, 1)")
        keyed = keyed.repartition("a", "value").sortWithinPartitions("a", "value")
        met.append(keyed.mapInArrow(_repeats_of_groups, "a int, b int, value long, repeats long, shared long"))
    each = values.select("v", F.posexplode("v").alias("a", "a_value")).where((F.col("a") >= many) | F.col("a_value").isin(0, 1))
    pairs = each.select("a", "a_value", F.posexplode("v").alias("b", "b_value")).where("a <= b")
    together = pairs.groupBy("a", "a_value", "b", "b_value").agg((F.count(F.lit(1)) - 1).alias("repeats")).where("repeats > 0")
    # The counts of two fields serve both directions.
    met.append(together.select(F.inline(F.array(
        F.struct("a", "b", F.col("a_value").alias("value"), "repeats", F.lit(0).cast("long").alias("shared")),
        F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("b_value").alias("value"), "repeats", F.lit(0).cast("long").alias("shared"))))))
    # Rows without a value are sums over many values.
    met = reduce(DataFrame.unionByName, met).where("value IS NULL OR value NOT IN (0, 1)")
    met = met.groupBy("a", "b", "value").agg(F.max("repeats").alias("most"), F.sum("repeats").alias("repeats"), F.sum("shared").alias("shared"))
    summed = F.col("value").isNull()
    found = met.groupBy("a", "b").agg(F.sum(F.when(summed, F.col("repeats")).otherwise(F.col("most"))).alias("repeats"),
                                      F.sum(F.when(summed, F.col("shared")).otherwise(1)).alias("shared"))
    own = found.where("a = b").select("a", F.col("repeats").alias("own_repeats"), (F.col("repeats") + F.col("shared")).alias("shared_rows"))
    all_pairs = [(a, b, fields[x], fields[y]) for a, x in enumerate(order) for b, y in enumerate(order) if a != b]
    named = records.sparkSession.createDataFrame(all_pairs, "a int, b int, determinant string, dependent string")
    none = F.lit(0).cast("long")
    return named.join(own, "a", "left").join(found.select("a", "b", "repeats"), ["a", "b"], "left").select(
        "determinant", "dependent", F.coalesce("shared_rows", none).alias("shared_rows"),
        (F.coalesce("own_repeats", none) - F.coalesce("repeats", none)).alias("violations"))


def field_dependencies(spark: SparkSession, base: str) -> DataFrame:
    """How nearly each field of the export records determines each other one."""
    return dependencies(distinct_records(trial_exports(spark, base)), EXPORT_FIELDS)


# --- reference SQL (DuckDB) -------------------------------------------------------------

_RECORDS = "recs AS (SELECT DISTINCT ON (export_id, row_no) * FROM trial_exports)"


def _drift_of(field: str) -> str:
    return f"""
    SELECT e.export_id, '{field}' AS field, e.previous_export_id,
           (SELECT sum(abs(coalesce(x.share, 0) - coalesce(y.share, 0))) / 2 FROM (SELECT * FROM {field}_shares WHERE export_id = e.export_id) x
            FULL JOIN (SELECT * FROM {field}_shares WHERE export_id = e.previous_export_id) y ON x.value IS NOT DISTINCT FROM y.value) AS drift,
           (SELECT count(*) FROM (SELECT value, min(k) AS k FROM {field}_shares JOIN ordered USING (export_id) GROUP BY value) f WHERE f.k = e.k) AS new_values
    FROM ordered e WHERE e.k > 1"""


EXPORT_DRIFT_SQL = f"""
WITH {_RECORDS},
sizes AS (SELECT export_id, count(*) AS size FROM recs GROUP BY 1),
ordered AS (
    SELECT export_id, row_number() OVER o AS k, lag(export_id) OVER o AS previous_export_id
    FROM sizes LEFT JOIN export_files USING (export_id) WINDOW o AS (ORDER BY exported_at, export_id)
),
{', '.join(f"{f}_shares AS (SELECT export_id, {f} AS value, count(*) / any_value(size) AS share FROM recs JOIN sizes USING (export_id) GROUP BY 1, 2)" for f in DRIFT_FIELDS)}
{' UNION ALL '.join(_drift_of(f) for f in DRIFT_FIELDS)}
"""


def _dependency(a: str, b: str) -> str:
    return f"""SELECT '{a}' AS determinant, '{b}' AS dependent, CAST(coalesce(sum(n), 0) AS BIGINT) AS shared_rows,
    CAST(coalesce(sum(n - most), 0) AS BIGINT) AS violations FROM (
        SELECT a, sum(n) AS n, max(n) AS most FROM (SELECT {a} AS a, {b} AS b, count(*) AS n FROM recs WHERE {a} <> '' GROUP BY 1, 2) GROUP BY 1 HAVING sum(n) > 1)"""


FIELD_DEPENDENCIES_SQL = f"WITH {_RECORDS} " + " UNION ALL ".join(_dependency(a, b) for a in EXPORT_FIELDS for b in EXPORT_FIELDS if a != b)
