"""Quantiles of a numeric column, exact or approximate.

Exact quantiles never gather the values in one place.  Values are first counted per
distinct value (partial aggregation), the counts are range-partitioned by value, and
each partition computes its own running total.  The partitions' totals (one row per
partition) give every partition its offset, so each rank is located by the partition
that holds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.operators.ordered import running_sum
from tablescope.storage import stored

# Rank error of approximate quantiles is at most count / ACCURACY.
DEFAULT_ACCURACY = 100_000


def exact_quantiles(df: DataFrame, column: str, probabilities: Sequence[float], partitions: int | None = None) -> DataFrame:
    """One row: ``n`` and, per probability p, the smallest value v with at least p*n values <= v.

    Output columns are ``n`` and ``q0``, ``q1``, ... in the order of ``probabilities``;
    the quantiles are NULL when there are no values.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    # Stored, because the boundaries between the parts are sampled anew each time they are computed.
    ranged = stored(counts.repartitionByRange(partitions, "v").withColumn("part", F.spark_partition_id()), "quantiles")
    totals = ranged.groupBy("part").agg(F.sum("c").alias("part_total"))
    offsets = totals.select(
        "part",
        F.coalesce(
            F.sum("part_total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
        F.sum("part_total").over(Window.partitionBy(F.lit(1))).alias("n"),
    )
    within = Window.partitionBy("part").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    running = ranged.join(offsets, "part").select(
        "v", "c", "n", (F.col("offset") + F.sum("c").over(within)).alias("upto")
    )
    picks = []
    for i, p in enumerate(probabilities):
        target = F.ceil(F.lit(float(p)) * F.col("n"))
        hit = (F.col("upto") >= target) & ((F.col("upto") - F.col("c")) < target)
        picks.append(F.min(F.when(hit, F.col("v"))).alias(f"q{i}"))
    n = F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("n")
    return running.agg(n, *picks)


def exact_quantiles_by(df: DataFrame, group: str, column: str, percents: Sequence[int]) -> DataFrame:
    """Per value of ``group`` (NULL is one), the smallest integer v with at least p percent of the values <= v.

    The output columns are ``group`` and ``q0``, ``q1``, ... in the order of ``percents``.  Values are counted
    per distinct value and added up block by block, so that a large group is shared by many tasks.
    """
    # The group is wrapped in a struct, because joins drop NULL keys.
    counts = df.where(F.col(column).isNotNull()).groupBy(F.struct(group).alias("g"), F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    counts = stored(counts, "quantiles")
    running = running_sum(counts, ["g"], "v", "c", "upto").join(counts.groupBy("g").agg(F.sum("c").alias("n")), "g")
    picks = [F.min(F.when(F.col("upto") * 100 >= p * F.col("n"), F.col("v"))).alias(f"q{i}") for i, p in enumerate(percents)]
    return running.groupBy("g").agg(*picks).select(f"g.{group}", *[f"q{i}" for i in range(len(percents))])


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float], accuracy: int = DEFAULT_ACCURACY) -> list:
    """Aggregate expressions of approximate quantiles of ``column``, one per probability."""
    arr = F.percentile_approx(F.col(column), list(probabilities), accuracy)
    return [F.get(arr, i) for i in range(len(probabilities))]
