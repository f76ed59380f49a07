"""Sets of conditions that trials study together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.text import split_terms
from tablescope.operators import versions as V
from tablescope.sources.tables import export_files, trial_exports
from tablescope.storage import stored


def frequent_sets(baskets: DataFrame, key: str, items: str, at_least: int, smallest: int = 1) -> DataFrame:
    """``items, size, baskets``: every set of ``smallest`` or more items that ``at_least`` baskets hold together.

    ``baskets`` has a unique ``key`` and an array of items in each row; null and repeated items don't count.
    Sets grow by one item a round.  A basket's sets are kept as a common beginning with the items that may
    follow it, and two of these make a longer set only if each was frequent with that beginning.  So a basket
    never makes a set that has a rare one among those two, and the rounds end when no set is frequent.
    """
    spark = baskets.sparkSession
    each = F.explode(F.array_distinct(F.filter(items, lambda item: item.isNotNull()))).alias("last")
    found = baskets.select(F.col(key).alias("basket"), F.array().cast("array<string>").alias("start"), each)
    levels = []
    while True:
        found = stored(found, "item_sets")
        counts = found.groupBy("start", "last").agg(F.count("*").alias("baskets")).where(F.col("baskets") >= at_least)
        frequent = stored(counts, "frequent_sets")
        if not frequent.limit(1).count():
            break
        levels.append(frequent)
        # No more rows in a group than its basket has items.
        follow = found.join(frequent, ["start", "last"], "left_semi").groupBy("basket", "start").agg(F.array_sort(F.collect_list("last")).alias("follow"))
        longer = follow.where(F.size("follow") > 1).select("basket", "start", "follow", F.posexplode("follow").alias("at", "item"))
        found = longer.select("basket", F.concat("start", F.array("item")).alias("start"), F.explode(F.slice("follow", F.col("at") + 2, F.size("follow"))).alias("last"))
    out = spark.createDataFrame([], "items array<string>, size int, baskets long")
    for size, frequent in enumerate(levels, 1):
        if size >= smallest:
            out = out.unionByName(frequent.select(F.concat("start", F.array("last")).alias("items"), F.lit(size).alias("size"), "baskets"))
    return out


def studied_conditions(spark: SparkSession, base: str) -> DataFrame:
    """``trial_id, terms``: the trimmed conditions of each trial's latest version."""
    latest = V.latest_versions(V.versions(trial_exports(spark, base), export_files(spark, base), ["conditions"], distinct=False), ["conditions"])
    return latest.select("trial_id", F.filter(split_terms("conditions"), lambda term: term != "").alias("terms"))


def frequent_condition_sets(spark: SparkSession, base: str, min_trials: int = 5) -> DataFrame:
    """Sets of three and more conditions that at least ``min_trials`` trials study, by each trial's latest version.

    Returns ``conditions`` (in code-point order), ``size`` and ``trials``.  Terms are trimmed and compared exactly.
    """
    sets = frequent_sets(studied_conditions(spark, base), "trial_id", "terms", min_trials, smallest=3)
    return sets.select(F.col("items").alias("conditions"), "size", F.col("baskets").alias("trials"))
