"""Running aggregates along an ordered key inside very large groups.

A plain window ``partitionBy(group).orderBy(key)`` sends a whole group to one task,
which fails when one group (say, one export file) holds a third of all rows.  Here
the key range is cut into blocks of ``block`` consecutive key values:

1. each block is summarised with one grouped aggregation;
2. block offsets come from a window over the block summaries, which hold one row per
   block and so stay small however large the group is;
3. each row adds its block's offset to a window running only inside its block.

The key must be an integer (line numbers, positions).  Work per task is bounded by
the block size, not the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Key values per block; a block is the most rows a single task ever orders at once.
DEFAULT_BLOCK = 100_000


def running_sum(
    df: DataFrame,
    group: Sequence[str],
    key: str,
    value: str,
    out: str,
    inclusive: bool = True,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same group with a smaller key
    (and, when ``inclusive``, the row itself)."""
    group = list(group)
    blk = "__block"
    d = df.withColumn(blk, F.floor(F.col(key) / F.lit(block)))
    totals = d.groupBy(*group, blk).agg(F.sum(value).alias("__block_total"))
    earlier_blocks = Window.partitionBy(*group).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, blk, F.coalesce(F.sum("__block_total").over(earlier_blocks), F.lit(0)).alias("__offset"))
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*group, blk).orderBy(key).rowsBetween(Window.unboundedPreceding, end)
    joined = d.join(offsets, [*group, blk])
    running = F.col("__offset") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return joined.withColumn(out, running).drop(blk, "__offset")


def running_max(
    df: DataFrame,
    group: Sequence[str],
    key: str,
    value: str,
    out: str,
    inclusive: bool = True,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the largest ``value`` over rows of the same group with a smaller key
    (and, when ``inclusive``, the row itself)."""
    group = list(group)
    blk = "__block"
    d = df.withColumn(blk, F.floor(F.col(key) / F.lit(block)))
    tops = d.groupBy(*group, blk).agg(F.max(value).alias("__block_max"))
    earlier_blocks = Window.partitionBy(*group).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = tops.select(*group, blk, F.max("__block_max").over(earlier_blocks).alias("__before"))
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*group, blk).orderBy(key).rowsBetween(Window.unboundedPreceding, end)
    joined = d.join(offsets, [*group, blk])
    return joined.withColumn(out, F.greatest(F.col("__before"), F.max(value).over(inside))).drop(blk, "__before")
