"""Connected components of an undirected graph given as an edge list.

Labels start as the node itself.  Each round every node takes the smallest label among itself and its
neighbours, then the label of that label, which roughly halves the remaining distance.  The rounds end
when no label changes: it is then the smallest node of the component.  Each round's labels are written
to shared storage, so a lost executor costs no earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.storage import stored


def connected_components(edges: DataFrame, nodes: DataFrame | None = None, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component``: each node with the smallest node of its component.

    ``edges`` holds undirected links; ``nodes`` adds nodes that may have no link.
    """
    links = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    both = stored(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "components")
    all_nodes = both.select(F.col("a").alias("node"))
    if nodes is not None:
        all_nodes = all_nodes.unionByName(nodes.select(F.col(nodes.columns[0]).alias("node")).where("node IS NOT NULL"))
    labels = stored(all_nodes.distinct().select("node", F.col("node").alias("label")), "components")
    changed = True
    while changed:
        heard = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label", F.lit(None).alias("old"))
        lowest = labels.withColumn("old", F.col("label")).unionByName(heard).groupBy("node").agg(
            F.min("label").alias("label"), F.max("old").alias("old"))
        # The second key has both sides dealt anew, so that the rows of a giant component can be split.
        parent = lowest.select(F.col("node").alias("parent"), F.xxhash64("node").alias("again"), F.col("label").alias("grand"))
        jumped = lowest.join(parent, (F.col("label") == F.col("parent")) & (F.xxhash64("label") == F.col("again")))
        labels = stored(jumped.select("node", F.col("grand").alias("label"), (F.col("grand") != F.col("old")).alias("changed")), "components")
        changed = bool(labels.where("changed").limit(1).count())
        labels = labels.drop("changed")
    return labels.select("node", F.col("label").alias("component"))
