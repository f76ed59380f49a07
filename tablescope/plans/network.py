"""Networks of organisations that run trials together.

Every export record links its lead sponsor with each of its collaborators
(pipe-separated, trimmed, empty pieces dropped).  Organisations connected through
such links form one network; its name is its smallest organisation name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators.components import connected_components
from tablescope.sources.tables import trial_exports
from tablescope.storage import stored

FOLLOWED = 0.85  # chance that a walk through the network goes on to a partner instead of starting anew
SETTLED = 1e-4  # total change of all shares at which they count as final


def organisation_links(exports: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` sponsor-collaborator links."""
    collabs = F.filter(F.transform(F.split("collaborators", "\\|", -1), lambda p: F.trim(p)), lambda p: p != F.lit(""))
    pairs = exports.where(F.col("collaborators").isNotNull()).select(
        F.col("sponsor").alias("src"), F.explode(F.array_distinct(collabs)).alias("dst")
    )
    return pairs.distinct()


def organisations(exports: DataFrame) -> DataFrame:
    """Every sponsor and collaborator name."""
    collabs = F.filter(F.transform(F.split("collaborators", "\\|", -1), lambda p: F.trim(p)), lambda p: p != F.lit(""))
    named = exports.select(F.explode(F.concat(F.array(F.col("sponsor")), F.coalesce(collabs, F.array()))).alias("organisation"))
    return named.where(F.col("organisation").isNotNull()).distinct()


def sponsor_collaboration_components(spark: SparkSession, base: str) -> DataFrame:
    """Each organisation with its network (smallest member name) and the network's size."""
    exports = trial_exports(spark, base).select("sponsor", "collaborators")
    comp = connected_components(organisation_links(exports), organisations(exports))
    # The second key has both sides dealt anew, so that the rows of a giant network can be split.
    again = F.xxhash64("component").alias("again")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")).select("*", again)
    return comp.select("*", again).join(sizes, ["component", "again"]).select(F.col("node").alias("organisation"), "component", "component_size")


def influence(links: DataFrame) -> DataFrame:
    """``node, partners, influence``: each node's share of a long random walk along undirected ``(src, dst)`` links.

    At each step the walk goes on to one of the node's partners, all alike, or, seldom, starts anew at any node.
    So a node gains by many partners and by partners with few others.  Links of a node with itself, and nodes
    without partners, don't count.  All shares add up to 1.
    """
    links = links.where("src <> dst")
    both = stored(links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct(), "partners")
    degrees = stored(both.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("partners")), "influence")
    nodes, ends = degrees.agg(F.count("*"), F.coalesce(F.sum("partners"), F.lit(0))).first()
    anew = (1 - FOLLOWED) / max(nodes, 1)
    shares = degrees.withColumn("influence", anew + FOLLOWED * F.col("partners") / max(ends, 1))
    moved = float(nodes > 0)
    while moved > SETTLED:
        passed = shares.select(F.col("node").alias("src"), (F.col("influence") / F.col("partners")).alias("passed"))
        heard = both.join(passed, "src").select(F.col("dst").alias("node"), F.lit(None).cast("long").alias("partners"), F.lit(None).cast("double").alias("old"), "passed")
        own = shares.select("node", "partners", F.col("influence").alias("old"), F.lit(0.0).alias("passed"))
        step = own.unionByName(heard).groupBy("node").agg(F.max("partners").alias("partners"), F.max("old").alias("old"), F.sum("passed").alias("passed"))
        step = stored(step.select("node", "partners", "old", (anew + FOLLOWED * F.col("passed")).alias("influence")), "influence")
        moved = step.agg(F.sum(F.abs(F.col("influence") - F.col("old")))).first()[0]
        shares = step.drop("old")
    return shares


def sponsor_influence(spark: SparkSession, base: str) -> DataFrame:
    """How central each organisation is among those that run trials together, and its number of partners."""
    links = organisation_links(trial_exports(spark, base).select("sponsor", "collaborators"))
    return influence(links).withColumnRenamed("node", "organisation")


# --- reference SQL (DuckDB) -------------------------------------------------------------

SPONSOR_COLLABORATION_COMPONENTS_SQL = """
WITH RECURSIVE
orgs AS (
    SELECT sponsor AS o FROM trial_exports WHERE sponsor IS NOT NULL
    UNION SELECT trim(c, ' ') FROM (SELECT unnest(string_split(collaborators, '|')) AS c FROM trial_exports
                                     WHERE collaborators IS NOT NULL) WHERE trim(c, ' ') <> ''
),
links AS (
    SELECT DISTINCT sponsor AS a, trim(c, ' ') AS b FROM (
        SELECT sponsor, unnest(string_split(collaborators, '|')) AS c FROM trial_exports WHERE collaborators IS NOT NULL
    ) WHERE trim(c, ' ') <> '' AND trim(c, ' ') <> sponsor
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(node, other) AS (
    SELECT o, o FROM orgs
    UNION
    SELECT r.node, e.b FROM reach r JOIN edges e ON r.other = e.a
),
comp AS (SELECT node, min(other) AS component FROM reach GROUP BY node)
SELECT node AS organisation, component, count(*) OVER (PARTITION BY component) AS component_size FROM comp
"""
