"""Allow and block rules for URLs, found by hashes of host suffixes and path prefixes.

A rule names a host and the beginning of a path.  Each URL is expanded into its host's suffixes, each
with its path's prefixes up to a slash, as far as the rules have such shapes.  Expressions and rules
meet in an equi-join on a short hash; the full digest, and the rest of a rule's path after its last
slash, confirm the match.  Of all rules that fit, the longest one decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.sources.tables import table_path

ALLOW, BLOCK = "allow", "block"
# The rules of the standard list: verdict, host, path.
PAGE_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash sign."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit(" "), path), 256)


def _short(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def _to_last_slash(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _depth(text: Column, sign: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))


def judge_urls(rows: DataFrame, url: str, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to each row, replacing columns of these names.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``.  A rule fits its host and all hosts
    below it if the path begins with the rule's.  The longest rule wins, by host and path together, then
    the one with the longer host, then ``block``.  Where none fits, ``rule`` is null and the verdict is
    ``otherwise``; so it is for null URLs and those without ``://``.  Each distinct URL is judged once.
    """
    listed = rules.select(
        F.col("host").alias("r_host"), F.col("path").alias("r_path"), F.col("verdict").alias("r_verdict"),
        _to_last_slash(F.col("path")).alias("stem")).distinct()
    listed = listed.withColumn("digest", _digest(F.col("r_host"), F.col("stem"))).withColumn("short", _short(F.col("digest")))
    shapes = [(r.dots, r.slashes) for r in listed.select(
        _depth(F.col("r_host"), ".").alias("dots"), _depth(F.col("stem"), "/").alias("slashes")).distinct().collect()]

    def expression(dots: int, slashes: int) -> Column:
        """Suffix and prefix of this shape, or null if host or path is shorter."""
        host = F.when(_depth(F.col("host"), ".") >= dots, F.substring_index("host", ".", -dots - 1))
        path = F.when(_depth(F.col("path"), "/") >= slashes,
                      F.concat(F.substring_index("path", "/", slashes), F.lit("/")) if slashes else F.lit(""))
        return F.struct(host.alias("host"), path.alias("stem"))

    columns = rows.columns
    own = F.col("`" + url.replace("`", "``") + "`")
    urls = rows.select(own.cast("string").alias("url")).where("url IS NOT NULL").distinct()
    urls = urls.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    tries = F.array(*(expression(*x) for x in shapes)) if shapes else F.array(expression(0, 0))
    parts = urls.select("url", "host", "path", F.explode(tries).alias("part")).where("part.host IS NOT NULL AND part.stem IS NOT NULL AND host <> ''")
    parts = parts.withColumn("full", _digest(F.col("part.host"), F.col("part.stem"))).withColumn("short", _short(F.col("full")))
    hits = parts.join(listed, "short").where((F.col("full") == F.col("digest")) & F.col("path").startswith(F.col("r_path")))
    rank = F.struct(F.length("r_host") + F.length("r_path"), F.length("r_host"), "r_verdict", "r_host", "r_path")
    best = hits.groupBy(F.col("url").alias("_url")).agg(F.max(rank).alias("_best"))
    # The second key makes both sides of the join be dealt anew, so a URL with very many rows can be split.
    best = best.withColumn("_hash", F.xxhash64("_url"))
    kept = [c for c in columns if c not in ("host", "path", "rule", "verdict")]
    out = rows.withColumns({"_own": own.cast("string"), "_own_hash": F.xxhash64(own.cast("string"))})
    out = out.join(best, (F.col("_own") == F.col("_url")) & (F.col("_own_hash") == F.col("_hash")), "left")
    return out.select(
        *(F.col("`" + c.replace("`", "``") + "`") for c in kept), url_host(F.col("_own")).alias("host"), url_path(F.col("_own")).alias("path"),
        F.concat("_best.r_host", "_best.r_path").alias("rule"), F.coalesce("_best.r_verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judges the URLs of all pages by the standard list."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(table_path(base, "pages")).select("page_id", "url"), "url", rules).select(
        "page_id", "host", "path", "rule", "verdict")
