"""Search for trials by phrases, best match first."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.operators import versions as V
from tablescope.plans import duckdb_sql as dq
from tablescope.sources.tables import export_files, trial_exports
from tablescope.storage import stored

PHRASES = ["recurrent breast cancer", "type 2 diabetes placebo", "Crohn’s disease", "long-term quality of life"]
SEARCHED_FIELDS = ["study_title", "conditions", "interventions"]
BEST = 10


def words_of(text: Column) -> Column:
    """The runs of letters and numbers of a text, lower-cased; none for NULL."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0), F.array().cast("array<string>"))


def ranked_matches(rows: DataFrame, key: str, fields: Sequence[str], shown: str, phrases: Sequence[str], top: int = BEST) -> DataFrame:
    """``phrase, rank, <key>, score, <shown>``: the rows that match each phrase best, equal scores by key.

    A word of the phrase counts more the fewer rows have it, the more often the row has it, and the shorter the
    row's text is.  Only the phrases' words are indexed; of all other rows just their number and length are used.
    """
    spark = rows.sparkSession
    asked = [(p, w) for p in dict.fromkeys(phrases) for w in dict.fromkeys(re.findall(r"[^\W_]+", p.lower()))]
    asked = spark.createDataFrame(asked, "phrase string, word string")
    words = F.flatten(F.array(*[words_of(F.col(f)) for f in fields]))
    wanted = [r.word for r in asked.select("word").distinct().collect()]
    read = rows.select(key, shown, F.transform(F.array(words), lambda w: F.struct(
        F.size(w).alias("length"), F.filter(w, lambda x: x.isin(wanted)).alias("hits")))[0].alias("w"))
    found = F.size("w.hits") > 0
    index = stored(read.select(F.when(found, F.col(key)).alias(key), F.when(found, F.col(shown)).alias(shown), "w.*"), "search_index")
    totals = index.agg(F.count(F.lit(1)).alias("all_rows"), F.avg("length").alias("mean_length"))
    postings = index.where(F.size("hits") > 0).select(key, shown, "length", F.explode("hits").alias("word"))
    postings = postings.groupBy(key, shown, "length", "word").agg(F.count(F.lit(1)).alias("f"))
    holders = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    weighed = postings.join(F.broadcast(asked.join(holders, "word").join(totals)), "word")
    rarity = F.log(1 + (F.col("all_rows") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    score = rarity * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("length") / F.col("mean_length"))
    scored = weighed.groupBy("phrase", key, shown).agg(F.round(F.sum(score), 6).alias("score")).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("phrase").orderBy(F.desc("score"), key))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("phrase", "rank", key, "score", shown)


def trial_search(spark: SparkSession, base: str) -> DataFrame:
    """The trials that best match each phrase in their latest title, conditions and interventions."""
    vers = V.versions(trial_exports(spark, base), export_files(spark, base), SEARCHED_FIELDS, distinct=False)
    return ranked_matches(V.latest_versions(vers, SEARCHED_FIELDS), "trial_id", SEARCHED_FIELDS, "study_title", PHRASES)


# --- reference SQL (DuckDB) -------------------------------------------------------------

_WORDS = "regexp_extract_all(lower({x}), '[\\p{{L}}\\p{{N}}]+')"

TRIAL_SEARCH_SQL = f"""
WITH {dq.latest_versions_cte(SEARCHED_FIELDS)},
t AS (
    SELECT trial_id, study_title, list_concat({', '.join(f"coalesce({_WORDS.format(x=f)}, [])" for f in SEARCHED_FIELDS)}) AS words FROM latest
),
p AS (SELECT phrase, unnest(list_distinct({_WORDS.format(x='phrase')})) AS word FROM (SELECT unnest({PHRASES}) AS phrase)),
w AS (SELECT trial_id, word, count(*) AS f FROM (SELECT trial_id, unnest(words) AS word FROM t) GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM w GROUP BY 1),
a AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM t),
s AS (
    SELECT phrase, t.trial_id, any_value(study_title) AS study_title,
           round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(words) / mean)), 6) AS score
    FROM p JOIN w USING (word) JOIN n USING (word) JOIN t USING (trial_id), a GROUP BY phrase, t.trial_id
)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY score DESC, trial_id) AS INTEGER) AS rank, trial_id, score, study_title
FROM s WHERE score > 0 QUALIFY rank <= {BEST}
"""
