"""One typed table of current trials from all delivered exports, parsed ones and text alike."""

from __future__ import annotations

from collections import namedtuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.dates import parse_date
from tablescope.functions.text import is_present, parse_count, split_terms, trial_id
from tablescope.operators import versions as V
from tablescope.plans import duckdb_sql as dq
from tablescope.plans.analysis_run import all_records
from tablescope.sources.tables import export_files

MASTER_FIELDS = ["study_title", "study_status", "study_type", "start_date", "completion_date", "enrollment", "conditions"]

DETAIL_FIELDS = ["conditions", "interventions", "collaborators", "phases", "locations"]

MasterTable = namedtuple("MasterTable", ["trials", "unidentified"])


def build_master(records: DataFrame, files: DataFrame) -> MasterTable:
    """Each trial's newest version with typed fields, and how many distinct versions of each export have no trial id.

    The order in which exports were loaded does not matter, and neither do repeated records.
    """
    has_id = is_present(trial_id("nct_number"))
    newest = V.latest_versions(V.versions(records.where(has_id), files, MASTER_FIELDS, distinct=False), MASTER_FIELDS)
    raw = [F.when(is_present(name), F.col(name)).alias(name) for name in MASTER_FIELDS[:3]]
    conditions = F.filter(split_terms("conditions"), lambda term: term != "")
    trials = newest.select(
        "trial_id", "export_id", "row_no", *raw, parse_date("start_date").alias("start_date"),
        parse_date("completion_date").alias("completion_date"), parse_count("enrollment").alias("enrollment"),
        F.coalesce(conditions, F.array().cast("array<string>")).alias("conditions"),
    )
    unidentified = V.distinct_records(records.where(~has_id)).groupBy("export_id").agg(F.count(F.lit(1)).alias("versions"))
    return MasterTable(trials, unidentified)


def trials_master_table(spark: SparkSession, base: str) -> DataFrame:
    """The typed table of current trials over all delivered exports."""
    return build_master(all_records(spark, base), export_files(spark, base)).trials


def detail_rows(records: DataFrame, files: DataFrame) -> DataFrame:
    """The entries of each trial's multi-valued fields, one row each: ``trial_id, field, position, entry`` and its parts.

    They come from the same latest versions as :func:`build_master`.  An intervention ``type: name`` and a location
    ``facility, city, country`` are taken apart; a location with fewer than two commas has no parts.
    """
    known = records.where(is_present(trial_id("nct_number")))
    newest = V.latest_versions(V.versions(known, files, DETAIL_FIELDS, distinct=False), DETAIL_FIELDS)
    pieces = lambda name: F.coalesce(F.array_distinct(F.filter(split_terms(name), lambda x: x != "")), F.array().cast("array<string>"))
    fields = F.inline(F.array(*[F.struct(F.lit(name).alias("field"), pieces(name).alias("entries")) for name in DETAIL_FIELDS]))
    entries = newest.select("trial_id", fields).select("trial_id", "field", F.posexplode("entries").alias("position", "entry"))
    entry, colon = F.col("entry"), F.instr("entry", ":")
    city = F.instr("entry", ",") + 1
    country = F.position(F.lit(","), entry, city) + 1
    part = lambda field, value: F.when(F.col("field") == field, F.trim(value))
    place = lambda value: part("locations", F.when((city > 1) & (country > 1), value))
    rest = F.length("entry")
    return entries.select(
        "trial_id", "field", (F.col("position") + 1).alias("position"), "entry",
        part("interventions", F.when(colon > 0, F.substring(entry, F.lit(1), colon - 1))).alias("intervention_type"),
        part("interventions", F.substring(entry, colon + 1, rest)).alias("intervention_name"),
        place(F.substring(entry, F.lit(1), city - 2)).alias("facility"),
        place(F.substring(entry, city, country - city - 1)).alias("city"),
        place(F.substring(entry, country, rest)).alias("country"),
    )


def trial_detail_tables(spark: SparkSession, base: str) -> DataFrame:
    """Conditions, interventions, collaborators, phases and sites of all current trials, ready to be joined."""
    return detail_rows(all_records(spark, base), export_files(spark, base))


# --- reference SQL (DuckDB) -------------------------------------------------------------

# Over trial_exports alone: the text exports need a CSV parser first.
PARSED_MASTER_SQL = f"""
WITH {dq.latest_versions_cte(MASTER_FIELDS)}
SELECT trial_id, export_id, row_no, nullif(study_title, '') AS study_title, nullif(study_status, '') AS study_status,
       nullif(study_type, '') AS study_type, {dq.date_rule('start_date')} AS start_date,
       {dq.date_rule('completion_date')} AS completion_date,
       CASE WHEN regexp_full_match(trim(enrollment, ' '), '[0-9]{{1,18}}') THEN CAST(trim(enrollment, ' ') AS BIGINT) END AS enrollment,
       array_to_string(coalesce(list_filter({dq.terms('conditions')}, lambda x: x <> ''), []), '|') AS conditions
FROM latest WHERE trial_id <> ''
"""

# Over trial_exports alone, as above.
PARSED_DETAILS_SQL = f"""
WITH {dq.latest_versions_cte(DETAIL_FIELDS)},
e AS (
    {' UNION ALL '.join(f"SELECT trial_id, '{f}' AS field, {dq.terms(f)} AS pieces FROM latest WHERE trial_id <> ''" for f in DETAIL_FIELDS)}
),
p AS (SELECT trial_id, field, unnest(pieces) AS entry, generate_subscripts(pieces, 1) AS nth FROM e),
d AS (SELECT trial_id, field, entry, min(nth) AS nth FROM p WHERE entry <> '' GROUP BY ALL),
s AS (SELECT *, string_split(entry, ',') AS place, string_split(entry, ':') AS named FROM d)
SELECT trial_id, field, CAST(row_number() OVER (PARTITION BY trial_id, field ORDER BY nth) AS INTEGER) AS position, entry,
       CASE WHEN field = 'interventions' AND len(named) > 1 THEN trim(named[1], ' ') END AS intervention_type,
       CASE WHEN field = 'interventions' THEN trim(CASE WHEN len(named) > 1 THEN array_to_string(named[2:], ':') ELSE entry END, ' ') END AS intervention_name,
       CASE WHEN field = 'locations' AND len(place) > 2 THEN trim(place[1], ' ') END AS facility,
       CASE WHEN field = 'locations' AND len(place) > 2 THEN trim(place[2], ' ') END AS city,
       CASE WHEN field = 'locations' AND len(place) > 2 THEN trim(array_to_string(place[3:], ','), ' ') END AS country
FROM s
"""
