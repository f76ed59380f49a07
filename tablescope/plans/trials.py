"""Record-level jobs over the landed export records (``trial_exports``).

Every job takes ``(spark, base)`` where ``base`` is a folder of Parquet tables, and
returns a lazy DataFrame.  The rows are the export records as landed: repeats are
kept unless a job says otherwise, and raw strings are compared exactly.

The ``*_SQL`` constants state the same results in DuckDB SQL over the same tables;
the test-suite compares each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.functions.dates import months_between_dates, parse_date
from tablescope.functions.text import collapse_whitespace, is_missing, is_present, parse_count, trial_id
from tablescope.operators import analyses, quantiles, terms
from tablescope.operators.versions import distinct_records
from tablescope.plans import duckdb_sql as dq
from tablescope.sources.tables import trial_exports
from tablescope.storage import stored

# Fields the four analyses need; a record missing all of them is useless to them.
REQUIRED_TEXT_FIELDS = ["study_type", "conditions", "study_status"]
REQUIRED_DATE_FIELDS = ["start_date", "completion_date"]
# Study types need at least this many rows to be reported.
MIN_STUDY_TYPE_ROWS = 8
# The number of condition terms ranked.
TOP_TERMS = 10
# Spellings that mark a condition as diabetes-related (case-sensitive substrings).
DIABETES_KEYWORDS = ["Diabetes", "diabetes"]
# Status of trials that finished.
COMPLETED = "COMPLETED"
# Keywords of the cancer trend, matched ignoring case.
CANCER_KEYWORDS = ["cancer", "carcinoma", "melanoma"]
# A trial id as the registry issues it.
WELL_FORMED_ID = r"^TRX[0-9]{8}\z"
# Categorical fields whose values are counted.
CATEGORY_FIELDS = ["study_type", "study_status", "funder_type"]


# --- cleaning ---------------------------------------------------------------------------

def normalize_dates(df: DataFrame, columns=REQUIRED_DATE_FIELDS, first_day: bool = False) -> DataFrame:
    """Replace each date string column by its parsed date, in place; other columns untouched."""
    return df.withColumns({c: parse_date(c, first_day) for c in columns})


def clean_trial_dates(spark: SparkSession, base: str) -> DataFrame:
    """Export records with start and completion dates parsed into dates."""
    return normalize_dates(trial_exports(spark, base))


def normalize_dates_first_day(spark: SparkSession, base: str) -> DataFrame:
    """Parsed start and completion dates, year-month values completed to the 1st."""
    df = trial_exports(spark, base)
    return df.select(
        "nct_number",
        "export_id",
        "row_no",
        parse_date("start_date", first_day=True).alias("start_date"),
        parse_date("completion_date", first_day=True).alias("completion_date"),
    )


def _blank_required(df: DataFrame) -> DataFrame:
    cond = None
    for c in REQUIRED_TEXT_FIELDS:
        t = is_missing(c)
        cond = t if cond is None else cond & t
    for c in REQUIRED_DATE_FIELDS:
        cond = cond & parse_date(c).isNull()
    return df.where(cond)


def blank_required_rows(spark: SparkSession, base: str) -> DataFrame:
    """Records missing every field the four analyses need (dates after parsing)."""
    return _blank_required(trial_exports(spark, base)).select("nct_number", "export_id", "row_no")


def blank_required_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of records missing every field the four analyses need."""
    return analyses.row_count(_blank_required(trial_exports(spark, base)), "blank_rows")


# --- question 1: study types ------------------------------------------------------------

def study_type_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Rows per study type with at least eight rows, most frequent first."""
    return analyses.category_frequencies(trial_exports(spark, base), "study_type", MIN_STUDY_TYPE_ROWS)


def study_type_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Rows that fall in study types with at least eight rows."""
    return analyses.coverage(study_type_frequency(spark, base), "frequency", "contributed_rows_q1")


# --- question 2: condition terms --------------------------------------------------------

def condition_terms(spark: SparkSession, base: str) -> DataFrame:
    """One row per trimmed condition term, empty terms kept."""
    return terms.explode_terms(trial_exports(spark, base), "conditions", out="condition")


def condition_term_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of condition terms, empty ones included."""
    return analyses.row_count(condition_terms(spark, base), "contributed_rows_q2")


def top_conditions(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent non-empty condition terms."""
    t = terms.explode_terms(trial_exports(spark, base), "conditions", out="condition", keep_empty=False)
    return terms.top_terms(t, TOP_TERMS, term="condition")


# --- question 3: durations --------------------------------------------------------------

def _durations(spark: SparkSession, base: str, keep=("nct_number", "export_id", "row_no")) -> DataFrame:
    df = trial_exports(spark, base).select(
        *keep,
        parse_date("start_date").alias("start_date"),
        parse_date("completion_date").alias("completion_date"),
    )
    return analyses.with_duration(df, "start_date", "completion_date")


def trial_durations(spark: SparkSession, base: str) -> DataFrame:
    """Records with both dates parsed and their duration in months."""
    return _durations(spark, base)


def duration_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Number of records whose start and completion dates both parse."""
    return analyses.row_count(_durations(spark, base, keep=()), "contributed_rows_q3")


def mean_trial_duration(spark: SparkSession, base: str) -> DataFrame:
    """Mean duration in months over records with both dates, two decimals."""
    # A record without both dates has no duration, which the mean skips; a filter would parse the dates again.
    months = months_between_dates(parse_date("completion_date"), parse_date("start_date"))
    durations = trial_exports(spark, base).select(months.alias("duration_months"))
    return analyses.mean_rounded(durations, "duration_months", 2, "average_duration_months")


def duration_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, stddev, min, approximate quartiles and max of durations."""
    d = _durations(spark, base, keep=())
    q = quantiles.approx_quantiles(d, "duration_months", [0.25, 0.5, 0.75])
    return d.agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("duration_months").alias("mean"),
        F.stddev_samp("duration_months").alias("stddev"),
        F.min("duration_months").alias("min"),
        q[0].alias("q25"),
        q[1].alias("q50"),
        q[2].alias("q75"),
        F.max("duration_months").alias("max"),
    )


def exact_duration_quartiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact discrete quartiles of durations."""
    d = _durations(spark, base, keep=())
    out = quantiles.exact_quantiles(d, "duration_months", [0.25, 0.5, 0.75])
    return out.select("n", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"))


def duration_by_study_type(spark: SparkSession, base: str) -> DataFrame:
    """Records with both dates and their mean duration, per exact study type."""
    d = _durations(spark, base, keep=("study_type",))
    return d.groupBy("study_type").agg(
        F.count(F.lit(1)).alias("trials"), F.avg("duration_months").alias("mean_duration_months")
    )


# --- question 4: diabetes trend ---------------------------------------------------------

def _completed_with(spark: SparkSession, base: str, keywords, ignore_case: bool = False) -> DataFrame:
    df = trial_exports(spark, base).select("study_status", "conditions", "completion_date")
    rows = analyses.keyword_rows(df, "conditions", keywords, status=COMPLETED, ignore_case=ignore_case)
    years = rows.select(F.year(parse_date("completion_date")).alias("completion_year"))
    return years.where(F.col("completion_year").isNotNull())


def diabetes_completion_years(spark: SparkSession, base: str) -> DataFrame:
    """Completion year of each completed record that mentions diabetes."""
    return _completed_with(spark, base, DIABETES_KEYWORDS)


def diabetes_trial_count(spark: SparkSession, base: str) -> DataFrame:
    """Completed, dated records that mention diabetes."""
    return analyses.row_count(diabetes_completion_years(spark, base), "contributed_rows_q4")


def diabetes_trials_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Completed diabetes-related records per completion year, oldest first."""
    years = diabetes_completion_years(spark, base)
    return years.groupBy("completion_year").agg(F.count(F.lit(1)).alias("diabetes_trials")).orderBy("completion_year")


def keyword_trials_by_year(spark: SparkSession, base: str, keywords=CANCER_KEYWORDS) -> DataFrame:
    """Completed records mentioning any keyword (ignoring case) per completion year."""
    years = _completed_with(spark, base, keywords, ignore_case=True)
    return years.groupBy("completion_year").agg(F.count(F.lit(1)).alias("trials")).orderBy("completion_year")


def condition_trends_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Completed records per condition term and completion year, each term once per record."""
    df = trial_exports(spark, base).where(F.col("study_status") == F.lit(COMPLETED))
    df = df.select("export_id", "row_no", "conditions", F.year(parse_date("completion_date")).alias("completion_year"))
    df = df.where(F.col("completion_year").isNotNull())
    per_row = terms.distinct_terms_per_row(df, "conditions", ["completion_year"], out="condition")
    return per_row.groupBy("condition", "completion_year").agg(F.count(F.lit(1)).alias("trials"))


def start_year_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records per start year and exact study type."""
    df = trial_exports(spark, base).select(F.year(parse_date("start_date")).alias("start_year"), "study_type")
    df = df.where(F.col("start_year").isNotNull())
    return df.groupBy("start_year", "study_type").agg(F.count(F.lit(1)).alias("trials"))


# --- categorical fields -----------------------------------------------------------------

def rare_category_values(spark: SparkSession, base: str) -> DataFrame:
    """Values of the categorical fields held by fewer than eight rows."""
    return analyses.rare_values(trial_exports(spark, base), CATEGORY_FIELDS, MIN_STUDY_TYPE_ROWS)


def enrollment_by_funder_type(spark: SparkSession, base: str) -> DataFrame:
    """Records, parsed enrollments, their total and mean per exact funder type."""
    df = trial_exports(spark, base).select("funder_type", parse_count("enrollment").alias("n"))
    return df.groupBy("funder_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("n").alias("with_enrollment"),
        F.sum(F.col("n").cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_enrollment"),
        F.avg(F.col("n").cast("double")).alias("mean_enrollment"),
    )


def enrollment_quartiles_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Records with a parsed enrollment and its approximate quartiles, per study type."""
    df = trial_exports(spark, base).select("study_type", parse_count("enrollment").alias("n"))
    df = df.where(F.col("n").isNotNull())
    q = quantiles.approx_quantiles(df, "n", [0.25, 0.5, 0.75], accuracy=10_000)
    return df.groupBy("study_type").agg(
        F.count(F.lit(1)).alias("records"), q[0].alias("q25"), q[1].alias("q50"), q[2].alias("q75")
    )


def sponsor_trial_counts(spark: SparkSession, base: str) -> DataFrame:
    """Records and distinct trials per exact lead sponsor, largest first."""
    df = trial_exports(spark, base).select("sponsor", trial_id("nct_number").alias("trial_id"))
    # Two-step distinct count: (sponsor, trial) pairs are de-duplicated with partial
    # aggregation first, so a sponsor holding a large share of rows is pre-reduced
    # on every task before the shuffle.
    pairs = df.groupBy("sponsor", "trial_id").agg(F.count(F.lit(1)).alias("records"))
    out = pairs.groupBy("sponsor").agg(F.sum("records").cast("bigint").alias("records"), F.count(F.lit(1)).alias("trials"))
    return out.orderBy(F.col("records").desc(), F.col("sponsor").asc())


def phase_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Records per trial phase; a phase listed twice in a record counts once."""
    df = trial_exports(spark, base).where(is_present("phases"))
    per_row = terms.distinct_terms_per_row(df, "phases", [], out="phase")
    return per_row.groupBy("phase").agg(F.count(F.lit(1)).alias("records"))


def _per_row_counts(values):
    """Array of (value, n) structs: each distinct value of an array with its count in that array.

    Counting inside the row keeps the per-record step free of any shuffle; only the
    final per-value totals are aggregated across tasks.
    """
    uniq = F.array_distinct(values)
    return F.transform(uniq, lambda v: F.struct(v.alias("value"), F.size(F.filter(values, lambda x: x.eqNullSafe(v))).alias("n")))


def intervention_type_counts(spark: SparkSession, base: str) -> DataFrame:
    """Interventions, and records holding one, per intervention type (text before the first ':')."""
    df = trial_exports(spark, base).where(F.col("interventions").isNotNull())
    pieces = F.filter(F.split("interventions", "\\|", -1), lambda p: p != F.lit(""))
    kinds = F.transform(pieces, lambda p: F.when(F.instr(p, ":") > 0, F.trim(F.substring_index(p, ":", 1))))
    per_row = df.select(F.explode(_per_row_counts(kinds)).alias("c"))
    return per_row.groupBy(F.col("c.value").alias("intervention_type")).agg(
        F.sum("c.n").cast("bigint").alias("interventions"), F.count(F.lit(1)).alias("records")
    )


def location_country_counts(spark: SparkSession, base: str) -> DataFrame:
    """Sites and records per country: the text after a site's second comma."""
    df = trial_exports(spark, base).where(F.col("locations").isNotNull())
    sites = F.filter(F.split("locations", "\\|", -1), lambda p: p != F.lit(""))

    def country(site):
        parts = F.split(site, ",", 3)
        return F.when(F.size(parts) >= 3, F.trim(F.get(parts, 2)))

    per_row = df.select(F.explode(_per_row_counts(F.transform(sites, country))).alias("c"))
    return per_row.groupBy(F.col("c.value").alias("country")).agg(
        F.sum("c.n").cast("bigint").alias("sites"), F.count(F.lit(1)).alias("records")
    )


def condition_case_variants(spark: SparkSession, base: str) -> DataFrame:
    """Condition terms spelled differently only by letter case."""
    t = terms.explode_terms(trial_exports(spark, base), "conditions", out="term", keep_empty=False)
    spellings = t.groupBy(F.lower("term").alias("term_key"), "term").agg(F.count(F.lit(1)).alias("n"))
    out = spellings.groupBy("term_key").agg(
        F.count(F.lit(1)).cast("int").alias("spellings"), F.sum("n").cast("bigint").alias("occurrences")
    )
    return out.where(F.col("spellings") >= 2)


def condition_cooccurrence(spark: SparkSession, base: str, min_records: int = 5) -> DataFrame:
    """Pairs of different condition terms found together in at least ``min_records`` records."""
    df = trial_exports(spark, base).where(F.col("conditions").isNotNull())
    trimmed = F.transform(F.split("conditions", "\\|", -1), lambda p: F.trim(p))
    uniq = F.array_sort(F.array_distinct(F.filter(trimmed, lambda p: p != F.lit(""))))
    rows = df.select(uniq.alias("t")).where(F.size("t") >= 2)
    # Each term of a record, then each later one: the pairs of a record are never held together.
    firsts = rows.select("t", F.posexplode("t").alias("i", "term_a"))
    pairs = firsts.select("term_a", F.explode(F.slice("t", F.col("i") + 2, F.size("t"))).alias("term_b"))
    counts = pairs.groupBy("term_a", "term_b").agg(F.count(F.lit(1)).alias("records"))
    return counts.where(F.col("records") >= F.lit(min_records))


def duplicate_titles(spark: SparkSession, base: str) -> DataFrame:
    """Normalised titles shared by at least two distinct trials."""
    df = trial_exports(spark, base).select(
        F.lower(collapse_whitespace("study_title")).alias("title_key"), trial_id("nct_number").alias("trial_id")
    )
    pairs = df.distinct()
    out = pairs.groupBy("title_key").agg(F.count(F.lit(1)).alias("trials"))
    return out.where(F.col("trials") >= 2)


def condition_term_normalisation(spark: SparkSession, base: str) -> DataFrame:
    """Each condition term with its occurrences and the most frequent of its spellings.

    Spellings are the same term when they differ only in white space and letter case; ties go to the
    smallest in code-point order.
    """
    found = terms.explode_terms(trial_exports(spark, base), "conditions", out="condition")
    counts = terms.term_counts(found, "condition", "occurrences")
    counts = counts.withColumn("term_key", F.lower(F.trim(F.regexp_replace("condition", r"\p{IsWhite_Space}+", " ")))).where("term_key <> ''")
    preferred = F.min(F.struct(-F.col("occurrences"), F.col("condition").alias("spelling"))).over(Window.partitionBy("term_key"))
    return counts.select("condition", "occurrences", preferred.spelling.alias("normalised_condition"))


def enrollment_outliers(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Records whose enrollment lies more than ``k`` quartile ranges outside the quartiles of their study type."""
    df = trial_exports(spark, base).select("nct_number", "export_id", "row_no", "study_type", parse_count("enrollment").alias("enrollment"))
    df = df.where(F.col("enrollment").isNotNull())
    # Stored, so that the join knows how small the table of quartiles is.
    quartiles = stored(quantiles.exact_quantiles_by(df, "study_type", "enrollment", [25, 75]).toDF("type", "q25", "q75"), "quartiles")
    margin = k * (F.col("q75") - F.col("q25"))
    far = (F.col("enrollment") < F.col("q25") - margin) | (F.col("enrollment") > F.col("q75") + margin)
    return df.join(quartiles, F.col("study_type").eqNullSafe(F.col("type")) & far).drop("type")


def resolve_malformed_trial_ids(spark: SparkSession, base: str) -> DataFrame:
    """Records with a malformed trial id and the trial that they belong to, if only one is possible.

    Possible are well-formed ids that begin with the malformed one and occur with the same title and sponsor;
    an unknown title or sponsor equals none.
    """
    same = ["study_title", "sponsor"]
    rows = trial_exports(spark, base).select("nct_number", "export_id", "row_no", *same, trial_id("nct_number").alias("id"))
    good = F.coalesce(F.col("id").rlike(WELL_FORMED_ID), F.lit(False))
    malformed = distinct_records(rows.where(~good))
    # Only ids that share title and sponsor with a malformed one are spread over their beginnings.
    known = rows.where(good).join(malformed.select(*same), same, "left_semi").select(*same, "id").distinct()
    begins = known.select(*same, "id", F.explode(F.sequence(F.lit(0), F.length("id") - 1)).alias("n"))
    begins = begins.groupBy(*same, F.substring("id", F.lit(1), F.col("n")).alias("begin"))
    matches = begins.agg(F.count(F.lit(1)).alias("found"), F.min("id").alias("first"))
    out = malformed.join(matches.withColumnRenamed("begin", "id"), [*same, "id"], "left")
    return out.select("nct_number", "export_id", "row_no", F.coalesce("found", F.lit(0)).alias("candidates"),
                      F.when(F.col("found") == 1, F.col("first")).alias("resolved_trial_id"))


# --- reference SQL (DuckDB) -------------------------------------------------------------

_SD = dq.date_rule("start_date")
_CD = dq.date_rule("completion_date")

CLEAN_TRIAL_DATES_SQL = f"""
SELECT nct_number, export_id, row_no, study_title, acronym, study_status, conditions, interventions,
       sponsor, collaborators, phases, enrollment, funder_type, study_type,
       {_SD} AS start_date, primary_completion_date, {_CD} AS completion_date,
       first_posted, last_update_posted, locations
FROM trial_exports
"""

NORMALIZE_DATES_FIRST_DAY_SQL = f"""
SELECT nct_number, export_id, row_no,
       {dq.date_rule('start_date', True)} AS start_date,
       {dq.date_rule('completion_date', True)} AS completion_date
FROM trial_exports
"""

_BLANK = f"""
FROM trial_exports
WHERE (study_type IS NULL OR study_type = '') AND (conditions IS NULL OR conditions = '')
  AND (study_status IS NULL OR study_status = '') AND {_SD} IS NULL AND {_CD} IS NULL
"""
BLANK_REQUIRED_ROWS_SQL = "SELECT nct_number, export_id, row_no " + _BLANK
BLANK_REQUIRED_COUNT_SQL = "SELECT count(*) AS blank_rows " + _BLANK

STUDY_TYPE_FREQUENCY_SQL = """
SELECT study_type, count(*) AS frequency FROM trial_exports WHERE study_type IS NOT NULL
GROUP BY study_type HAVING count(*) >= 8 ORDER BY frequency DESC, study_type
"""
STUDY_TYPE_COVERAGE_SQL = f"SELECT CAST(sum(frequency) AS BIGINT) AS contributed_rows_q1 FROM ({STUDY_TYPE_FREQUENCY_SQL})"

_TERMS = f"""
SELECT unnest({dq.terms('conditions')}) AS condition FROM trial_exports
WHERE conditions IS NOT NULL AND conditions <> ''
"""
CONDITION_TERMS_SQL = _TERMS
CONDITION_TERM_COUNT_SQL = f"SELECT count(*) AS contributed_rows_q2 FROM ({_TERMS})"
TOP_CONDITIONS_SQL = f"""
SELECT condition, count(*) AS frequency FROM ({_TERMS}) WHERE condition <> ''
GROUP BY condition ORDER BY frequency DESC, condition LIMIT 10
"""

_DUR = f"""
SELECT nct_number, export_id, row_no, study_type, s AS start_date, c AS completion_date,
       {dq.months_between('c', 's')} AS duration_months
FROM (SELECT *, {_SD} AS s, {_CD} AS c FROM trial_exports) WHERE s IS NOT NULL AND c IS NOT NULL
"""
TRIAL_DURATIONS_SQL = f"SELECT nct_number, export_id, row_no, start_date, completion_date, duration_months FROM ({_DUR})"
DURATION_COVERAGE_SQL = f"SELECT count(*) AS contributed_rows_q3 FROM ({_DUR})"
MEAN_TRIAL_DURATION_SQL = f"SELECT {dq.round2('avg(duration_months)')} AS average_duration_months FROM ({_DUR})"
EXACT_DURATION_QUARTILES_SQL = f"""
SELECT count(*) AS n, quantile_disc(duration_months, 0.25) AS q25, quantile_disc(duration_months, 0.5) AS q50,
       quantile_disc(duration_months, 0.75) AS q75 FROM ({_DUR})
"""
DURATION_BY_STUDY_TYPE_SQL = f"""
SELECT study_type, count(*) AS trials, avg(duration_months) AS mean_duration_months FROM ({_DUR}) GROUP BY study_type
"""

_DIAB = f"""
SELECT CAST(year({_CD}) AS INTEGER) AS completion_year FROM trial_exports
WHERE study_status = 'COMPLETED' AND (conditions LIKE '%Diabetes%' OR conditions LIKE '%diabetes%')
  AND {_CD} IS NOT NULL
"""
DIABETES_COMPLETION_YEARS_SQL = _DIAB
DIABETES_TRIAL_COUNT_SQL = f"SELECT count(*) AS contributed_rows_q4 FROM ({_DIAB})"
DIABETES_TRIALS_BY_YEAR_SQL = f"""
SELECT completion_year, count(*) AS diabetes_trials FROM ({_DIAB}) GROUP BY completion_year ORDER BY completion_year
"""
KEYWORD_TRIALS_BY_YEAR_SQL = f"""
SELECT CAST(year({_CD}) AS INTEGER) AS completion_year, count(*) AS trials FROM trial_exports
WHERE study_status = 'COMPLETED' AND (lower(conditions) LIKE '%cancer%' OR lower(conditions) LIKE '%carcinoma%'
      OR lower(conditions) LIKE '%melanoma%') AND {_CD} IS NOT NULL
GROUP BY 1 ORDER BY 1
"""
CONDITION_TRENDS_BY_YEAR_SQL = f"""
WITH r AS (
    SELECT export_id, row_no, CAST(year({_CD}) AS INTEGER) AS completion_year,
           list_distinct(list_filter({dq.terms('conditions')}, lambda x: x <> '')) AS t
    FROM trial_exports WHERE study_status = 'COMPLETED' AND {_CD} IS NOT NULL AND conditions IS NOT NULL
)
SELECT condition, completion_year, count(*) AS trials
FROM (SELECT completion_year, unnest(t) AS condition FROM r) GROUP BY condition, completion_year
"""
START_YEAR_COUNTS_SQL = f"""
SELECT CAST(year({_SD}) AS INTEGER) AS start_year, study_type, count(*) AS trials FROM trial_exports
WHERE {_SD} IS NOT NULL GROUP BY 1, 2
"""
RARE_CATEGORY_VALUES_SQL = """
SELECT column_name, value, count(*) AS count FROM (
    SELECT 'study_type' AS column_name, study_type AS value FROM trial_exports
    UNION ALL SELECT 'study_status', study_status FROM trial_exports
    UNION ALL SELECT 'funder_type', funder_type FROM trial_exports
) WHERE value IS NOT NULL GROUP BY column_name, value HAVING count(*) < 8
"""
_ENROLL = "CASE WHEN regexp_full_match(trim(enrollment, ' '), '[0-9]{1,18}') THEN CAST(trim(enrollment, ' ') AS BIGINT) END"
ENROLLMENT_BY_FUNDER_TYPE_SQL = f"""
SELECT funder_type, count(*) AS records, count(n) AS with_enrollment,
       CAST(sum(n) AS DECIMAL(38,0)) AS total_enrollment, avg(n) AS mean_enrollment
FROM (SELECT funder_type, {_ENROLL} AS n FROM trial_exports) GROUP BY funder_type
"""
SPONSOR_TRIAL_COUNTS_SQL = f"""
SELECT sponsor, count(*) AS records, count(DISTINCT {dq.trial_id()}) AS trials FROM trial_exports
GROUP BY sponsor ORDER BY records DESC, sponsor
"""
PHASE_DISTRIBUTION_SQL = f"""
SELECT phase, count(*) AS records FROM (
    SELECT unnest(list_distinct(list_filter({dq.terms('phases')}, lambda x: x <> ''))) AS phase
    FROM trial_exports WHERE phases IS NOT NULL AND phases <> ''
) GROUP BY phase
"""
INTERVENTION_TYPE_COUNTS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, interventions FROM trial_exports WHERE interventions IS NOT NULL),
p AS (SELECT rid, unnest(string_split(interventions, '|')) AS piece FROM r),
t AS (SELECT rid, CASE WHEN strpos(piece, ':') > 0 THEN trim(split_part(piece, ':', 1), ' ') END AS intervention_type
      FROM p WHERE piece <> '')
SELECT intervention_type, count(*) AS interventions, count(DISTINCT rid) AS records FROM t GROUP BY intervention_type
"""
LOCATION_COUNTRY_COUNTS_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, locations FROM trial_exports WHERE locations IS NOT NULL),
p AS (SELECT rid, unnest(string_split(locations, '|')) AS site FROM r),
t AS (SELECT rid, CASE WHEN length(site) - length(replace(site, ',', '')) >= 2
                       THEN trim(substr(site, strpos(site, ',') + strpos(substr(site, strpos(site, ',') + 1), ',') + 1), ' ')
                  END AS country
      FROM p WHERE site <> '')
SELECT country, count(*) AS sites, count(DISTINCT rid) AS records FROM t GROUP BY country
"""
CONDITION_CASE_VARIANTS_SQL = f"""
WITH t AS (SELECT unnest({dq.terms('conditions')}) AS term FROM trial_exports
           WHERE conditions IS NOT NULL AND conditions <> '')
SELECT lower(term) AS term_key, CAST(count(DISTINCT term) AS INTEGER) AS spellings, count(*) AS occurrences
FROM t WHERE term <> '' GROUP BY lower(term) HAVING count(DISTINCT term) >= 2
"""
CONDITION_COOCCURRENCE_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid,
                  list_distinct(list_filter({dq.terms('conditions')}, lambda x: x <> '')) AS t
           FROM trial_exports WHERE conditions IS NOT NULL),
u AS (SELECT rid, unnest(t) AS term FROM r)
SELECT a.term AS term_a, b.term AS term_b, count(*) AS records
FROM u a JOIN u b ON a.rid = b.rid AND a.term < b.term
GROUP BY 1, 2 HAVING count(*) >= 5
"""
DUPLICATE_TITLES_SQL = f"""
SELECT lower(regexp_replace(regexp_replace(study_title, '[ \\t\\r\\n]+', ' ', 'g'), '^ | $', '', 'g')) AS title_key,
       count(DISTINCT {dq.trial_id()}) AS trials
FROM trial_exports GROUP BY 1 HAVING count(DISTINCT {dq.trial_id()}) >= 2
"""
CONDITION_TERM_NORMALISATION_SQL = f"""
WITH t AS (SELECT unnest({dq.terms('conditions')}) AS condition FROM trial_exports),
c AS (SELECT condition, count(*) AS occurrences,
             lower(trim(regexp_replace(condition, '[\\t-\\r \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+', ' ', 'g'), ' ')) AS k
      FROM t GROUP BY condition)
SELECT condition, occurrences, first_value(condition) OVER (PARTITION BY k ORDER BY occurrences DESC, condition) AS normalised_condition
FROM c WHERE k <> ''
"""
ENROLLMENT_OUTLIERS_SQL = f"""
WITH e AS (SELECT nct_number, export_id, row_no, study_type, {_ENROLL} AS enrollment FROM trial_exports),
r AS (SELECT *, count(*) OVER (PARTITION BY study_type ORDER BY enrollment) AS upto, count(*) OVER (PARTITION BY study_type) AS n
      FROM e WHERE enrollment IS NOT NULL),
q AS (SELECT study_type AS t, min(enrollment) FILTER (upto >= 0.25 * n) AS q25, min(enrollment) FILTER (upto >= 0.75 * n) AS q75
      FROM r GROUP BY study_type)
SELECT nct_number, export_id, row_no, study_type, enrollment, q25, q75 FROM r JOIN q ON study_type IS NOT DISTINCT FROM t
WHERE enrollment < q25 - 3 * (q75 - q25) OR enrollment > q75 + 3 * (q75 - q25)
"""
RESOLVE_MALFORMED_TRIAL_IDS_SQL = f"""
WITH r AS (SELECT DISTINCT nct_number, export_id, row_no, study_title, sponsor, {dq.trial_id()} AS id,
                  coalesce(regexp_full_match({dq.trial_id()}, 'TRX[0-9]{{8}}'), false) AS good FROM trial_exports)
SELECT b.nct_number, b.export_id, b.row_no, count(DISTINCT g.id) AS candidates,
       CASE WHEN count(DISTINCT g.id) = 1 THEN min(g.id) END AS resolved_trial_id
FROM r b LEFT JOIN r g ON g.good AND g.study_title = b.study_title AND g.sponsor = b.sponsor AND starts_with(g.id, b.id)
WHERE NOT b.good GROUP BY b.nct_number, b.export_id, b.row_no
"""
