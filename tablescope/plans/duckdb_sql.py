"""DuckDB spellings of the library's rules, for reference SQL that checks the Spark jobs.

Each function returns a SQL expression text.  The rules mirror
:mod:`tablescope.functions`: same digit-run date rule, same duration, same term split.
"""

from __future__ import annotations


def date_rule(col: str, first_day: bool = False) -> str:
    """DuckDB expression parsing ``col`` by the digit-run rule."""
    runs = f"regexp_extract_all({col}, '[0-9]+')"
    p1 = f"TRY_CAST(({runs})[1] AS INTEGER)"
    p2 = f"TRY_CAST(({runs})[2] AS INTEGER)"
    p3 = f"TRY_CAST(({runs})[3] AS INTEGER)"
    year = f"(CASE WHEN {p1} > 1900 THEN {p1} WHEN {p3} > 1900 THEN {p3} END)"
    day = f"(CASE WHEN {p1} > 1900 THEN {p3} WHEN {p3} > 1900 THEN {p1} END)"
    if first_day:
        day = f"(CASE WHEN len({runs}) = 2 AND {p1} > 1900 THEN 1 ELSE {day} END)"
    return f"(CASE WHEN {year} <= 9999 THEN TRY(make_date({year}, {p2}, {day})) END)"


def months_between(end: str, start: str) -> str:
    """DuckDB expression of fractional months from ``start`` to ``end``, 8 decimals."""
    whole = f"(12 * (year({end}) - year({start})) + (month({end}) - month({start})))"
    same = f"(day({end}) = day({start}) OR ({end} = last_day({end}) AND {start} = last_day({start})))"
    frac = f"(CASE WHEN {same} THEN 0 ELSE (day({end}) - day({start})) / 31.0 END)"
    return f"round({whole} + {frac}, 8)"


def trial_id(col: str = "nct_number") -> str:
    """DuckDB expression of the canonical trial id."""
    return f"upper(trim({col}, ' '))"


def terms(col: str) -> str:
    """DuckDB list of the pieces of ``col`` split on '|', each trimmed of spaces."""
    return f"list_transform(string_split({col}, '|'), lambda x: trim(x, ' '))"


def round2(expr: str) -> str:
    """Round half away from zero to 2 decimals on the decimal value, as Spark does."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 10)), 2) AS DOUBLE)"


def utc_day(col: str) -> str:
    """DuckDB UTC calendar date of a timestamp with time zone."""
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def latest_versions_cte(columns: list[str]) -> str:
    """CTE text ``latest`` holding each trial's newest version with ``columns`` and ``versions``."""
    cols = ", ".join(f"r.{c}" for c in columns)
    return f"""
    recs AS (
        SELECT DISTINCT ON (export_id, row_no) * FROM trial_exports ORDER BY export_id, row_no
    ),
    vers AS (
        SELECT {trial_id('r.nct_number')} AS trial_id, {date_rule('r.last_update_posted')} AS updated,
               f.exported_at, r.export_id, r.row_no, {cols}
        FROM recs r LEFT JOIN export_files f USING (export_id)
    ),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY updated DESC NULLS LAST,
                   exported_at DESC NULLS LAST, export_id DESC, row_no DESC) AS rn,
                  count(*) OVER (PARTITION BY trial_id) AS versions
        FROM vers
    ),
    latest AS (SELECT * FROM ranked WHERE rn = 1)
    """
