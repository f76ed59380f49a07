"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["trial_exports", "registry_lines", "export_files", "trial_updates", "code_lists", "registration_parties"]


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
        return str(pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else pd.Timestamp(v))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float):
            return v
    if isinstance(v, (int,)) or (hasattr(v, "is_integer") and not isinstance(v, float)):
        try:
            return int(v)
        except (TypeError, ValueError):
            return v
    return v


def _sort_key(r: tuple) -> tuple:
    def one(x):
        if x is None:
            return (1, "", 0)
        if isinstance(x, (int, float)) and not isinstance(x, bool):
            return (0, "num", round(float(x), 4))
        return (0, str(type(x)), x)

    return tuple(one(x) for x in r)


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same(spark_df, base: str, sql: str, ordered: bool = False) -> None:
    got = spark_df.toPandas()
    want = duck(base, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False, name=None)]
        w = [tuple(_norm(v) for v in r) for r in want.itertuples(index=False, name=None)]
    else:
        g, w = rows(got), rows(want)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), (a, b)
