"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["raw_events", "browser_signals", "upload_batches", "users", "signup_requests",
          "user_settings", "phq9_submissions", "feature_sheet", "risk_scores", "guide_cards",
          "documents", "labels"]


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, datetime.datetime):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, datetime.date):
        return v.strftime("%Y-%m-%d 00:00:00.000000")
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def compare(spark_df, sf_dir: str, sql: str, rel_tol: float = 1e-9) -> tuple[bool, str]:
    got = spark_df.toPandas()
    want = duck(sf_dir, sql)
    cols = list(got.columns)
    if sorted(cols) != sorted(want.columns):
        return False, f"columns differ: {cols} vs {list(want.columns)}"
    g, w = rows_of(got, cols), rows_of(want, cols)
    if len(g) != len(w):
        return False, f"row count {len(g)} vs {len(w)}"
    bad = 0
    first = None
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            same = (x == y) or (isinstance(x, float) and isinstance(y, float)
                                and math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9))
            if not same:
                bad += 1
                first = first or (a, b)
                break
    if bad:
        return False, f"{bad} rows differ; first: {first}"
    return True, f"{len(g)} rows match"
