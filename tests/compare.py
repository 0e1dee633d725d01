"""Comparing a Spark result with an expected table, with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("bar_feed", "assets", "signal_scores", "intraday_scores", "vendor_files", "vendor_cells", "strategy_params")


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _close(a, b, rtol, atol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= atol + rtol * max(abs(a), abs(b))
    if hasattr(a, "tzinfo") and getattr(a, "tzinfo", None) is not None:
        a = a.replace(tzinfo=None)
    if hasattr(b, "tzinfo") and getattr(b, "tzinfo", None) is not None:
        b = b.replace(tzinfo=None)
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key, rtol=1e-7, atol=1e-9, tol=None):
    """Same columns in the same order, same rows by key, values within tolerance."""
    tol = tol or {}
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    key = list(key)
    if key:
        a = actual.sort_values(key, kind="mergesort").reset_index(drop=True)
        e = expected.sort_values(key, kind="mergesort").reset_index(drop=True)
    else:
        a, e = actual.reset_index(drop=True), expected.reset_index(drop=True)
    bad = []
    for c in a.columns:
        r, t = tol.get(c, (rtol, atol))
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if not _close(x, y, r, t):
                bad.append((c, i, x, y, {k: a[k][i] for k in key}))
                break
    assert not bad, bad[:10]


def spark_pdf(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns) if df.columns else pd.DataFrame()


def duck_for(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
