"""Helpers to compare a Spark result with a SQL statement run by DuckDB over the
same Parquet tables (used by the test-suite and available to users checking jobs)."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd


def duckdb_result(sql: str, table_dir: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every ``<table_dir>/*.parquet`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(table_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(table_dir, f)}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (list, dict, str)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in sorted(v.items())}
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return _as_dt(a) == _as_dt(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel) for k in a)
    return a == b


def _as_dt(d: dt.date) -> dt.datetime:
    return d if isinstance(d, dt.datetime) else dt.datetime(d.year, d.month, d.day)


def compare_frames(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between two results as text (empty when equal up to row order)."""
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns {list(got.columns)} != {list(want.columns)}"]
    rows_g = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=repr)
    rows_w = sorted((tuple(_norm(v) for v in r) for r in want.itertuples(index=False)), key=repr)
    if len(rows_g) != len(rows_w):
        problems.append(f"row count {len(rows_g)} != {len(rows_w)}")
    for g, w in zip(rows_g, rows_w):
        if not all(_close(x, y, rel) for x, y in zip(g, w)):
            problems.append(f"{g} != {w}")
            if len(problems) > 5:
                break
    return problems
