"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "propensa" / "plans" / "sql"
TABLES = ["customer_months", "model_scores", "extract_lines", "run_history",
          "candidate_models", "model_registry"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def reference_rows(base_dir: str, name: str):
    con = duck(base_dir)
    return [tuple(r) for r in con.execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float)
                 else (2, str(v)) for v in row)


def same_rows(actual, expected, rel=1e-9, abs_=1e-9) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(a) != len(e):
        return False, f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        if len(x) != len(y):
            return False, f"row {i}: width {len(x)} != {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, (float, int)) and not isinstance(v, bool):
                if not math.isclose(u, float(v), rel_tol=rel, abs_tol=abs_):
                    return False, f"row {i} col {j}: {u} != {v}\n{x}\n{y}"
            elif u != v:
                return False, f"row {i} col {j}: {u!r} != {v!r}\n{x}\n{y}"
    return True, ""
