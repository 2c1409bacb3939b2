"""Comparison of a Spark DataFrame with DuckDB SQL over the same table folder."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb

TABLES = ["weather_silver", "weather_locations", "weather_responses", "run_manifests"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def same_rows(df, sql: str, tables_dir: str, ordered: bool = False) -> tuple[bool, str]:
    """Compare a Spark DataFrame with DuckDB SQL over the same tables, as multisets (or in order)."""
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    con = duck(tables_dir)
    want = [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    if got == want:
        return True, ""
    extra = [r for r in got if r not in set(want)][:5]
    missing = [r for r in want if r not in set(got)][:5]
    return False, f"{len(got)} rows vs {len(want)}; spark only {extra}; sql only {missing}"
