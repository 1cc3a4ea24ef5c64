"""Comparison of Spark results with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with one view per Parquet table of ``data_dir``."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if hasattr(v, "asDict"):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return [_norm(x) for x in v.values()]
    return v


def _close(a, b, tol=1e-6, abs_tol=None) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) and type(a) is type(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol if abs_tol is None else abs_tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, tol, abs_tol) for x, y in zip(a, b))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(df, data_dir: str, sql: str, abs_tol: float | None = None, tol: float = 1e-6):
    """The Spark result and the DuckDB result hold the same rows, in any order.

    Numbers agree to ``tol`` relatively, or to ``abs_tol`` absolutely when given.
    """
    cols, expected = duck_rows(data_dir, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, tol, abs_tol) for a, b in zip(g, w)), f"row {g} != {w}"
