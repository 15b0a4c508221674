"""Helpers to compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["pos_lines", "promo_calendar", "export_files", "export_rows"]


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, pd.Timestamp):
        return value.date()
    if isinstance(value, dt.datetime):
        return value.date()
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in frame[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))
    return rows


def _sort_key(row: tuple) -> tuple:
    key = []
    for v in row:
        if v is None:
            key.append((2, ""))
        elif isinstance(v, bool):
            key.append((0, str(v)))
        elif isinstance(v, int):
            key.append((1, float(v)))
        elif isinstance(v, float):
            key.append((1, float(f"{v:.6e}")))
        else:
            key.append((0, str(v)))
    return tuple(key)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare_frames(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    rel: float = 1e-9,
    abs_tol: float = 1e-9,
    keys: list[str] | None = None,
) -> list[str]:
    """Differences between two result frames as multisets (empty when they agree)."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        return [f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"]
    columns = list(expected.columns)
    if len(actual) != len(expected):
        problems.append(f"row counts differ: {len(actual)} vs {len(expected)}")
    order = columns
    if keys:
        order = keys + [c for c in columns if c not in keys]
    idx = [columns.index(c) for c in order]
    left = sorted(_rows(actual, columns), key=lambda r: _sort_key(tuple(r[i] for i in idx)))
    right = sorted(_rows(expected, columns), key=lambda r: _sort_key(tuple(r[i] for i in idx)))
    for n, (a, b) in enumerate(zip(left, right)):
        bad = [c for c, x, y in zip(columns, a, b) if not _close(x, y, rel, abs_tol)]
        if bad:
            problems.append(f"row {n} differs in {bad}: {a} vs {b}")
        if len(problems) > 8:
            break
    return problems
