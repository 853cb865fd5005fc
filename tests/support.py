"""Shared helpers for the tests: table folders, DuckDB views and frame comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["cell_towers", "tower_diffs", "dense_towers", "text_lines", "points", "centers"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_frame(tables: str, sql: str) -> list[tuple]:
    """Rows of a DuckDB query as tuples (NULL stays None, NaN stays NaN)."""
    return duck(tables).execute(sql).fetchall()


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0))
        elif isinstance(v, float) and math.isnan(v):
            out.append((0, 1))
        elif isinstance(v, (int, float)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def rows_of(frame) -> list[tuple]:
    """Rows of a Spark DataFrame, pandas frame or row list as tuples of Python values."""
    if isinstance(frame, list):
        return [tuple(_py(v) for v in (r.asDict().values() if hasattr(r, "asDict") else r)) for r in frame]
    if isinstance(frame, pd.DataFrame):
        recs = frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None)
        rows = []
        for r in recs:
            rows.append(tuple(_py(v) for v in r))
        return rows
    return [tuple(_py(v) for v in r) for r in frame.collect()]


def _py(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_py(x) for x in v)
    if isinstance(v, dict):
        return tuple(_py(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_py(x) for x in v.asDict().values())
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9, abs_: float = 1e-9, columns=None):
    """Multiset equality of two frames, floats compared with a tolerance."""
    if columns is not None and not isinstance(actual, pd.DataFrame):
        assert actual.columns == columns, (actual.columns, columns)
    a = sorted(rows_of(actual), key=_sort_key)
    e = sorted(rows_of(expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), (ra, re_)
        assert all(_close(x, y, rel, abs_) for x, y in zip(ra, re_)), f"row {i}: {ra} != {re_}"
