"""Test helpers: DuckDB over the Parquet tables and order-insensitive frame comparison."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

from cohortlens.sources.tables import SCHEMAS


def data_dir(scale: str) -> str:
    """Folder of one data set (``sf0.01``, ``odd``...) below ``$TEST_DATA_DIR``."""
    root = os.environ["TEST_DATA_DIR"]
    path = os.path.join(root, scale)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(root.rstrip("/")), scale)
    return path


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SCHEMAS:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat(sep=" ") if (v.hour or v.minute or v.second or v.microsecond) else str(v.date())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool) or type(v).__name__ == "bool_":
        return bool(v)
    if isinstance(v, (int, float)) or type(v).__module__ == "numpy":
        try:
            return float(v)
        except (TypeError, ValueError):
            return v
    if hasattr(v, "isoformat"):
        return str(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (2, str(v)) for v in row)


def rows(pdf: pd.DataFrame, columns=None) -> list[tuple]:
    columns = list(columns or pdf.columns)
    return sorted((tuple(_norm(v) for v in r) for r in pdf[columns].itertuples(index=False, name=None)), key=_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel_tol: float = 1e-9, abs_tol: float = 1e-9):
    cols = list(actual.columns)
    assert all(c in expected.columns for c in cols), (cols, list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)}"
    for i, (x, y) in enumerate(zip(rows(actual, cols), rows(expected, cols))):
        for c, u, v in zip(cols, x, y):
            if u is None and v is None:
                continue
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel_tol, abs_tol=abs_tol), (i, c, u, v)
            else:
                assert u == v or str(u) == str(v), (i, c, u, v)
