"""Compare a Spark result with the DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "cadenza" / "plans" / "sql"
TABLES = ("tracks", "catalog_names", "interactions", "live_plays", "rec_requests",
          "served_recs", "served_similar", "catalog_updates")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def reference(data_dir: str, name: str) -> pd.DataFrame:
    sql = (SQL_DIR / f"{name}.sql").read_text()
    return duck(data_dir).execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple)) and not hasattr(v, "__len__"):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else v)
                 for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.date) and isinstance(b, dt.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def diff(spark_df, expected: pd.DataFrame, tol: float = 1e-6, float_cols=()) -> str | None:
    """None when equal as multisets of rows (floats within ``tol``), else a message."""
    got = spark_df.toPandas()
    if list(got.columns) != list(expected.columns):
        return f"columns differ: {list(got.columns)} vs {list(expected.columns)}"
    cols = list(got.columns)
    rounded = [c for c in cols if c in float_cols]
    g = sorted(_rows(got, cols), key=lambda r: _key(tuple(
        round(v, 4) if (isinstance(v, float) and cols[i] in rounded) else v for i, v in enumerate(r))))
    e = sorted(_rows(expected, cols), key=lambda r: _key(tuple(
        round(v, 4) if (isinstance(v, float) and cols[i] in rounded) else v for i, v in enumerate(r))))
    if len(g) != len(e):
        return f"row counts differ: {len(g)} vs {len(e)}"
    for a, b in zip(g, e):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            return f"first difference: {a} vs {b}"
    return None
