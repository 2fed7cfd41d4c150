"""Helpers to compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("ais_reports", "report_files", "study_areas")


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, dict)) and pd.isna(x)) else x) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def diff_rows(left: list[tuple], right: list[tuple], tol: float = 1e-9) -> str | None:
    """None when both multisets match (floats within ``tol``), else a short description."""
    if len(left) != len(right):
        return f"row counts differ: {len(left)} vs {len(right)}"
    a = sorted(left, key=_key)
    b = sorted(right, key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y):
            return f"column counts differ: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"{x} vs {y}"
                elif not math.isclose(float(u), float(v), rel_tol=tol, abs_tol=tol):
                    return f"{x} vs {y}"
            elif u != v:
                return f"{x} vs {y}"
    return None


def spark_rows(df) -> list[tuple]:
    return rows_of(df.toPandas())


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in con.execute(sql).fetchall()]
