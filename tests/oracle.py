"""Runs reference SQL in DuckDB over the same Parquet tables and compares rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("attempt_log", "attempt_dump", "submissions", "cluster_export", "grader_log", "practice_log", "events")


def duckdb_result(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the tables of ``data_dir``."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}")
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def sort_key(row: tuple):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    names, expected = duckdb_result(sql, data_dir)
    assert names == spark_df.columns, (names, spark_df.columns)
    got = sorted(spark_rows(spark_df), key=sort_key)
    want = sorted([tuple(_norm(v) for v in row) for row in expected], key=sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
