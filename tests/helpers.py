"""Comparison helpers for test results."""

from __future__ import annotations

import math
from datetime import date

import duckdb
import pandas as pd

TABLES = ("ts_points", "ts_refs", "ts_meta", "ts_datasets", "ts_members", "pca_requests",
          "run_log", "stored_tables", "events", "embeddings", "lineitem")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~nan",)
        return round(v, 9) + 0.0
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, date):
        return pd.Timestamp(v).value
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and not hasattr(v, "__len__")
                                         and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=repr)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame) -> None:
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"{a} != {b}"
