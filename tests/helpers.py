"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

PROJECT_TABLES = ("lake_events", "topic_records", "ingest_requests", "raw_events", "warehouse_sessions")


def _norm(v):
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        ts = ts.tz_localize(None) if ts.tzinfo is None else ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, float):
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    return v


def rows_of(pdf: pd.DataFrame, cols=None) -> Counter:
    cols = cols or list(pdf.columns)
    return Counter(tuple(_norm(v) for v in row) for row in pdf[cols].astype(object).itertuples(index=False))


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def assert_same_rows(df, expected: pd.DataFrame, cols=None):
    got = df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = rows_of(got, cols), rows_of(expected, cols)
    assert a == b, f"only in result: {list((a - b).items())[:3]}; only expected: {list((b - a).items())[:3]}"
