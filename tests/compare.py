"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("track_frames", "stop_book", "highway_frames", "feed_rows", "prediction_log", "track_csv_lines",
          "highway_files")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
        if not isinstance(v, list):
            return _norm(v)
        return [_norm(x) for x in v]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(
            _close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def rows_of(pdf: pd.DataFrame, columns) -> list[list]:
    return [[_norm(v) for v in r] for r in pdf[list(columns)].itertuples(index=False, name=None)]


def assert_same(spark_df, sql: str, data_dir: str, tol: float = 1e-9, sort_by=None):
    """Assert the Spark DataFrame and the DuckDB query give the same multiset of rows."""
    columns = spark_df.columns
    got = rows_of(spark_df.toPandas(), columns)
    ref_pdf = duck(sql, data_dir)
    assert list(ref_pdf.columns) == columns, (list(ref_pdf.columns), columns)
    want = rows_of(ref_pdf, columns)
    assert len(got) == len(want), (len(got), len(want))
    idx = [columns.index(c) for c in sort_by] if sort_by else list(range(len(columns)))
    key = (lambda r: _sort_key([r[i] for i in idx]))
    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), (g, w)
