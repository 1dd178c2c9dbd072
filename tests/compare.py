"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["bars", "posts", "transfers", "payloads", "feed_payloads", "indicators", "news", "option_quotes", "order_books", "holdings",
          "api_calls", "reviews"]


def duck_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    """Order rows by their values, floats coarsened so tiny differences do not reorder."""
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif v is None:
            out.append((0, 0))
        elif isinstance(v, tuple):
            out.append((2, str(v)))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, folder: str):
    """Equal as multisets of rows (column names matched, doubles within 1e-9 relative)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, folder)
    assert sorted(s_cols) == sorted(d_cols), (s_cols, d_cols)
    idx = [d_cols.index(c) for c in s_cols]
    a = sorted((tuple(_norm(x) for x in r) for r in s_rows), key=_sort_key)
    b = sorted((tuple(_norm(r[i]) for i in idx) for r in d_rows), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)} reference rows"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
