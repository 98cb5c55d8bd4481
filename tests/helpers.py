"""Comparison helpers: Spark results against DuckDB reference queries."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

# The generated tables, and a small copy with nulls, repeated rows and keys.
DATASETS = ["sf0.01", "odd"]

TABLES = ["movie_ratings", "movie_titles", "title_lines", "rating_lines", "rec_requests"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    got = rel.fetchall()
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in got]


def _key(row):
    return tuple((x is not None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], tol: float = 1e-6):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (ra, re_)
                assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (ra, re_)
            else:
                assert x == y, (ra, re_)


def check_against_sql(df, con, sql: str):
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql, df.columns))
