"""Helpers to compare DataFrames with expected rows or with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if hasattr(v, "item"):
        return norm(v.item())
    return v


def rows(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)


def assert_rows_equal(got: list[tuple], want: list[tuple], tol: float = 1e-6) -> None:
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert len(a) == len(b), (a, b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (int, float)):
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), (a, b)
            else:
                assert x == y, (a, b)
