"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    return [canon(r) for r in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [canon(tuple(r)) for r in df.collect()]


def sort_key(row):
    return repr(row)


def assert_same_rows(df, root: str, sql: str, ordered: bool = False) -> int:
    got = spark_rows(df)
    want = duckdb_rows(root, sql)
    if not ordered:
        got = sorted(got, key=sort_key)
        want = sorted(want, key=sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i} differs:\n spark  {a}\n duckdb {b}"
    return len(got)
