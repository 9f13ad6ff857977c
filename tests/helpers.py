"""Comparison helpers: Spark results against DuckDB reference SQL or expected rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from thermocost.schemas import INPUTS

TABLES = list(INPUTS)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def normalise(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_cell(c) for c in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_same(actual: tuple[list[str], list[tuple]], expected: tuple[list[str], list[tuple]], tol: float = 1e-12):
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols, f"columns differ: {a_cols} != {e_cols}"
    a, e = normalise(a_rows), normalise(e_rows)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for col, x, y in zip(a_cols, ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), f"{col}: {x} != {y} in {ra} vs {re_}"
            else:
                assert x == y, f"{col}: {x!r} != {y!r} in {ra} vs {re_}"
