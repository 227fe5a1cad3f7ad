"""Comparison helpers: Spark results against DuckDB statements or plain rows."""

from __future__ import annotations

import math
import os

import duckdb


def norm(v, places: int = 6):
    """A hashable, rounding-tolerant form of a result value."""
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, places) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, places) for x in v.asDict(recursive=False).values())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "toArray"):
        return tuple(norm(float(x), places) for x in v.toArray())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of(df, places: int = 6) -> list[tuple]:
    return sorted((tuple(norm(x, places) for x in r) for r in df.collect()), key=_key)


def duck_rows(tables: str, sql: str, places: int = 6) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for f in os.listdir(tables):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables}/{f}')")
    rel = con.sql(sql)
    rows = [tuple(norm(x, places) for x in r) for r in rel.fetchall()]
    return rel.columns, sorted(rows, key=_key)


def assert_matches_sql(df, tables: str, sql: str, places: int = 6, check_columns: bool = True) -> None:
    cols, want = duck_rows(tables, sql, places)
    if check_columns:
        assert df.columns == cols
    got = rows_of(df, places)
    assert len(got) == len(want)
    assert got == want
