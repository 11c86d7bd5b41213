"""Compare a Spark result with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (bytes, bytearray)):
        return ("bytes", bytes(v))
    if v is None:
        return ("null",)
    return (type(v).__name__, v)


def normalize(rows, drop: tuple[int, ...] = ()) -> list[tuple]:
    out = [tuple(_norm(v) for i, v in enumerate(r) if i not in drop) for r in rows]
    return sorted(out, key=repr)


def assert_matches_sql(df, sql: str, source_dir: str, ignore: tuple[str, ...] = ()) -> int:
    """Assert that ``df`` and ``sql`` return the same columns and the same multiset of rows."""
    cols, expected = duckdb_rows(sql, source_dir)
    assert list(df.columns) == list(cols), (df.columns, cols)
    drop = tuple(i for i, c in enumerate(cols) if c in ignore)
    got = normalize([tuple(r) for r in df.collect()], drop)
    want = normalize(expected, drop)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )
    return len(got)
