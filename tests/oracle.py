"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = [
    "search_topics", "api_pages", "keyword_queries", "books", "publishers", "authors",
    "categories", "book_authors", "book_categories", "industry_identifiers",
]


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        f = os.path.join(path, f"{t}.parquet")
        if os.path.exists(f):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{f}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def key(r: tuple):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=key) == sorted(b, key=key)


def diff(a: list[tuple], b: list[tuple], n: int = 5) -> str:
    sa, sb = sorted(a, key=key), sorted(b, key=key)
    only_a = [r for r in sa if r not in sb][:n]
    only_b = [r for r in sb if r not in sa][:n]
    return f"spark rows={len(a)} oracle rows={len(b)}\nonly spark: {only_a}\nonly oracle: {only_b}"
