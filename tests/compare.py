"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
import pytest
from pyspark.sql import DataFrame


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v != 0 else "0"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canonical(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df: DataFrame, root: str, sql: str, columns: list[str] | None = None) -> None:
    names, expected = duckdb_rows(root, sql)
    cols = columns or df.columns
    assert [c for c in names] == list(cols), f"columns differ: {names} vs {cols}"
    got = [tuple(r) for r in df.select(*cols).collect()]
    e, g = canonical(expected), canonical(got)
    if e != g:
        missing = [r for r in e if r not in set(g)][:5]
        extra = [r for r in g if r not in set(e)][:5]
        raise AssertionError(
            f"{len(g)} rows vs {len(e)} expected; missing {missing}; unexpected {extra}"
        )
