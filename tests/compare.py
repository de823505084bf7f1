"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("deal_staging", "export_lines", "landing_rows", "access_grants")


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return [(x is None, str(x)) for x in row]


def assert_same_rows(got, want, rel=1e-9):
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in want), key=_sort_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(float(x), float(y), rel_tol=rel), (ra, rb)
            else:
                assert x == y, (ra, rb)
