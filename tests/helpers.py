"""Comparison helpers: Spark results against SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(round(x, 6)) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, float) and isinstance(b, int) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_equal(got, expected, ordered: bool = False) -> tuple[bool, str]:
    got = [tuple(_norm(x) for x in r) for r in got]
    expected = [tuple(_norm(x) for x in r) for r in expected]
    if len(got) != len(expected):
        return False, f"row counts differ: {len(got)} != {len(expected)}"
    if not ordered:
        got, expected = sorted(got, key=_sort_key), sorted(expected, key=_sort_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        if len(g) != len(e) or not all(_close(a, b) for a, b in zip(g, e)):
            return False, f"row {i} differs: {g} != {e}"
    return True, ""


def assert_matches_sql(df, sql: str, con, order_by: tuple[str, ...] = ()) -> None:
    """Same columns and the same multiset of rows; with ``order_by`` the rows
    must also come in the same sequence of those key columns (rows tied on
    the keys may come in any order)."""
    rel = con.sql(sql)
    expected, columns = rel.fetchall(), list(rel.columns)
    assert df.columns == columns, f"columns differ: {df.columns} != {columns}"
    got = df.collect()
    ok, why = rows_equal(got, expected)
    assert ok, why
    if order_by:
        idx = [columns.index(c) for c in order_by]
        got_keys = [tuple(r[i] for i in idx) for r in got]
        want_keys = [tuple(r[i] for i in idx) for r in expected]
        assert got_keys == want_keys, "rows are not in the expected key order"
