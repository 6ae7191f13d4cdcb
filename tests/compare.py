"""Multiset comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["polls", "state_vectors", "clean_vectors"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, int):
        return ("num", v)
    if v is None:
        return ("null",)
    return ("str", str(v))


def _sort_key(row):
    out = []
    for v in row:
        if v[0] == "num" and isinstance(v[1], float):
            out.append(("num", float(f"{v[1]:.9g}")))
        else:
            out.append(v)
    return tuple((str(x[0]), repr(x[1:])) for x in out)


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        return math.isclose(float(a[1]), float(b[1]), rel_tol=1e-9, abs_tol=1e-6)
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> None:
    """The Spark result equals the DuckDB result as a multiset, columns by name."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert sorted(spark_df.columns) == sorted(cols), (spark_df.columns, cols)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in row) for row in expected]
    assert len(got) == len(exp), f"{len(got)} rows from Spark, {len(exp)} from DuckDB"
    got.sort(key=_sort_key)
    exp.sort(key=_sort_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b) for a, b in zip(g, e)), f"row differs:\n spark  {g}\n duckdb {e}"


def rows_of(df, columns=None) -> list[tuple]:
    """Rows of a DataFrame as comparable tuples (NaN equal to NaN), sorted."""
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=_sort_key)


def same_multiset(a, b) -> bool:
    """Two DataFrames hold the same rows the same number of times."""
    return rows_of(a) == rows_of(b, a.columns)


def contained(a, b) -> bool:
    """Every row of ``a`` occurs in ``b`` at least as often."""
    from collections import Counter

    have = Counter(rows_of(b, a.columns))
    need = Counter(rows_of(a))
    return all(have[k] >= n for k, n in need.items())
