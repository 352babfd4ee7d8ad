"""Comparison of a Spark result with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = [
    "landed_sales", "feed_messages", "customers", "employee", "employee_schedule",
    "branch", "product", "promotions",
]


def duckdb_rows(root: str, sql: str, tables: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables or TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(row: tuple):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, repr(v)))
    return out


def assert_same_rows(spark_rows, duck_rows, rel_tol: float = 1e-9) -> None:
    """Bag equality with a relative tolerance on floating-point values."""
    a = sorted([tuple(_canon(v) for v in r) for r in spark_rows], key=_sort_key)
    b = sorted([tuple(_canon(v) for v in r) for r in duck_rows], key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        assert len(ra) == len(rb)
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                assert va is not None and vb is not None, f"row {i}: {ra} vs {rb}"
                assert math.isclose(va, vb, rel_tol=rel_tol, abs_tol=1e-6), f"row {i}: {ra} vs {rb}"
            else:
                assert va == vb, f"row {i}: {ra} vs {rb}"


def check_against_sql(df, root: str, sql: str, rel_tol: float = 1e-9) -> int:
    cols, rows = duckdb_rows(root, sql)
    assert list(df.columns) == list(cols), f"columns differ: {df.columns} vs {cols}"
    spark_rows = [tuple(r) for r in df.collect()]
    assert_same_rows(spark_rows, rows, rel_tol)
    return len(rows)
