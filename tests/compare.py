"""Comparing a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, data_dir: str, tables=("bronze_accounts", "bronze_customers", "bronze_transactions")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if not isinstance(x, float) else round(x, 4))
                 if not isinstance(x, tuple) else (False, "tuple", x) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_rows, ref_rows, ordered: bool = False):
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in ref_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    if not ordered:
        left.sort(key=_key)
        right.sort(key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: widths differ {a} vs {b}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y), f"row {i} col {j}: spark {x!r} vs reference {y!r}\n  {a}\n  {b}"

