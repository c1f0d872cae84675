"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["policy_income", "policy_exports", "policy_export_lines", "policy_messages"]


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, datetime.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if v is None:
        return ("null",)
    return ("str", str(v))


def _sort_key(row):
    return tuple((k[0], round(k[1], 2)) if k[0] == "num" else k for k in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def assert_same_rows(spark_rows, duck_result, ordered: bool = False, label: str = "") -> None:
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_result]
    assert len(left) == len(right), f"{label}: {len(left)} rows from Spark, {len(right)} from DuckDB"
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    bad = [(a, b) for a, b in zip(left, right)
           if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, f"{label}: {len(bad)} rows differ, first: {bad[0]}"
