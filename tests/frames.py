"""Helpers that compare a Spark result with rows computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the tables of ``root`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in Path(root).glob("*.parquet"):
        con.execute(f"CREATE VIEW {t.stem} AS SELECT * FROM read_parquet('{t}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if v is None:
        return ("null",)
    try:
        return ("n", float(v))  # Decimal and similar
    except (TypeError, ValueError):
        return ("s", str(v))


def _key(row):
    return tuple((0,) if x == ("null",) else (1, repr(x)) for x in row)


def _close(a, b, rel: float) -> bool:
    if a[0] == "n" and b[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=rel)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a Spark DataFrame, collected."""
    return df.columns, [tuple(r) for r in df.collect()]


def compare(spark_result, duck_result, rel: float = 1e-9) -> str | None:
    """None when the two results hold the same rows (as multisets), else a message."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    if list(s_cols) != list(d_cols):
        return f"columns differ: {s_cols} vs {d_cols}"
    if len(s_rows) != len(d_rows):
        return f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    a = sorted((tuple(_norm(v) for v in r) for r in s_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in d_rows), key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return f"row {i} differs: {x} vs {y}"
    return None
