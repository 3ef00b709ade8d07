"""Helpers for checking a job against a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import json
import math
import os

from pyspark.sql import DataFrame

from churnscope.sources.tables import TABLE_NAMES


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, str) and v[:1] in "{[":
        try:
            v = json.loads(v)
        except ValueError:
            return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare_with_sql(df: DataFrame, base_dir: str, sql: str, digits: int = 6) -> list[str]:
    """Differences between a DataFrame and a statement's rows, as a multiset; empty when equal."""
    cols, expected = duckdb_rows(base_dir, sql)
    problems = []
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns differ: {df.columns} vs {cols}")
        return problems
    got = sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)
    exp = sorted((tuple(_norm(v, digits) for v in r) for r in expected), key=_key)
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} vs {len(exp)}")
    for g, e in zip(got, exp):
        if g != e:
            problems.append(f"row differs: {g} vs {e}")
            if len(problems) > 5:
                break
    return problems
