"""Compare a DataFrame with the rows of a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "search_areas",
    "search_types",
    "search_responses",
    "restaurant_current",
    "change_state",
    "change_log",
    "place_photos",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def normalized(rows: list) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> list[str]:
    """Differences between the DataFrame and the statement; empty when they agree."""
    cols, expected = duckdb_rows(folder, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        problems.append(f"columns {spark_df.columns} != {cols}")
        return problems
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(expected)
    if got != want:
        g, w = set(got), set(want)
        problems.append(f"rows spark={len(got)} duckdb={len(want)}")
        problems += [f"only spark: {r}" for r in list(g - w)[:limit]]
        problems += [f"only duckdb: {r}" for r in list(w - g)[:limit]]
        if not (g - w) and not (w - g):
            problems.append("same distinct rows, different multiplicities")
    return problems
