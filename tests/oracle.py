"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, 6) + 0.0
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def diff(spark_df, sql: str, root: str, limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows; empty when equal."""
    names, expected = duckdb_rows(sql, root)
    got_rows = spark_df.collect()
    problems = []
    if list(spark_df.columns) != names:
        problems.append(f"columns {spark_df.columns} != {names}")
    a, b = normalise(got_rows), normalise(expected)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    exact_a = normalise_exact(got_rows)
    exact_b = normalise_exact(expected)
    bad = [(x, y) for x, y in zip(exact_a, exact_b) if not _close(x, y)]
    if bad:
        problems.append(f"{len(bad)} differing rows, e.g. spark {bad[0][0]} vs sql {bad[0][1]}")
    return problems


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def _exact(v):
    if isinstance(v, float):
        return v + 0.0
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_exact(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _exact(x)) for k, x in v.items()))
    return _norm(v)


def normalise_exact(rows) -> list[tuple]:
    """Rows sorted by their rounded form but keeping full precision."""
    pairs = [(tuple(_norm(x) for x in r), tuple(_exact(x) for x in r)) for r in rows]
    pairs.sort(key=lambda p: _key(p[0]))
    return [p[1] for p in pairs]
