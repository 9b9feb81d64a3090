"""Compare a Spark DataFrame with the rows DuckDB returns for the same question."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["corpus_lines", "count_shards", "trip_records", "taxi_zones"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__) if x is None else "", repr(x) if not isinstance(x, float) else "%.6g" % x) for x in row)


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare(df, data_dir: str, sql: str, ordered: bool = False, rel: float = 1e-9) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    problems = []
    cols, expected = duckdb_rows(data_dir, sql)
    if [c for c in df.columns] != cols:
        problems.append(f"columns differ: spark {df.columns} duckdb {cols}")
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(want):
        problems.append(f"row counts differ: spark {len(got)} duckdb {len(want)}")
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    bad = 0
    for g, w in zip(got, want):
        if not _same(g, w, rel):
            bad += 1
            if bad <= 5:
                problems.append(f"row differs: spark {g} duckdb {w}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
