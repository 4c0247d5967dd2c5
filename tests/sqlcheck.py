"""Compare a job's rows with its reference SQL run in DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb


def duck(data_dir: str):
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x) for x in row)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, con, sql: str, rel: float = 0.0):
    """Same columns and the same multiset of rows; floats equal, or within ``rel``."""
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    rel_q = con.sql(sql)
    want = sorted((tuple(_norm(x) for x in r) for r in rel_q.fetchall()), key=_key)
    assert df.columns == rel_q.columns
    assert len(got) == len(want)
    bad = [(a, b) for a, b in zip(got, want) if not _close(a, b, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
