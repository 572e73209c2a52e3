"""Shared test helpers: bag comparison and DuckDB over stored tables."""

import math
from collections import Counter

import duckdb

TABLES = ["policies", "registry", "registry_updates", "match_reviews"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def duck_frames(frames, sql):
    """Run ``sql`` over pandas frames registered under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, frame in frames.items():
        con.register(name, frame)
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def assert_same_bag(df, cols, rows, label=""):
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == list(cols), (label, df.columns, cols)
    gb, wb = bag(got), bag(rows)
    if gb != wb:
        extra = list((gb - wb).items())[:5]
        missing = list((wb - gb).items())[:5]
        raise AssertionError(f"{label}: {len(got)} vs {len(rows)} rows; extra {extra}; missing {missing}")
