"""Run expected-result SQL on DuckDB over the stored tables and compare with a Spark result."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ["comment_messages", "search_responses", "thread_pages", "lexicon_terms", "review_labels"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def assert_same(df, folder: str, sql: str):
    cols, expected = duck(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    exp = sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)
    got = rows_of(df)
    assert len(got) == len(exp)
    assert got == exp
