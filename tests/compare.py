"""Row-set comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("post_tokens", "spam_tokens", "blog_registry", "test_results", "message_lines", "stopwords", "sentences", "probe_texts")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def rows_of(records, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in records)


def compare(spark_df, con, sql: str, digits: int = 6) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in DuckDB), comparing column values in Spark's column order."""
    cols = spark_df.columns
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    rel = con.sql(sql)
    names = rel.columns
    order = [names.index(c) for c in cols]
    want = rows_of([tuple(r[i] for i in order) for r in rel.fetchall()], digits)
    return got - want, want - got
