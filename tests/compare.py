"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("firehose_lines", "bronze_messages", "stored_posts", "event_fact", "word_fact",
          "hashtag_fact", "domain_fact", "blocklist_rows", "topic_batches", "fact_changes")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the stored tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, float):
        return ("f", None if math.isnan(value) else round(value, 9))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, bytes):
        return value
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())


def diff(df, con, sql: str, limit: int = 5) -> str:
    """Empty when equal as multisets with the same column names; else a short report."""
    names, expected = rows_of_sql(con, sql)
    if list(df.columns) != names:
        return f"columns differ: {df.columns} vs {names}"
    got = rows_of_spark(df)
    if got == expected:
        return ""
    extra = list((got - expected).elements())[:limit]
    missing = list((expected - got).elements())[:limit]
    return (f"spark {sum(got.values())} rows, sql {sum(expected.values())} rows\n"
            f"only in spark: {extra}\nonly in sql: {missing}")
