"""Result comparison between a Spark DataFrame and DuckDB reference SQL.

Rows are compared as multisets after normalising values: floats rounded to
6 decimals, timestamps as UTC wall-clock values, lists and structs as tuples.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("statuses", "emotion_corpus", "corpus_additions", "relay_lines", "subscriptions", "tally_store",
          "tally_sessions", "tally_batches")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return norm(v.item(), digits)
    return v


def spark_rows(df, digits: int = 6) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in df.collect())


def sql_rows(con, sql: str, digits: int = 6) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def diff(df, con, sql: str, digits: int = 6) -> str:
    """Empty string when equal; otherwise a short description."""
    a, b = spark_rows(df, digits), sql_rows(con, sql, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows\n"
        f"  only spark: {only_a}\n  only sql: {only_b}"
    )
