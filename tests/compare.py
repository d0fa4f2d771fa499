"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ["raw_claims_header", "raw_claims_line", "raw_ip_claims", "raw_members",
              "raw_providers"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_tuple"):
        return float(f"{float(v):.9g}")
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets of rows (and column names agree), else a message."""
    names, expected = rows_of_duck(con, sql)
    if [n.lower() for n in names] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark={spark_df.columns} duckdb={names}"
    got = rows_of_spark(spark_df)
    a, b = Counter(got), Counter(expected)
    if a == b:
        return None
    extra = list((a - b).elements())[:limit]
    missing = list((b - a).elements())[:limit]
    return (f"spark rows={len(got)} duckdb rows={len(expected)}; "
            f"only in spark: {extra}; only in duckdb: {missing}")
