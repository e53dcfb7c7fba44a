"""Multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb

TABLES = ["export_pulls", "roster_export", "observations", "org_linked", "target_master",
          "org_people", "org_lookup", "compliance_history", "published_compliance"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "__int__") and type(v).__name__ in ("Decimal",):
        return int(v)
    return v


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(v) for v in r) for r in rows)


def diff(spark_df, con, sql: str, limit: int = 3):
    """(spark_count, duck_count, only_spark_sample, only_duck_sample)."""
    got = as_multiset(spark_df.collect())
    want = as_multiset(con.execute(sql).fetchall())
    only_got = list((got - want).items())[:limit]
    only_want = list((want - got).items())[:limit]
    return sum(got.values()), sum(want.values()), only_got, only_want
