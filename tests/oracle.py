"""Run reference SQL in DuckDB over the same Parquet tables and compare with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits=6):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_sql(con, sql, digits=6):
    return [tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_rows, sql_rows, ordered=False):
    if ordered:
        assert spark_rows == sql_rows
        return
    a, b = Counter(spark_rows), Counter(sql_rows)
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    assert a == b, f"{len(spark_rows)} vs {len(sql_rows)} rows; only in Spark {only_spark}; only in SQL {only_sql}"
