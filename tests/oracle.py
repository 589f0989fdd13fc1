"""Comparison of a Spark result with the same result stated in SQL on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("customers", "shop_orders", "order_items", "products", "inventory", "prior_returns", "city_variants", "order_bills", "order_submissions")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """In-memory DuckDB with each raw table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def norm(v):
    """Comparable form of one value: numbers rounded, times as UTC ISO text."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        return None if f != f else round(f, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both agree as multisets of rows with the same columns, else a description."""
    sc, sr = spark_rows(spark_df)
    dc, dr = sql_rows(con, sql)
    if sc != dc:
        return f"columns differ: spark {sc} sql {dc}"
    if sr == dr:
        return None
    only_s = list((sr - dr).elements())[:limit]
    only_d = list((dr - sr).elements())[:limit]
    return f"rows differ: spark {sum(sr.values())} sql {sum(dr.values())}; only spark {only_s}; only sql {only_d}"
