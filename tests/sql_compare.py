"""Comparing Spark results with DuckDB statements over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW = ("raw_suppliers", "raw_products", "raw_customers", "raw_orders", "raw_order_items", "raw_stock_snapshots")


def duck_rows(sql: str, source: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows, columns=None) -> Counter:
    out = Counter()
    for r in rows:
        values = [r[c] for c in columns] if columns is not None else list(r)
        out[tuple(_norm(v) for v in values)] += 1
    return out


def assert_same(spark_df, sql: str, source: str, ignore: tuple[str, ...] = ()) -> int:
    """Spark rows equal DuckDB rows as multisets (doubles to 6 places); returns the row count."""
    cols, duck = duck_rows(sql, source)
    keep = [c for c in spark_df.columns if c not in ignore]
    assert [c for c in cols if c not in ignore] == keep, (cols, spark_df.columns)
    idx = [cols.index(c) for c in keep]
    expected = normalized([[r[i] for i in idx] for r in duck])
    got = normalized(spark_df.select(*keep).collect())
    if expected != got:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(f"rows differ: expected-only {missing} spark-only {extra}")
    return sum(got.values())
