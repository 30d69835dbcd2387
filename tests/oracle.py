"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("salesperson", "customers", "catalog_items", "order_headers", "order_details", "ship_to", "order_salespersons", "shipments")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else None
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def rows_of_duck(con, sql: str):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def rows_of_spark(df):
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_bag(df, con, sql: str):
    s_names, s_rows = rows_of_spark(df)
    d_names, d_rows = rows_of_duck(con, sql)
    assert [n.lower() for n in s_names] == [n.lower() for n in d_names]
    sc, dc = Counter(s_rows), Counter(d_rows)
    missing = list((dc - sc).elements())[:5]
    extra = list((sc - dc).elements())[:5]
    assert sc == dc, f"missing {missing} extra {extra} ({len(s_rows)} vs {len(d_rows)} rows)"
