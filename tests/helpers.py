"""Comparison helpers for tests."""

from __future__ import annotations

from collections import Counter

import duckdb

FEEDS = ("subcategory_feed", "product_feed", "order_header_feed", "order_line_feed")


def duckdb_rows(folder: str, sql: str, columns=None):
    con = duckdb.connect()
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM read_parquet('{folder}/{feed}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    if columns is not None:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return rows


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(r) for r in df.select(*cols).collect()]


def same_bag(left, right) -> tuple[bool, list, list]:
    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())
    only_right = list((b - a).elements())
    return not only_left and not only_right, only_left[:5], only_right[:5]
