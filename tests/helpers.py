"""Comparison helpers: Spark results against DuckDB reference queries or literal rows."""

from __future__ import annotations

from collections import Counter

import duckdb

from tallyhouse.schemas import FEEDS

FEED_TABLES = ["pos_sales", "plans", "products", "prices", "region_names", "channels", "receipt_lines",
               "bill_items", "coupons", "promos", "shops", "traffic_frames"]


def feeds(spark, folder, **tables):
    """The given feeds with rows made up for the test, the others empty."""
    for name, schema in FEEDS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(source_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_bag(df, source_dir: str, sql: str, order_by: list[str] | None = None) -> int:
    """Same rows as the reference query, as a bag; with ``order_by`` also in that order."""
    cols, got = spark_rows(df)
    exp_cols, exp = duck_rows(source_dir, sql)
    assert cols == exp_cols, (cols, exp_cols)
    if order_by:
        idx = [cols.index(c) for c in order_by]
        assert [tuple(r[i] for i in idx) for r in got] == [tuple(r[i] for i in idx) for r in exp]
    if True:
        g, e = Counter(got), Counter(exp)
        if g != e:
            missing = list((e - g).items())[:5]
            extra = list((g - e).items())[:5]
            raise AssertionError(f"{len(got)} vs {len(exp)} rows; missing {missing}; extra {extra}")
    return len(got)
