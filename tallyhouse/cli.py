"""Command line: run the warehouse refresh or one report job.

    spark-submit --py-files tallyhouse.zip tallyhouse/cli.py refresh --warehouse hdfs:///dw/retail \
        --csv-dir hdfs:///feeds/csv --remote-dir hdfs:///feeds/remote --months 2021-01 2021-02

    spark-submit --py-files tallyhouse.zip tallyhouse/cli.py report finance_daily \
        --feeds hdfs:///feeds --out hdfs:///reports/finance

(or ``python -m tallyhouse.cli ...`` with a local Spark). ``--csv-dir`` holds one folder
of CSV files per feed (``<dir>/<feed>``). Remote feeds are read from Parquet
(``--remote-dir``, ``<dir>/<feed>.parquet``) or over JDBC (``--jdbc-url`` with
``--jdbc-user``/``--jdbc-password`` or the ``TALLYHOUSE_JDBC_PASSWORD`` variable).
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from tallyhouse.config import apply_recommended_conf
from tallyhouse.jobs import assortment, cleansing, forecast, loads, marts, planning, quality, staging, stores, warehouse_reports
from tallyhouse.plans.refresh import CSV_FEEDS, REMOTE_FEEDS, RefreshSources, warehouse_refresh
from tallyhouse.schemas import FEEDS
from tallyhouse.sources.jdbc import read_jdbc
from tallyhouse.tables import read_feed
from tallyhouse.warehouse.store import Warehouse

REPORT_MODULES = (planning, stores, assortment, forecast, cleansing, quality, marts, loads, staging, warehouse_reports)

# Remote feeds read in parallel date ranges over JDBC, with the column that splits them.
JDBC_RANGES = {"plans": "date", "pos_sales": "date"}

# Visitor readings keep their day as text; the day of the month splits them, and a last
# query takes every other row.
JDBC_PARTS = {"traffic_frames": [*(f"date LIKE '{d:02d}.%'" + (f" OR date LIKE '{d}.%'" if d < 10 else "") for d in range(1, 32)),
                                 "date IS NULL OR NOT (" + " OR ".join(f"date LIKE '{d:02d}.%' OR date LIKE '{d}.%'" for d in range(1, 32)) + ")"]}


def _remote_reader(args, name: str):
    if args.jdbc_url:
        props = {"user": args.jdbc_user or "",
                 "password": args.jdbc_password or os.environ.get("TALLYHOUSE_JDBC_PASSWORD", "")}
        column = JDBC_RANGES.get(name)

        def read(spark):
            if column is None:
                return read_jdbc(spark, args.jdbc_url, name, FEEDS[name], properties=props, predicates=JDBC_PARTS.get(name))
            return read_jdbc(spark, args.jdbc_url, name, FEEDS[name], column, args.jdbc_lower,
                             args.jdbc_upper, args.jdbc_partitions, props)
        return read
    return lambda spark: read_feed(spark, args.remote_dir, name)


def _refresh(spark: SparkSession, args) -> None:
    sources = RefreshSources(
        csv_paths={name: f"{args.csv_dir.rstrip('/')}/{name}" for name in CSV_FEEDS},
        remote={name: _remote_reader(args, name) for name in REMOTE_FEEDS},
        incremental={name: (lambda s, n=name: read_feed(s, args.remote_dir, n))
                     for name in ("receipt_lines", "bill_items")},
        months=args.months,
    )
    wh = Warehouse(spark, args.warehouse)
    warehouse_refresh(spark, wh, sources, min_mart_rows=args.min_mart_rows,
                      on_step=lambda step: print(f"done: {step}", file=sys.stderr)).show(100, truncate=False)


def _job(name: str):
    for module in REPORT_MODULES:
        job = getattr(module, name, None)
        if callable(job):
            return job
    raise SystemExit(f"unknown job {name!r}")


def _report(spark: SparkSession, args) -> None:
    df = _job(args.job)(spark, args.feeds)
    df.write.mode("errorifexists").parquet(args.out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="run the whole warehouse refresh")
    r.add_argument("--warehouse", required=True)
    r.add_argument("--csv-dir", required=True)
    r.add_argument("--remote-dir", required=True, help="Parquet copies of the remote and receipt feeds")
    r.add_argument("--months", nargs="+", default=["2021-01", "2021-02"])
    r.add_argument("--min-mart-rows", type=int, default=100)
    r.add_argument("--jdbc-url")
    r.add_argument("--jdbc-user")
    r.add_argument("--jdbc-password")
    r.add_argument("--jdbc-lower", default="2021-01-01")
    r.add_argument("--jdbc-upper", default="2021-12-31")
    r.add_argument("--jdbc-partitions", type=int, default=64)
    p = sub.add_parser("report", help="run one job over a folder of feeds and write its rows")
    p.add_argument("job")
    p.add_argument("--feeds", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tallyhouse-{args.command}").getOrCreate()
    apply_recommended_conf(spark)
    if args.command == "refresh":
        _refresh(spark, args)
    else:
        _report(spark, args)


if __name__ == "__main__":
    main()
