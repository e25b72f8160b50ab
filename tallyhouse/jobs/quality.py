"""Data-quality jobs over a folder of raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import checkpointed
from tallyhouse.functions import dotted_to_date
from tallyhouse.jobs.sql_helpers import dotted_sql
from tallyhouse.operators import quality
from tallyhouse.schemas import FEEDS
from tallyhouse.tables import Feeds

FEED_NAMES = ["pos_sales", "plans", "products", "prices", "region_names", "channels", "receipt_lines",
              "coupons", "promos", "shops", "traffic_frames", "bill_items"]

# Columns each feed must fill, as the warehouse tables they load into require.
REQUIRED_COLUMNS = {
    "pos_sales": ["check_nm", "check_pos"],
    "plans": ["date", "region", "matdirec", "distr_chan"],
    "products": ["material"],
    "prices": ["material", "region", "distr_chan"],
    "region_names": ["region", "txt"],
    "channels": ["distr_chan", "txtsh"],
    "bill_items": ["billnum", "billitem"],
}

# Key of each dictionary; the first three must be unique for their load to pass.
DICTIONARY_KEYS = {
    "products": ["material"],
    "region_names": ["region"],
    "channels": ["distr_chan"],
    "prices": ["material", "region", "distr_chan"],
    "shops": ["store_code"],
    "promos": ["promo_id"],
}
UNIQUE_REQUIRED = ("products", "region_names", "channels")

# Longest text each warehouse column takes, in characters.
TEXT_LIMITS = {
    "products": {"material": 20, "asgrp": 20, "brand": 20, "matcateg": 10, "matdirec": 10, "txt": 500},
    "region_names": {"region": 20, "txt": 100},
    "channels": {"distr_chan": 100, "txtsh": 10},
    "pos_sales": {"region": 20, "material": 20},
    "traffic_frames": {"plant": 4, "frame_id": 10},
}


def check_min_rows(spark: SparkSession, source_dir: str, minimum: int = 1) -> DataFrame:
    """Row count of every feed against its minimum; raises after reporting when one is short."""
    f = Feeds(spark, source_dir)
    report = quality.row_counts({n: getattr(f, n) for n in FEED_NAMES}, minimum).collect()
    quality.require_passed(report)
    return spark.createDataFrame(report, "table_name string, rows bigint, minimum bigint, passed boolean")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the columns each table requires; raises after reporting when one has any."""
    f = Feeds(spark, source_dir)
    counts = quality.null_counts({n: (getattr(f, n), cols) for n, cols in REQUIRED_COLUMNS.items()})
    report = counts.collect()  # one row per required column
    quality.require_filled(report)
    return spark.createDataFrame(report, counts.schema)


def check_unique_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values occurring more than once in the dictionaries; raises when a keyed one has any."""
    f = Feeds(spark, source_dir)
    found = checkpointed(quality.duplicate_keys({n: (getattr(f, n), keys) for n, keys in DICTIONARY_KEYS.items()}))
    quality.require_unique(found, UNIQUE_REQUIRED)
    return found


def check_value_fits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that do not fit their warehouse column: text over its length, prices over decimal(10,2)."""
    f = Feeds(spark, source_dir)
    tables = {n: (getattr(f, n), {c: quality.length_violation(c, k) for c, k in limits.items()})
              for n, limits in TEXT_LIMITS.items()}
    tables["prices"] = (f.prices, {"price": quality.decimal_violation("price", 10, 2)})
    return quality.violation_counts(tables)


def agg_count_max(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and largest cursor value of each fact feed, as load state and gates use them."""
    f = Feeds(spark, source_dir)
    return quality.cursor_extent({
        "pos_sales": (f.pos_sales, F.col("date")),
        "plans": (f.plans, F.col("date")),
        "receipt_lines": (f.receipt_lines, F.col("day")),
        "coupons": (f.coupons, F.col("coupon_date")),
        "traffic_frames": (f.traffic_frames, dotted_to_date("date")),
        "bill_items": (f.bill_items, F.col("calday")),
    })


# --- DuckDB reference queries -------------------------------------------------

CHECK_MIN_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(1 AS BIGINT) AS minimum, "
    f"COUNT(*) >= 1 AS passed FROM {n}" for n in FEED_NAMES)

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls "
    f"FROM {n}" for n, cols in REQUIRED_COLUMNS.items() for c in cols)

CHECK_UNIQUE_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, concat_ws('|', {', '.join(keys)}) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences "
    f"FROM {n} GROUP BY {', '.join(keys)} HAVING COUNT(*) > 1" for n, keys in DICTIONARY_KEYS.items())

CHECK_VALUE_FITS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS table_name, '{c}' AS column_name, "
     f"CAST(COUNT(*) FILTER (WHERE length({c}) > {k}) AS BIGINT) AS violations FROM {n}"
     for n, limits in TEXT_LIMITS.items() for c, k in limits.items()]
    + ["SELECT 'prices' AS table_name, 'price' AS column_name, CAST(COUNT(*) FILTER (WHERE trim(price, ' ') IS NOT NULL "
       "AND TRY_CAST(trim(price, ' ') AS DECIMAL(10,2)) IS NULL) AS BIGINT) AS violations FROM prices"])

AGG_COUNT_MAX_SQL = f"""
SELECT 'pos_sales' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(MAX(date) AS VARCHAR) AS max_value FROM pos_sales
UNION ALL SELECT 'plans', COUNT(*), CAST(MAX(date) AS VARCHAR) FROM plans
UNION ALL SELECT 'receipt_lines', COUNT(*), CAST(MAX(day) AS VARCHAR) FROM receipt_lines
UNION ALL SELECT 'coupons', COUNT(*), CAST(MAX(coupon_date) AS VARCHAR) FROM coupons
UNION ALL SELECT 'traffic_frames', COUNT(*), CAST(MAX({dotted_sql('date')}) AS VARCHAR) FROM traffic_frames
UNION ALL SELECT 'bill_items', COUNT(*), CAST(MAX(calday) AS VARCHAR) FROM bill_items"""

assert set(FEEDS) >= set(FEED_NAMES)
