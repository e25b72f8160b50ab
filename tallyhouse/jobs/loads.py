"""Load jobs: each loads raw feeds into a new, empty warehouse and reads the result back.

The warehouse folder is created under the session's shared root
(``spark.checkpoint.dir``); every run takes a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import cleansing as prep_sql
from tallyhouse.operators import cleansing
from tallyhouse.tables import Feeds
from tallyhouse.warehouse.catalog import FACTS
from tallyhouse.warehouse.loads import full_load, incremental_load, require_rows
from tallyhouse.warehouse.store import PART_COLUMN, Warehouse, by_month_within, by_value


def load_fact(wh: Warehouse, fact: str, source: DataFrame):
    """Incremental load of one fact by its spec, then the gate that it holds rows."""
    spec = FACTS[fact]
    result = incremental_load(wh, spec.name, source, spec.keys, spec.cursor, spec.partitioning,
                              required=spec.required)
    require_rows(wh, spec.name)
    return result


def fact_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Each fact's load source built from the raw feeds (cleansed where the fact is typed)."""
    f = Feeds(spark, source_dir)
    receipts = cleansing.prep_receipts(f.receipt_lines)
    return {
        "sales": f.pos_sales,
        "plan": f.plans,
        "receipts": receipts,
        "coupons": cleansing.prep_coupons(f.coupons),
        "traffic": cleansing.prep_traffic(f.traffic_frames),
        "bills_item": f.bill_items,
        "bills_head": cleansing.bill_heads(receipts),
    }


def _load_one(spark: SparkSession, source_dir: str, fact: str) -> DataFrame:
    wh = Warehouse.fresh(spark, f"load-{fact}")
    load_fact(wh, fact, fact_sources(spark, source_dir)[fact])
    return wh.read(fact)


def load_sales_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact keyed by receipt and line, cursor on date, stored by month."""
    return _load_one(spark, source_dir, "sales")


def load_plans_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan fact keyed by date, region, direction and channel, stored by month."""
    return _load_one(spark, source_dir, "plan")


def load_receipts_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed receipt lines keyed by receipt number, cursor on day, stored by stored month."""
    return _load_one(spark, source_dir, "receipts")


def load_coupons_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed coupons by coupon number, cursor on coupon date, with a catch-all partition."""
    return _load_one(spark, source_dir, "coupons")


def load_traffic_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed visitor readings keyed by store, day, time and frame, stored by month."""
    return _load_one(spark, source_dir, "traffic")


def load_bill_items_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Second-system receipt lines keyed by receipt and line, cursor on calendar day."""
    return _load_one(spark, source_dir, "bills_item")


def load_bill_heads_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt headers (receipt, store, day) keyed by receipt number."""
    return _load_one(spark, source_dir, "bills_head")


def _partition_counts(wh: Warehouse, table: str, name: str) -> DataFrame:
    """Rows held per month folder."""
    return wh.with_months(table).groupBy(F.col(PART_COLUMN).alias(name)).agg(F.count(F.lit(1)).alias("rows"))


def monthly_partitioned_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed receipt lines written one folder per stored month; rows per partition read back."""
    wh = Warehouse.fresh(spark, "receipts-by-month")
    full_load(wh, "receipts", cleansing.prep_receipts(Feeds(spark, source_dir).receipt_lines),
              partitioning=by_value("month"))
    return _partition_counts(wh, "receipts", "month")


def default_partition_write(spark: SparkSession, source_dir: str, first: int = 202101,
                            last: int = 202102) -> DataFrame:
    """Coupons stored by month within the bounds, every other row in partition 0."""
    wh = Warehouse.fresh(spark, "coupons-by-month")
    full_load(wh, "coupons", cleansing.prep_coupons(Feeds(spark, source_dir).coupons),
              partitioning=by_month_within("coupon_date", first, last))
    return _partition_counts(wh, "coupons", "part_month")


# --- DuckDB reference queries -------------------------------------------------
# A first load on an empty warehouse holds every source row whose cursor value is after
# the initial mark (NULL cursor values never load).

LOAD_SALES_FACT_SQL = "SELECT * FROM pos_sales WHERE date > DATE '1900-01-01'"
LOAD_PLANS_FACT_SQL = "SELECT * FROM plans WHERE date > DATE '1900-01-01'"
LOAD_BILL_ITEMS_FACT_SQL = "SELECT * FROM bill_items WHERE calday > DATE '1900-01-01'"
LOAD_RECEIPTS_FACT_SQL = f"SELECT * FROM ({prep_sql.PREP_RECEIPTS_SQL}) WHERE day > DATE '1900-01-01'"
LOAD_COUPONS_FACT_SQL = f"SELECT * FROM ({prep_sql.PREP_COUPONS_SQL}) WHERE coupon_date > DATE '1900-01-01'"
LOAD_TRAFFIC_FACT_SQL = f"SELECT * FROM ({prep_sql.PREP_TRAFFIC_SQL}) WHERE date > DATE '1900-01-01'"
LOAD_BILL_HEADS_FACT_SQL = f"""
SELECT DISTINCT billnum, store AS plant, day AS calday FROM ({prep_sql.PREP_RECEIPTS_SQL})
WHERE day > DATE '1900-01-01'"""
MONTHLY_PARTITIONED_WRITE_SQL = "SELECT month, CAST(COUNT(*) AS BIGINT) AS rows FROM receipt_lines GROUP BY ALL"
DEFAULT_PARTITION_WRITE_SQL = """
SELECT CAST(CASE WHEN coupon_date // 100 BETWEEN 202101 AND 202102 THEN coupon_date // 100 ELSE 0 END AS INTEGER)
       AS part_month, CAST(COUNT(*) AS BIGINT) AS rows
FROM coupons GROUP BY ALL"""
