"""Jobs that build and store marts, dimensions and serving copies in a new warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import month_keys
from tallyhouse.jobs.cleansing import PREP_RECEIPTS_SQL
from tallyhouse.jobs.loads import fact_sources, load_fact
from tallyhouse.jobs.planning import PLAN_FACT_SQL, REPORT_MONTHS, SALES_MONTHS
from tallyhouse.jobs.stores import FIRST_MONTH, LAST_MONTH
from tallyhouse.operators import cleansing
from tallyhouse.plans import planning, stores
from tallyhouse.schemas import DIMENSIONS
from tallyhouse.tables import Feeds
from tallyhouse.warehouse.dimensions import load_dimension
from tallyhouse.warehouse.loads import LoadError, full_load, replace_partitions
from tallyhouse.warehouse.serving import publish
from tallyhouse.warehouse.store import Warehouse, by_month

log = logging.getLogger(__name__)

# Smallest number of rows a monthly mart may hold.
MIN_MART_ROWS = 100


def store_plan_fact(wh: Warehouse, sales: DataFrame, plans: DataFrame, products: DataFrame,
                    months: list[str], min_rows: int = MIN_MART_ROWS, table: str = "plan_fact") -> dict:
    """Builds the mart for the months in one pass and replaces those months of ``table``.

    Each month is one partition; a rerun replaces only its months, and a month with
    fewer than ``min_rows`` rows fails the build before anything is switched.
    Returns rows per month key.
    """
    rows = planning.plan_fact(sales, plans, products, months)
    counts = replace_partitions(wh, table, rows, month_keys(months), by_month("date"), min_rows)
    log.info("%s: rows per month %s", table, counts)
    return counts


def plan_fact(spark: SparkSession, source_dir: str, min_rows: int = MIN_MART_ROWS) -> DataFrame:
    """The plan-fact mart for 2021-01 and 2021-02, stored by month and read back."""
    f = Feeds(spark, source_dir)
    wh = Warehouse.fresh(spark, "plan-fact")
    store_plan_fact(wh, f.pos_sales, f.plans, f.products, REPORT_MONTHS, min_rows)
    return wh.read("plan_fact")


def plan_fact_all_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The plan-fact mart rebuilt for every sales month 2021-01..2021-07, stored together."""
    f = Feeds(spark, source_dir)
    wh = Warehouse.fresh(spark, "plan-fact-all")
    store_plan_fact(wh, f.pos_sales, f.plans, f.products, SALES_MONTHS, min_rows=0)
    return wh.read("plan_fact")


def plan_fact_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard feed of 2021-01 and 2021-02, published as a serving copy sorted by date."""
    f = Feeds(spark, source_dir)
    mart = planning.plan_fact(f.pos_sales, f.plans, f.products, REPORT_MONTHS)
    rows = planning.plan_fact_dashboard(mart, f.region_names, f.channels, f.products)
    wh = Warehouse.fresh(spark, "dashboard")
    # The feed shows its own '' for missing names and keeps the mart's other values.
    publish(wh, "serving_plan_fact_dashboard", rows, SERVING_COPIES["plan_fact"], defaults=False)
    return wh.read("serving_plan_fact_dashboard")


def shop_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store metrics for 2021-01..2021-02, stored (replacing earlier contents) and read back."""
    f = Feeds(spark, source_dir)
    rows = stores.shop_metrics(f.receipt_lines, f.coupons, f.promos, f.traffic_frames, f.shops,
                               FIRST_MONTH, LAST_MONTH)
    wh = Warehouse.fresh(spark, "shop-metrics")
    full_load(wh, "shop_metrics", rows)
    return wh.read("shop_metrics")


def dimension_sources(feeds: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Dimension name to its source: prices and promotions cleansed, the others as staged.

    ``feeds`` maps the feed names (channels, prices, products, promos, region_names,
    shops) to staged tables.
    """
    return {
        "channel": feeds["channels"],
        "price": cleansing.prep_prices(feeds["prices"]),
        "product": feeds["products"],
        "promos": cleansing.prep_promos(feeds["promos"]),
        "region": feeds["region_names"],
        "stores": feeds["shops"],
    }


def load_dimensions_into(wh: Warehouse, feeds: dict[str, DataFrame]) -> list[tuple[str, str, int]]:
    """Reloads the six dimensions; raises when one ends up holding no rows."""
    out = []
    for name, source in dimension_sources(feeds).items():
        result = load_dimension(wh, name, source, DIMENSIONS[name])
        if result.rows < 1:
            raise LoadError(f"dimension {name} holds no rows ({result.status})")
        out.append((name, result.status, result.rows))
    return out


def load_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full reload of the six dimension tables from their feeds, with checks; one status row each."""
    f = Feeds(spark, source_dir)
    feeds = {n: getattr(f, n) for n in ("channels", "prices", "products", "promos", "region_names", "shops")}
    wh = Warehouse.fresh(spark, "dimensions")
    return spark.createDataFrame(load_dimensions_into(wh, feeds), "table_name string, status string, rows bigint")


# Serving copies: source table and the keys each copy is sorted by. The first key is the
# one readers filter on; the following ones let range partitioning split a store or day
# that holds a large share of the rows over several tasks, keeping the order.
SERVING_COPIES = {
    "receipts": ["store", "day", "billnum", "billitem"],
    "traffic": ["plant", "date", "time", "frame_id"],
    "coupons": ["coupon_number"],
    "promos": ["promo_id"],
    "plan_fact": ["date", "region_code", "matdirec", "distr_chan"],
}


def publish_copies(wh: Warehouse, tables: dict[str, DataFrame]) -> list[tuple[str, int]]:
    """Publishes each given table as ``serving_<name>`` sorted by its key; returns rows."""
    return [(name, publish(wh, f"serving_{name}", df, SERVING_COPIES[name])) for name, df in tables.items()]


def serving_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The receipts fact copied in full, without NULLs, sorted by store; read back."""
    wh = Warehouse.fresh(spark, "serving")
    load_fact(wh, "receipts", fact_sources(spark, source_dir)["receipts"])
    publish(wh, "serving_receipts", wh.read("receipts"), SERVING_COPIES["receipts"])
    return wh.read("serving_receipts")


def publish_serving_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads the facts and mart into a new warehouse and publishes the five serving copies."""
    f = Feeds(spark, source_dir)
    wh = Warehouse.fresh(spark, "publish")
    sources = fact_sources(spark, source_dir)
    for fact in ("receipts", "traffic", "coupons"):
        load_fact(wh, fact, sources[fact])
    store_plan_fact(wh, f.pos_sales, f.plans, f.products, REPORT_MONTHS, min_rows=0)
    tables = {
        "receipts": wh.read("receipts"),
        "traffic": wh.read("traffic"),
        "coupons": wh.read("coupons"),
        "promos": cleansing.prep_promos(f.promos),
        "plan_fact": wh.read("plan_fact"),
    }
    return spark.createDataFrame(publish_copies(wh, tables), "table_name string, rows bigint")


# --- DuckDB reference queries -------------------------------------------------

def _serving_receipts_sql() -> str:
    return f"""
SELECT COALESCE(receipt_item, '') AS receipt_item, COALESCE(billnum, 0) AS billnum, COALESCE(billitem, 0) AS billitem,
       COALESCE(material, 0) AS material, COALESCE(store, '') AS store, COALESCE(day, DATE '1970-01-01') AS day,
       COALESCE(month, 0) AS month, COALESCE(netval_with_vat, 0) AS netval_with_vat, COALESCE(qty, 0) AS qty,
       COALESCE(netval, 0) AS netval, COALESCE(tax, 0) AS tax, COALESCE(check_count, 0) AS check_count
FROM ({PREP_RECEIPTS_SQL}) WHERE day > DATE '1900-01-01'"""


def _copies_sql() -> str:
    return f"""
SELECT 'receipts' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM receipt_lines WHERE day IS NOT NULL
UNION ALL SELECT 'traffic', COUNT(*) FROM traffic_frames
UNION ALL SELECT 'coupons', COUNT(*) FROM coupons WHERE coupon_date IS NOT NULL
UNION ALL SELECT 'promos', COUNT(*) FROM promos
UNION ALL SELECT 'plan_fact', COUNT(*) FROM ({PLAN_FACT_SQL})"""


SERVING_SNAPSHOT_SQL = _serving_receipts_sql()
PUBLISH_SERVING_COPIES_SQL = _copies_sql()
LOAD_DIMENSIONS_SQL = """
SELECT 'channel' AS table_name, 'loaded' AS status, CAST(COUNT(*) AS BIGINT) AS rows FROM channels
UNION ALL SELECT 'price', 'loaded', COUNT(*) FROM prices
UNION ALL SELECT 'product', 'loaded', COUNT(*) FROM products
UNION ALL SELECT 'promos', 'loaded', COUNT(*) FROM promos
UNION ALL SELECT 'region', 'loaded', COUNT(*) FROM region_names
UNION ALL SELECT 'stores', 'loaded', COUNT(*) FROM shops"""
