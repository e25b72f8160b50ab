"""Cleansing jobs: type the raw text feeds; ``cleanse_feeds`` also stores and gates them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.sql_helpers import day_sql, dec_sql, dotted_sql
from tallyhouse.operators import cleansing
from tallyhouse.schemas import STG_TRAFFIC
from tallyhouse.tables import Feeds
from tallyhouse.warehouse.loads import full_load, require_rows
from tallyhouse.warehouse.store import Warehouse


def prep_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt lines typed: day to a date, net amount and tax to decimals."""
    return cleansing.prep_receipts(Feeds(spark, source_dir).receipt_lines)


def prep_coupons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coupons typed: coupon date to a date, product code trimmed of spaces."""
    return cleansing.prep_coupons(Feeds(spark, source_dir).coupons)


def prep_promos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotions typed: product code trimmed, discount to decimal(15,2)."""
    return cleansing.prep_promos(Feeds(spark, source_dir).promos)


def prep_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price list typed: price to decimal(15,2)."""
    return cleansing.prep_prices(Feeds(spark, source_dir).prices)


def prep_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitor readings typed: dotted day to a date, six-digit time to HH:mm:ss."""
    return cleansing.prep_traffic(Feeds(spark, source_dir).traffic_frames)


def conform_by_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """The traffic feed bound by position to the staging shape (date and time as text)."""
    return cleansing.conform_by_position(Feeds(spark, source_dir).traffic_frames, STG_TRAFFIC)


CLEANSED = ("prep_coupons", "prep_promos", "prep_prices", "prep_traffic")


def cleanse_into(wh: Warehouse, staged: dict[str, DataFrame]) -> list[tuple[str, int]]:
    """Cleanses the staged coupons, promotions, prices and traffic into the warehouse.

    ``staged`` maps 'coupons', 'promos', 'prices' and 'traffic' to staged tables.
    Each cleansed table must hold rows; bad text fails the whole job.
    """
    steps = {
        "prep_coupons": cleansing.prep_coupons(staged["coupons"]),
        "prep_promos": cleansing.prep_promos(staged["promos"]),
        "prep_prices": cleansing.prep_prices(staged["prices"]),
        "prep_traffic": cleansing.prep_traffic(staged["traffic"]),
    }
    out = []
    for name, df in steps.items():
        full_load(wh, name, df)
        out.append((name, require_rows(wh, name)))
    return out


def cleanse_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanses four feeds into a new warehouse and reports each cleansed table's rows."""
    f = Feeds(spark, source_dir)
    wh = Warehouse.fresh(spark, "cleanse")
    counts = cleanse_into(wh, {"coupons": f.coupons, "promos": f.promos, "prices": f.prices,
                               "traffic": f.traffic_frames})
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# --- DuckDB reference queries -------------------------------------------------

PREP_RECEIPTS_SQL = f"""
SELECT receipt_item, billnum, billitem, material, store, {day_sql('day')} AS day, month, netval_with_vat, qty,
       {dec_sql('netval', 17, 2)} AS netval, {dec_sql('tax', 17, 2)} AS tax, check_count FROM receipt_lines"""

PREP_COUPONS_SQL = f"""
SELECT store_code, {day_sql('coupon_date')} AS coupon_date, coupon_number, promo_id, trim(product, ' ') AS product,
       receipt_id FROM coupons"""

PREP_PROMOS_SQL = f"""
SELECT promo_id, promo_name, promo_type, trim(product, ' ') AS product, {dec_sql('discount_value')} AS discount_value
FROM promos"""

PREP_PRICES_SQL = f"SELECT material, region, distr_chan, {dec_sql('price')} AS price FROM prices"

PREP_TRAFFIC_SQL = f"""
SELECT plant, {dotted_sql('date')} AS date, strftime(strptime(time, '%H%M%S'), '%H:%M:%S') AS time, frame_id, quantity
FROM traffic_frames"""

CONFORM_BY_POSITION_SQL = """
SELECT plant, date AS date_str, time AS time_str, frame_id, quantity FROM traffic_frames"""

CLEANSE_FEEDS_SQL = """
SELECT 'prep_coupons' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM coupons
UNION ALL SELECT 'prep_promos', COUNT(*) FROM promos
UNION ALL SELECT 'prep_prices', COUNT(*) FROM prices
UNION ALL SELECT 'prep_traffic', COUNT(*) FROM traffic_frames"""
