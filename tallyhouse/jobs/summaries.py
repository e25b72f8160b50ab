"""Jobs answered from stored summaries and layouts: receipts of any period, value drift, coupons by receipt."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import cents, dotted_to_date, yyyymmdd_to_date
from tallyhouse.jobs.loads import fact_sources, load_fact
from tallyhouse.jobs.sql_helpers import day_sql
from tallyhouse.operators import drift
from tallyhouse.plans import coupons, periods
from tallyhouse.tables import Feeds
from tallyhouse.warehouse.loads import full_load
from tallyhouse.warehouse.serving import publish_for_two, rows_read
from tallyhouse.warehouse.store import Warehouse, by_month


def receipts_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact receipts per store for calendar weeks, months, quarters and years, from a stored daily summary."""
    wh = Warehouse.fresh(spark, "receipt-days")
    full_load(wh, "receipt_days", periods.receipt_days(Feeds(spark, source_dir).receipt_lines), partitioning=by_month("date"))
    return periods.receipts_per_period(wh.read("receipt_days"))


def receipts_by_store_or_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """A serving copy of the receipts for filters on store or day, and what such a filter reads of it."""
    wh = Warehouse.fresh(spark, "store-or-day")
    load_fact(wh, "receipts", fact_sources(spark, source_dir)["receipts"])
    publish_for_two(wh, "serving_receipts", wh.read("receipts"), "store", "day")
    return rows_read(wh.read("serving_receipts"), {"store": "store", "day": "day"})


def value_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantities and amounts of five feeds whose values moved against the month before, from stored summaries."""
    f, wh = Feeds(spark, source_dir), Warehouse.fresh(spark, "value-summaries")
    quantity = {"quantity": F.col("quantity")}
    checked = {
        "pos_sales": (F.col("date"), quantity), "plans": (F.col("date"), quantity), "traffic_frames": (dotted_to_date("date"), quantity),
        "receipt_lines": (yyyymmdd_to_date("day"), {"qty": F.col("qty"), "netval_with_vat": cents("netval_with_vat")}),
        "bill_items": (F.col("calday"), {"qty": F.col("qty"), "netval": cents("netval")}),
    }
    summaries = [drift.monthly_values(getattr(f, table), date, values).select(F.lit(table).alias("table_name"), "*")
                 for table, (date, values) in checked.items()]
    full_load(wh, "value_summaries", reduce(DataFrame.union, summaries), partitioning=by_month("month_start"))
    return drift.value_drift(wh.read("value_summaries"))


def coupon_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every coupon checked against its receipt, with the receipt lines stored by receipt number."""
    f = Feeds(spark, source_dir)
    lines = Warehouse.fresh(spark, "by-receipt").write_by_key("receipt_lines", f.receipt_lines, "billnum")
    return coupons.coupon_audit(f.coupons, lines)


def promotion_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each promotion's product sells per receipt on its days and on the same stores' other days."""
    f = Feeds(spark, source_dir)
    return coupons.promotion_uplift(f.promos, f.coupons, f.receipt_lines)


# --- DuckDB reference queries -------------------------------------------------

RECEIPTS_ANY_PERIOD_SQL = " UNION ALL ".join(
    f"""SELECT store AS store_code, '{period}' AS period, CAST(date_trunc('{period}', {day_sql('day')}) AS DATE) AS period_start,
COUNT(DISTINCT billnum) AS receipts FROM receipt_lines WHERE day IS NOT NULL GROUP BY ALL""" for period in periods.PERIODS)

COUPON_AUDIT_SQL = """
WITH l AS (SELECT CAST(billnum AS VARCHAR) AS receipt, list(store) AS stores, list(day) AS days, list(CAST(material AS VARCHAR)) AS products
           FROM receipt_lines GROUP BY billnum),
u AS (SELECT coupon_number, COUNT(DISTINCT receipt_id) AS receipts_used FROM coupons GROUP BY coupon_number)
SELECT c.coupon_number, promo_id, receipt_id, l.receipt IS NOT NULL AS receipt_found, coalesce(list_contains(stores, store_code), FALSE) AS store_matches,
       coalesce(list_contains(days, coupon_date), FALSE) AS day_matches, coalesce(list_contains(products, trim(product, ' ')), FALSE) AS product_bought,
       receipts_used
FROM coupons c JOIN u ON u.coupon_number = c.coupon_number LEFT JOIN l ON l.receipt = c.receipt_id"""

PROMOTION_UPLIFT_SQL = """
WITH lines AS (SELECT * FROM receipt_lines WHERE store IS NOT NULL AND day IS NOT NULL),
days AS (SELECT store, day, COUNT(DISTINCT billnum) AS receipts FROM lines GROUP BY ALL),
pairs AS (SELECT DISTINCT promo_id, trim(product, ' ') AS product FROM promos WHERE product IS NOT NULL),
used AS (SELECT DISTINCT promo_id, store_code AS store, coupon_date AS day FROM coupons WHERE (store_code, coupon_date) IN (SELECT (store, day) FROM days)),
marked AS (SELECT s.promo_id, d.store, d.day, d.receipts, u.day IS NOT NULL AS promo FROM (SELECT DISTINCT promo_id, store FROM used) s
           JOIN days d ON d.store = s.store LEFT JOIN used u ON u.promo_id = s.promo_id AND u.store = d.store AND u.day = d.day),
visits AS (SELECT promo_id, SUM(receipts) FILTER (WHERE promo) AS pr, SUM(receipts) FILTER (WHERE NOT promo) AS nr FROM marked GROUP BY promo_id),
sold AS (SELECT store, day, CAST(material AS VARCHAR) AS product, SUM(qty) AS q FROM lines GROUP BY ALL),
amounts AS (SELECT m.promo_id, p.product, SUM(q) FILTER (WHERE promo) AS pq, SUM(q) FILTER (WHERE NOT promo) AS nq
            FROM marked m JOIN pairs p ON p.promo_id = m.promo_id JOIN sold s ON s.store = m.store AND s.day = m.day AND s.product = p.product GROUP BY ALL),
t AS (SELECT p.promo_id, p.product, CAST(coalesce(pr, 0) AS BIGINT) AS promo_receipts, CAST(coalesce(nr, 0) AS BIGINT) AS other_receipts,
             CAST(coalesce(pq, 0) AS BIGINT) AS promo_quantity, CAST(coalesce(nq, 0) AS BIGINT) AS other_quantity
      FROM pairs p LEFT JOIN visits v ON v.promo_id = p.promo_id LEFT JOIN amounts a ON a.promo_id = p.promo_id AND a.product = p.product)
SELECT *, CASE WHEN promo_receipts <> 0 AND other_receipts <> 0 AND other_quantity <> 0
               THEN (promo_quantity / promo_receipts) / (other_quantity / other_receipts) END AS uplift FROM t"""
