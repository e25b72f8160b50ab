"""Store jobs over a folder of raw feeds: ``job(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.sql_helpers import day_sql, dec_sql, dotted_sql, ratio_sql
from tallyhouse.operators.lookups import lookup
from tallyhouse.plans import stores
from tallyhouse.tables import Feeds

# Stored receipt months of the published store reports.
FIRST_MONTH, LAST_MONTH = 202101, 202102


def agg_receipts_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts, items, gross revenue and tax per store and day over all receipt lines."""
    return stores.receipts_daily(Feeds(spark, source_dir).receipt_lines)


def approx_receipts_per_store_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct receipts per store and day, with exact items and revenue."""
    return stores.approx_receipts_daily(Feeds(spark, source_dir).receipt_lines)


def agg_daily_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total coupon discount per store and day over all coupons."""
    f = Feeds(spark, source_dir)
    return stores.daily_discounts(f.coupons, f.promos)


def agg_daily_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors per store and day."""
    return stores.daily_traffic(Feeds(spark, source_dir).traffic_frames).select(
        "store_code", "date", "traffic_count")


def join_coupon_promo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every coupon with its promotion's discount; duplicated promotion ids multiply rows."""
    f = Feeds(spark, source_dir)
    promos = f.promos.select(F.col("promo_id").alias("__pid"),
                             F.trim("discount_value").cast("decimal(15,2)").alias("discount_value"))
    coupons = f.coupons
    out = coupons.join(promos, coupons["promo_id"] == promos["__pid"], "left")
    return out.select("coupon_number", "promo_id", "discount_value")


def dictionary_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every receipt line with its store name, never multiplying rows; '' on a miss."""
    f = Feeds(spark, source_dir)
    out = lookup(f.receipt_lines, f.shops, {"store": "store_code"}, {"store_name": "store_name"},
                 default="", fixed_size=True)
    return out.select("receipt_item", "store", "store_name")


def join_key_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt lines flagged by whether their receipt also occurs in the second receipt system."""
    f = Feeds(spark, source_dir)
    known = f.bill_items.select("billnum").distinct().withColumn("__hit", F.lit(True))
    out = f.receipt_lines.join(known, "billnum", "left")
    return out.select("receipt_item", "billnum", F.coalesce("__hit", F.lit(False)).alias("matched"))


def finance_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily finance per store for stored months 2021-01..2021-02."""
    f = Feeds(spark, source_dir)
    return stores.finance_daily(f.receipt_lines, f.coupons, f.promos, f.traffic_frames, f.shops,
                                FIRST_MONTH, LAST_MONTH)


def shop_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily store activity for stored months 202101..202102, grouped by the stored month."""
    f = Feeds(spark, source_dir)
    return stores.shop_daily(f.receipt_lines, f.traffic_frames, f.shops, FIRST_MONTH, LAST_MONTH)


def sort_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily store report in its published order: by day, then store, NULLs last."""
    return stores.sort_report(shop_daily(spark, source_dir), ["date", "store_code"])


def shop_metrics_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve measures per store over 2021-01..2021-02 (not stored)."""
    f = Feeds(spark, source_dir)
    return stores.shop_metrics(f.receipt_lines, f.coupons, f.promos, f.traffic_frames, f.shops,
                               FIRST_MONTH, LAST_MONTH)


def shop_metrics_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store metrics for each stored receipt month separately."""
    f = Feeds(spark, source_dir)
    return stores.shop_metrics_monthly(f.receipt_lines, f.coupons, f.promos, f.traffic_frames, f.shops)


# --- DuckDB reference queries -------------------------------------------------

_SHOP_NAMES = "(SELECT store_code, MIN(store_name) AS store_name FROM shops GROUP BY store_code)"
_PROMO_VALUES = (f"(SELECT promo_id, SUM({dec_sql('discount_value')}) AS v FROM promos GROUP BY promo_id)")

AGG_RECEIPTS_DAILY_SQL = f"""
SELECT {day_sql('day')} AS date, store AS store_code, COUNT(DISTINCT billnum) AS checks_count,
       CAST(SUM(qty) AS BIGINT) AS items_sold, CAST(SUM(netval_with_vat) AS DECIMAL(17,2)) AS revenue,
       CAST(SUM({dec_sql('tax', 17, 2)}) AS DECIMAL(17,2)) AS tax_amount
FROM receipt_lines GROUP BY ALL"""

AGG_DAILY_DISCOUNTS_SQL = f"""
SELECT {day_sql('c.coupon_date')} AS date, c.store_code,
       CAST(SUM({dec_sql('p.discount_value')}) AS DECIMAL(17,2)) AS daily_discounts
FROM coupons c JOIN promos p ON c.promo_id = p.promo_id
WHERE p.discount_value IS NOT NULL GROUP BY ALL"""

AGG_DAILY_TRAFFIC_SQL = f"""
SELECT plant AS store_code, {dotted_sql('date')} AS date, CAST(SUM(quantity) AS BIGINT) AS traffic_count
FROM traffic_frames GROUP BY ALL"""

JOIN_COUPON_PROMO_SQL = f"""
SELECT c.coupon_number, c.promo_id, {dec_sql('p.discount_value')} AS discount_value
FROM coupons c LEFT JOIN promos p ON c.promo_id = p.promo_id"""

DICTIONARY_LOOKUP_SQL = f"""
SELECT r.receipt_item, r.store, COALESCE(s.store_name, '') AS store_name
FROM receipt_lines r LEFT JOIN {_SHOP_NAMES} s ON s.store_code = r.store"""

JOIN_KEY_MATCH_SQL = """
SELECT r.receipt_item, r.billnum, r.billnum IN (SELECT billnum FROM bill_items WHERE billnum IS NOT NULL)
       AND r.billnum IS NOT NULL AS matched
FROM receipt_lines r"""

_DISC_BY_DAY = f"""(SELECT {day_sql('c.coupon_date')} AS date, c.store_code, SUM(p.v) AS d
   FROM coupons c JOIN {_PROMO_VALUES} p ON c.promo_id = p.promo_id GROUP BY ALL)"""
_TRAFFIC_BY_DAY = f"""(SELECT plant, {dotted_sql('date')} AS date, SUM(quantity) AS t
   FROM traffic_frames GROUP BY ALL)"""

FINANCE_DAILY_SQL = f"""
WITH r AS (SELECT {day_sql('day')} AS date, store AS store_code, COUNT(DISTINCT billnum) AS checks_count,
                  CAST(SUM(qty) AS BIGINT) AS items_sold, CAST(SUM(netval_with_vat) AS DECIMAL(17,2)) AS revenue,
                  CAST(SUM({dec_sql('tax', 17, 2)}) AS DECIMAL(17,2)) AS tax_amount
           FROM receipt_lines WHERE month BETWEEN 202101 AND 202102 GROUP BY ALL)
SELECT r.date, CAST(year(r.date) * 100 + month(r.date) AS INTEGER) AS month, r.store_code,
       COALESCE(s.store_name, '') AS store_name, checks_count, items_sold, revenue, tax_amount,
       CAST(COALESCE(d.d, 0) AS DECIMAL(17,2)) AS discount_amount,
       CAST(revenue - COALESCE(d.d, 0) AS DECIMAL(17,2)) AS revenue_after_discounts,
       CAST(COALESCE(t.t, 0) AS BIGINT) AS traffic_count
FROM r LEFT JOIN {_DISC_BY_DAY} d ON d.date = r.date AND d.store_code = r.store_code
       LEFT JOIN {_TRAFFIC_BY_DAY} t ON t.date = r.date AND t.plant = r.store_code
       LEFT JOIN {_SHOP_NAMES} s ON s.store_code = r.store_code"""

SHOP_DAILY_SQL = f"""
WITH r AS (SELECT {day_sql('day')} AS date, month, store AS store_code, COUNT(DISTINCT billnum) AS checks_count,
                  CAST(SUM(qty) AS BIGINT) AS items_sold, CAST(SUM(netval_with_vat) AS DECIMAL(17,2)) AS revenue
           FROM receipt_lines WHERE month BETWEEN 202101 AND 202102 GROUP BY ALL)
SELECT r.date, r.month, r.store_code, COALESCE(s.store_name, '') AS store_name, checks_count, items_sold,
       revenue, CAST(COALESCE(t.t, 0) AS BIGINT) AS traffic_count
FROM r LEFT JOIN {_TRAFFIC_BY_DAY} t ON t.date = r.date AND t.plant = r.store_code
       LEFT JOIN {_SHOP_NAMES} s ON s.store_code = r.store_code"""

SORT_REPORT_SQL = SHOP_DAILY_SQL + "\nORDER BY date ASC NULLS LAST, store_code ASC NULLS LAST"


def _metrics_sql(per_month: bool) -> str:
    mk = "month, " if per_month else ""
    if per_month:
        r_where = "month IS NOT NULL"
        c_where = t_where = "TRUE"
        c_month = f"CAST(year({day_sql('c.coupon_date')}) * 100 + month({day_sql('c.coupon_date')}) AS INTEGER) AS month, "
        t_month = f"CAST(year({dotted_sql('date')}) * 100 + month({dotted_sql('date')}) AS INTEGER) AS month, "
        join_m = "AND x.month = r.month "
    else:
        r_where = "month BETWEEN 202101 AND 202102"
        c_where = f"{day_sql('c.coupon_date')} BETWEEN DATE '2021-01-01' AND DATE '2021-02-28'"
        t_where = f"{dotted_sql('date')} BETWEEN DATE '2021-01-01' AND DATE '2021-02-28'"
        c_month = t_month = join_m = ""
    return f"""
WITH r AS (SELECT {mk}store AS store_code, CAST(SUM(netval_with_vat) AS DECIMAL(17,2)) AS revenue,
                  CAST(SUM(qty) AS BIGINT) AS items_sold, COUNT(DISTINCT billnum) AS checks_count
           FROM receipt_lines WHERE {r_where} GROUP BY ALL),
c AS (SELECT {c_month}c.store_code, SUM(p.v) AS d, COUNT(*) AS n
      FROM coupons c LEFT JOIN {_PROMO_VALUES} p ON c.promo_id = p.promo_id WHERE {c_where} GROUP BY ALL),
t AS (SELECT {t_month}plant AS store_code, SUM(quantity) AS t FROM traffic_frames WHERE {t_where} GROUP BY ALL),
x AS (SELECT r.*, CAST(COALESCE(c.d, 0) AS DECIMAL(17,2)) AS discount_amount,
             CAST(COALESCE(t.t, 0) AS BIGINT) AS traffic_count, CAST(COALESCE(c.n, 0) AS BIGINT) AS promo_items_count
      FROM r LEFT JOIN c ON c.store_code = r.store_code {join_m.replace('x.', 'c.')}
             LEFT JOIN t ON t.store_code = r.store_code {join_m.replace('x.', 't.')})
SELECT {'x.month, ' if per_month else ''}x.store_code, COALESCE(s.store_name, '') AS store_name, revenue, discount_amount,
       CAST(revenue - discount_amount AS DECIMAL(17,2)) AS revenue_after_discount,
       items_sold, checks_count, traffic_count, promo_items_count,
       COALESCE({ratio_sql('100 * promo_items_count', 'items_sold')}, 0) AS discount_share_pct,
       COALESCE({ratio_sql('items_sold', 'checks_count')}, 0) AS avg_items_per_check,
       COALESCE({ratio_sql('100 * checks_count', 'traffic_count')}, 0) AS conversion_rate_pct,
       COALESCE({ratio_sql('CAST(revenue * 100 AS HUGEINT)', '100 * checks_count')}, 0) AS avg_check_amount,
       COALESCE({ratio_sql('CAST(revenue * 100 AS HUGEINT)', '100 * traffic_count')}, 0) AS revenue_per_visitor
FROM x LEFT JOIN {_SHOP_NAMES} s ON s.store_code = x.store_code"""


SHOP_METRICS_SQL = _metrics_sql(False)
SHOP_METRICS_MONTHLY_SQL = _metrics_sql(True)


def bill_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt by receipt comparison of the two till systems: lines, net amounts and a status."""
    f = Feeds(spark, source_dir)
    return stores.bill_reconciliation(f.receipt_lines, f.bill_items)


def approx_receipts_per_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct receipts per store and month, rolled up from daily sketches."""
    lines = Feeds(spark, source_dir).receipt_lines
    return stores.receipts_by_month_from_sketches(stores.receipt_sketches_daily(lines))


BILL_RECONCILIATION_SQL = f"""
WITH a AS (SELECT billnum, COUNT(*) AS n, CAST(SUM({dec_sql('netval', 17, 2)}) AS DECIMAL(17,2)) AS v
           FROM receipt_lines GROUP BY billnum),
b AS (SELECT billnum, COUNT(*) AS n, CAST(SUM(netval) AS DECIMAL(17,2)) AS v FROM bill_items GROUP BY billnum)
SELECT COALESCE(a.billnum, b.billnum) AS billnum, CAST(COALESCE(a.n, 0) AS BIGINT) AS receipt_lines,
       CAST(COALESCE(b.n, 0) AS BIGINT) AS bill_lines, a.v AS receipt_netval, b.v AS bill_netval,
       CASE WHEN b.n IS NULL THEN 'only_receipts' WHEN a.n IS NULL THEN 'only_bills'
            WHEN a.n <> b.n THEN 'lines_differ' WHEN a.v IS DISTINCT FROM b.v THEN 'amount_differs'
            ELSE 'matched' END AS status
FROM a FULL JOIN b ON a.billnum = b.billnum"""
