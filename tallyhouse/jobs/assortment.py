"""Product and promotion jobs over a folder of raw feeds: ``job(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.sql_helpers import dec_sql
from tallyhouse.plans import assortment
from tallyhouse.tables import Feeds


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products on one receipt and how much more often than by chance."""
    return assortment.products_bought_together(Feeds(spark, source_dir).receipt_lines)


def assortment_abc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product's class by its share of its assortment group's revenue."""
    f = Feeds(spark, source_dir)
    return assortment.assortment_abc(f.products, f.receipt_lines)


def promotion_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each promotion brought, over all dates."""
    f = Feeds(spark, source_dir)
    return assortment.promotion_results(f.coupons, f.promos, f.receipt_lines)


def unmatched_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes of facts, prices and promotions that their dictionary lacks."""
    f = Feeds(spark, source_dir)
    region, channel = (F.col("region"), "region"), (F.col("distr_chan"), "channel")
    material = (F.col("material").cast("string"), "material")
    product = (F.trim("product"), "material")
    uses = {
        "pos_sales": (f.pos_sales, {"region": region, "distr_chan": channel, "material": material}),
        "plans": (f.plans, {"region": region, "distr_chan": channel, "matdirec": (F.col("matdirec"), "direction")}),
        "prices": (f.prices, {"region": region, "distr_chan": channel, "material": material}),
        "receipt_lines": (f.receipt_lines, {"material": material, "store": (F.col("store"), "shop")}),
        "bill_items": (f.bill_items, {"material": material}),
        "coupons": (f.coupons, {"product": product, "store_code": (F.col("store_code"), "shop"), "promo_id": (F.col("promo_id"), "promotion")}),
        "promos": (f.promos, {"product": product}),
        "traffic_frames": (f.traffic_frames, {"plant": (F.col("plant"), "shop")}),
    }
    return assortment.unmatched_codes(uses, {
        "region": f.region_names.select("region"), "channel": f.channels.select("distr_chan"),
        "material": f.products.select("material"), "direction": f.products.select("matdirec"),
        "shop": f.shops.select("store_code"), "promotion": f.promos.select("promo_id")})


# --- DuckDB reference queries -------------------------------------------------

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT billnum, material FROM receipt_lines WHERE material IS NOT NULL),
s AS (SELECT material, COUNT(*) AS n FROM b GROUP BY material),
p AS (SELECT x.material AS material_a, y.material AS material_b, COUNT(*) AS receipts_both
      FROM b x JOIN b y ON x.billnum = y.billnum AND x.material < y.material GROUP BY ALL)
SELECT material_a, material_b, receipts_both, sa.n AS receipts_a, sb.n AS receipts_b,
       receipts_both::DOUBLE * (SELECT COUNT(DISTINCT billnum) FROM b) / (sa.n::DOUBLE * sb.n) AS lift
FROM p JOIN s sa ON sa.material = material_a JOIN s sb ON sb.material = material_b"""

ASSORTMENT_ABC_SQL = """
WITH s AS (SELECT CAST(material AS VARCHAR) AS material, SUM(netval_with_vat) AS v
           FROM receipt_lines WHERE material IS NOT NULL GROUP BY ALL),
r AS (SELECT COALESCE(p.material, s.material) AS material, asgrp, CAST(COALESCE(v, 0) AS DECIMAL(17,2)) AS revenue
      FROM products p FULL JOIN s ON s.material = p.material),
t AS (SELECT *, ROW_NUMBER() OVER w AS position, SUM(greatest(revenue, 0)) OVER (PARTITION BY asgrp) AS t,
             SUM(greatest(revenue, 0)) OVER w - greatest(revenue, 0) AS p
      FROM r WINDOW w AS (PARTITION BY asgrp ORDER BY revenue DESC, material ROWS UNBOUNDED PRECEDING))
SELECT material, asgrp, revenue, position,
       CASE WHEN revenue > 0 AND p * 5 < t * 4 THEN 'A' WHEN revenue > 0 AND p * 20 < t * 19 THEN 'B' ELSE 'C' END AS abc
FROM t"""

PROMOTION_RESULTS_SQL = f"""
WITH ids AS (SELECT promo_id FROM coupons UNION SELECT promo_id FROM promos),
v AS (SELECT CAST(billnum AS VARCHAR) AS receipt_id, SUM(netval_with_vat) AS v FROM receipt_lines GROUP BY ALL)
SELECT i.promo_id, (SELECT MIN(promo_name) FROM promos p WHERE p.promo_id = i.promo_id) AS promo_name,
       (SELECT MIN(promo_type) FROM promos p WHERE p.promo_id = i.promo_id) AS promo_type,
       COALESCE(c.n, 0) AS coupons_used, COALESCE(c.r, 0) AS receipts, COALESCE(c.s, 0) AS stores,
       CAST(COALESCE((SELECT SUM({dec_sql('discount_value')}) FROM coupons k JOIN promos p ON p.promo_id = k.promo_id
                      WHERE k.promo_id = i.promo_id), 0) AS DECIMAL(17,2)) AS discount_amount,
       CAST(COALESCE(m.v, 0) AS DECIMAL(17,2)) AS revenue
FROM ids i
LEFT JOIN (SELECT promo_id, COUNT(*) AS n, COUNT(DISTINCT receipt_id) AS r, COUNT(DISTINCT store_code) AS s
           FROM coupons GROUP BY ALL) c ON c.promo_id IS NOT DISTINCT FROM i.promo_id
LEFT JOIN (SELECT promo_id, SUM(v) AS v FROM (SELECT DISTINCT promo_id, receipt_id FROM coupons) JOIN v USING (receipt_id)
           GROUP BY ALL) m ON m.promo_id IS NOT DISTINCT FROM i.promo_id"""


def _missing_sql(table: str, column: str, dictionary: str, key: str) -> str:
    code = f"trim({column}, ' ')" if column == "product" else f"CAST({column} AS VARCHAR)"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {code} AS code, COUNT(*) AS rows FROM {table} "
            f"WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {dictionary} d WHERE d.{key} = {code.replace(column, f'{table}.{column}')}) GROUP BY ALL")


UNMATCHED_CODES_SQL = "\nUNION ALL ".join(
    _missing_sql(table, column, *known) for known, columns in {
        ("region_names", "region"): [("pos_sales", "region"), ("plans", "region"), ("prices", "region")],
        ("channels", "distr_chan"): [("pos_sales", "distr_chan"), ("plans", "distr_chan"), ("prices", "distr_chan")],
        ("products", "material"): [("pos_sales", "material"), ("prices", "material"), ("receipt_lines", "material"),
                                   ("bill_items", "material"), ("coupons", "product"), ("promos", "product")],
        ("products", "matdirec"): [("plans", "matdirec")],
        ("shops", "store_code"): [("receipt_lines", "store"), ("coupons", "store_code"), ("traffic_frames", "plant")],
        ("promos", "promo_id"): [("coupons", "promo_id")],
    }.items() for table, column in columns)
