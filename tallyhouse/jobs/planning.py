"""Planning jobs over a folder of raw feeds: ``job(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import checkpointed
from tallyhouse.functions import in_months, months_between
from tallyhouse.jobs.sql_helpers import dec_sql, ratio_sql
from tallyhouse.operators.lookups import lookup
from tallyhouse.plans import planning
from tallyhouse.tables import Feeds

# Months the warehouse run builds marts for, and the whole sales calendar.
REPORT_MONTHS = ["2021-01", "2021-02"]
SALES_MONTHS = months_between("2021-01", "2021-07")
# Month used by the single-month reports when none is given.
DEFAULT_MONTH = "2021-01"


def plan_fact_rows(spark: SparkSession, source_dir: str, months: list[str] | None = None) -> DataFrame:
    """The plan-fact mart rows of the months (default: the report months), not stored."""
    f = Feeds(spark, source_dir)
    return planning.plan_fact(f.pos_sales, f.plans, f.products, months or REPORT_MONTHS)


def agg_actual_daily(spark: SparkSession, source_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Sold quantity of one month per date, region, product direction and channel."""
    f = Feeds(spark, source_dir)
    return planning.actual_daily(f.pos_sales, f.products, [month]).select(
        "date", "region", "matdirec", "distr_chan", "fact_quantity")


def agg_plan_daily(spark: SparkSession, source_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Planned quantity of one month per date, region, product direction and channel."""
    f = Feeds(spark, source_dir)
    return planning.plan_daily(f.plans, [month])


def top_product_per_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best-selling product per region and month over the whole sales history."""
    f = Feeds(spark, source_dir)
    return planning.top_product_per_region(f.pos_sales).select("month", "region", "material", "quantity")


def join_sales_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales line with its product direction (NULL for unknown products)."""
    f = Feeds(spark, source_dir)
    return planning.sales_with_direction(f.pos_sales, f.products).select(
        "check_nm", "check_pos", "material", "matdirec")


def union_monthly_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly marts of 2021-01 and 2021-02 stacked, each with its own best sellers."""
    return plan_fact_rows(spark, source_dir, REPORT_MONTHS)


def _report_inputs(spark, source_dir, month):
    f = Feeds(spark, source_dir)
    # The reports read the mart several times; it is small next to the sales behind it.
    return checkpointed(planning.plan_fact(f.pos_sales, f.plans, f.products, [month])), f


def plan_fact_daily(spark: SparkSession, source_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Daily plan-fact rows of one month with labels and the best seller's price."""
    mart, f = _report_inputs(spark, source_dir, month)
    return planning.plan_fact_daily(mart, f.region_names, f.channels, f.products, f.prices)


def plan_fact_monthly(spark: SparkSession, source_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Monthly plan-fact totals with labels and price, keeping the cross-channel price fan-out."""
    mart, f = _report_inputs(spark, source_dir, month)
    return planning.plan_fact_monthly(mart, f.region_names, f.channels, f.products, f.prices)


def plan_fact_monthly_by_channel(spark: SparkSession, source_dir: str,
                                 month: str = DEFAULT_MONTH) -> DataFrame:
    """Monthly plan-fact totals whose best-seller price also matches the channel."""
    mart, f = _report_inputs(spark, source_dir, month)
    return planning.plan_fact_monthly(mart, f.region_names, f.channels, f.products, f.prices,
                                      by_channel=True)


def plan_fact_dashboard_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard rows of the report months with month key and names ('' when missing)."""
    f = Feeds(spark, source_dir)
    mart = planning.plan_fact(f.pos_sales, f.plans, f.products, REPORT_MONTHS)
    return planning.plan_fact_dashboard(mart, f.region_names, f.channels, f.products)


def plan_fact_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan against actual per month, region and product direction over every month sold or planned in."""
    f = Feeds(spark, source_dir)
    return planning.plan_fact_by_direction(planning.plan_fact(f.pos_sales, f.plans, f.products))


def dictionary_lookup_composite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sales line's price by product, region and channel; a miss gives 0.00."""
    f = Feeds(spark, source_dir)
    prices = f.prices.select("material", "region", "distr_chan",
                             F.trim("price").cast("decimal(10,2)").alias("price"))
    out = lookup(f.pos_sales, prices,
                 {"material": "material", "region": "region", "distr_chan": "distr_chan"},
                 {"price": "price"}, default=0)
    return out.select("check_nm", "check_pos", F.col("price").cast("decimal(10,2)").alias("price"))


def check_partition_bounds(spark: SparkSession, source_dir: str, month: str = "2021-03") -> DataFrame:
    """Rows of the sales feed inside, outside and without a date for one month."""
    f = Feeds(spark, source_dir)
    inside = in_months("date", [month])
    return f.pos_sales.agg(
        F.count_if(inside).alias("rows_in"),
        F.count_if(F.col("date").isNotNull() & ~inside).alias("rows_outside"),
        F.count_if(F.col("date").isNull()).alias("rows_null"),
    ).select(F.lit(month).alias("month"), "rows_in", "rows_outside", "rows_null")


# --- DuckDB reference queries -------------------------------------------------

def _month_filter(c: str, months: list[str]) -> str:
    parts = [f"strftime({c}, '%Y-%m') = '{m}'" for m in months]
    return "(" + " OR ".join(parts) + ")"


def _mart_sql(months: list[str] | None = None) -> str:
    """The mart of some months, or of all dated rows."""
    cond = _month_filter("date", months) if months else "date IS NOT NULL"
    return f"""
WITH s AS (SELECT s.*, p.matdirec FROM pos_sales s LEFT JOIN products p ON s.material = p.material
           WHERE {_month_filter('s.date', months) if months else 's.date IS NOT NULL'}),
a AS (SELECT date, region, matdirec, distr_chan, SUM(quantity) AS q FROM s GROUP BY ALL),
pl AS (SELECT date, region, matdirec, distr_chan, SUM(quantity) AS q FROM plans WHERE {cond} GROUP BY ALL),
tot AS (SELECT strftime(date, '%Y-%m') AS m, region, material, SUM(quantity) AS q FROM s GROUP BY ALL),
top AS (SELECT m, region, material FROM (
          SELECT *, row_number() OVER (PARTITION BY m, region
                                       ORDER BY q DESC NULLS FIRST, material ASC NULLS LAST) AS rn
          FROM tot) WHERE rn = 1),
j AS (SELECT COALESCE(a.date, pl.date) AS date, COALESCE(a.region, pl.region) AS region,
             COALESCE(a.matdirec, pl.matdirec) AS matdirec, COALESCE(a.distr_chan, pl.distr_chan) AS distr_chan,
             CAST(COALESCE(pl.q, 0) AS BIGINT) AS plan_quantity, CAST(COALESCE(a.q, 0) AS BIGINT) AS fact_quantity
      FROM a FULL JOIN pl ON a.date = pl.date AND a.region = pl.region AND a.matdirec = pl.matdirec
                         AND a.distr_chan = pl.distr_chan)
SELECT j.date, j.region AS region_code, j.matdirec, j.distr_chan, plan_quantity, fact_quantity,
       COALESCE({ratio_sql('100 * fact_quantity', 'plan_quantity')}, 0) AS percent_complete,
       top.material AS top_material_code
FROM j LEFT JOIN top ON top.m = strftime(j.date, '%Y-%m') AND top.region = j.region"""


PLAN_FACT_SQL = _mart_sql(REPORT_MONTHS)
PLAN_FACT_ALL_MONTHS_SQL = _mart_sql(SALES_MONTHS)

AGG_ACTUAL_DAILY_SQL = """
SELECT s.date, s.region, p.matdirec, s.distr_chan, CAST(SUM(s.quantity) AS BIGINT) AS fact_quantity
FROM pos_sales s LEFT JOIN products p ON s.material = p.material
WHERE strftime(s.date, '%Y-%m') = '2021-01' GROUP BY ALL"""

AGG_PLAN_DAILY_SQL = """
SELECT date, region, matdirec, distr_chan, CAST(SUM(quantity) AS BIGINT) AS plan_quantity
FROM plans WHERE strftime(date, '%Y-%m') = '2021-01' GROUP BY ALL"""

TOP_PRODUCT_PER_REGION_SQL = """
WITH tot AS (SELECT strftime(date, '%Y-%m') AS month, region, material, CAST(SUM(quantity) AS BIGINT) AS quantity
             FROM pos_sales WHERE date IS NOT NULL GROUP BY ALL)
SELECT month, region, material, quantity FROM (
  SELECT *, row_number() OVER (PARTITION BY month, region
                               ORDER BY quantity DESC NULLS FIRST, material ASC NULLS LAST) AS rn FROM tot)
WHERE rn = 1"""

JOIN_SALES_PRODUCT_SQL = """
SELECT s.check_nm, s.check_pos, s.material, p.matdirec
FROM pos_sales s LEFT JOIN (SELECT material, MIN(matdirec) AS matdirec FROM products GROUP BY material) p
  ON s.material = p.material"""


def _labelled_sql(month: str, by_channel: bool, monthly: bool) -> str:
    mart = _mart_sql([month])
    price_on = "pr.material = m.top_material_code AND pr.region = m.region_code"
    if by_channel:
        price_on += " AND pr.distr_chan = m.distr_chan"
    body = f"""
WITH m AS ({mart}),
rn AS (SELECT region, MIN(txt) AS txt FROM region_names GROUP BY region),
ch AS (SELECT distr_chan, MIN(txtsh) AS txtsh FROM channels GROUP BY distr_chan),
pd AS (SELECT material, MIN(brand) AS brand, MIN(txt) AS txt FROM products GROUP BY material),
l AS (SELECT m.*, rn.txt AS region_name, ch.txtsh AS channel_name, pd.brand AS top_material_brand,
             pd.txt AS top_material_name, {dec_sql('pr.price', 10, 2)} AS top_material_price
      FROM m LEFT JOIN rn ON rn.region = m.region_code LEFT JOIN ch ON ch.distr_chan = m.distr_chan
             LEFT JOIN pd ON pd.material = m.top_material_code
             LEFT JOIN prices pr ON {price_on})"""
    if not monthly:
        return body + """
SELECT date, region_code, region_name, matdirec, distr_chan, channel_name, plan_quantity, fact_quantity,
       percent_complete, top_material_code, top_material_brand, top_material_name, top_material_price FROM l"""
    return body + f"""
SELECT region_code, region_name, matdirec, distr_chan, channel_name,
       CAST(SUM(plan_quantity) AS BIGINT) AS plan_quantity, CAST(SUM(fact_quantity) AS BIGINT) AS fact_quantity,
       {ratio_sql('100 * SUM(fact_quantity)', 'SUM(plan_quantity)')} AS percent_complete,
       top_material_code, top_material_brand, top_material_name, top_material_price
FROM l GROUP BY region_code, region_name, matdirec, distr_chan, channel_name, top_material_code,
                top_material_brand, top_material_name, top_material_price"""


PLAN_FACT_DAILY_SQL = _labelled_sql(DEFAULT_MONTH, False, False)
PLAN_FACT_MONTHLY_SQL = _labelled_sql(DEFAULT_MONTH, False, True)
PLAN_FACT_LAST_MONTH_SQL = _labelled_sql(REPORT_MONTHS[-1], False, True)
PLAN_FACT_MONTHLY_BY_CHANNEL_SQL = _labelled_sql(DEFAULT_MONTH, True, True)

PLAN_FACT_DASHBOARD_SQL = f"""
WITH m AS ({_mart_sql(REPORT_MONTHS)}),
rn AS (SELECT region, MIN(txt) AS txt FROM region_names GROUP BY region),
ch AS (SELECT distr_chan, MIN(txtsh) AS txtsh FROM channels GROUP BY distr_chan),
pd AS (SELECT material, MIN(txt) AS txt FROM products GROUP BY material)
SELECT m.date, CAST(year(m.date) * 100 + month(m.date) AS INTEGER) AS month, m.region_code,
       COALESCE(rn.txt, '') AS region_name, COALESCE(m.matdirec, '') AS matdirec, m.distr_chan,
       COALESCE(ch.txtsh, '') AS channel_name, plan_quantity, fact_quantity, percent_complete,
       COALESCE(m.top_material_code, '') AS top_material_code, COALESCE(pd.txt, '') AS top_material_name
FROM m LEFT JOIN rn ON rn.region = m.region_code LEFT JOIN ch ON ch.distr_chan = m.distr_chan
       LEFT JOIN pd ON pd.material = m.top_material_code"""

DICTIONARY_LOOKUP_COMPOSITE_SQL = f"""
WITH p AS (SELECT material, region, distr_chan, MIN({dec_sql('price', 10, 2)}) AS price
           FROM prices GROUP BY ALL)
SELECT s.check_nm, s.check_pos, CAST(COALESCE(p.price, 0) AS DECIMAL(10,2)) AS price
FROM pos_sales s LEFT JOIN p ON s.material = p.material AND s.region = p.region AND s.distr_chan = p.distr_chan"""

CHECK_PARTITION_BOUNDS_SQL = """
SELECT '2021-03' AS month,
       CAST(COUNT(*) FILTER (WHERE strftime(date, '%Y-%m') = '2021-03') AS BIGINT) AS rows_in,
       CAST(COUNT(*) FILTER (WHERE date IS NOT NULL AND strftime(date, '%Y-%m') <> '2021-03') AS BIGINT) AS rows_outside,
       CAST(COUNT(*) FILTER (WHERE date IS NULL) AS BIGINT) AS rows_null
FROM pos_sales"""

PLAN_FACT_REGION_MONTH_SQL = f"""
WITH m AS ({_mart_sql()})
SELECT CAST(year(date) * 100 + month(date) AS INTEGER) AS month, region_code, matdirec,
       CAST(SUM(plan_quantity) AS BIGINT) AS plan_quantity, CAST(SUM(fact_quantity) AS BIGINT) AS fact_quantity,
       {ratio_sql('100 * SUM(fact_quantity)', 'SUM(plan_quantity)')} AS percent_complete
FROM m GROUP BY ALL"""
