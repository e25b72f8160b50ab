"""The reports as named SQL views over a warehouse's tables.

Tables and views lie in the warehouse's catalog database, so every job and SQL user of that
catalog can query them by name. Views name tables, not files, and show later loads by themselves.
"""

from __future__ import annotations

from tallyhouse.warehouse.store import Warehouse

_STORE_NAMES = "(SELECT store_code, min(store_name) AS store_name FROM {stores} GROUP BY store_code)"
_VISITS = "(SELECT plant, date, sum(quantity) AS visitors FROM {traffic} GROUP BY plant, date)"
_LABELS = """{plan_fact} m LEFT JOIN {region} r ON r.region = m.region_code
LEFT JOIN {channel} c ON c.distr_chan = m.distr_chan LEFT JOIN {product} p ON p.material = m.top_material_code"""


def percent_sql(part: str, whole: str) -> str:
    """``100 * part / whole`` to two places, exact, halves away from zero; NULL when ``whole`` is 0."""
    hundredths = f"((20000 * abs({part}) + abs({whole})) DIV nullif(2 * abs({whole}), 0))"
    return f"CAST(CASE WHEN ({part} < 0) = ({whole} < 0) THEN 1 ELSE -1 END * CAST({hundredths} AS DECIMAL(17,0)) * 0.01BD AS DECIMAL(17,2))"


def _days(day: str, first: int, last: int) -> str:
    """The days of the months ``first`` to ``last``, stated on the column so that the scan skips the rest."""
    after = last + 1 if last % 100 < 12 else last + 89
    return f"{day} >= DATE '{first // 100}-{first % 100:02d}-01' AND {day} < DATE '{after // 100}-{after % 100:02d}-01'"


def report_views(plan_month: int, first: int, last: int) -> dict[str, str]:
    """Name to SQL: the plan report of one month, the other reports from ``first`` to ``last`` (``YYYYMM``).

    Tables stand in braces, to be replaced by their names.
    """
    month = lambda day: f"(year({day}) * 100 + month({day}))"
    return {
        "v_plan_fact": f"""
SELECT region_code, region_name, matdirec, distr_chan, channel_name, plan_quantity, fact_quantity,
       {percent_sql('fact_quantity', 'plan_quantity')} AS percent_complete,
       top_material_code, top_material_brand, top_material_name, top_material_price
FROM (SELECT m.region_code, r.txt AS region_name, m.matdirec, m.distr_chan, c.txtsh AS channel_name,
             sum(m.plan_quantity) AS plan_quantity, sum(m.fact_quantity) AS fact_quantity, m.top_material_code,
             p.brand AS top_material_brand, p.txt AS top_material_name, q.price AS top_material_price
      FROM {_LABELS} LEFT JOIN {{price}} q ON q.material = m.top_material_code AND q.region = m.region_code
      WHERE {_days('m.date', plan_month, plan_month)}
      GROUP BY m.region_code, r.txt, m.matdirec, m.distr_chan, c.txtsh, m.top_material_code, p.brand, p.txt, q.price)""",
        "v_plan_fact_dashboard": f"""
SELECT m.date, {month('m.date')} AS month, m.region_code, coalesce(r.txt, '') AS region_name, coalesce(m.matdirec, '') AS matdirec,
       m.distr_chan, coalesce(c.txtsh, '') AS channel_name, m.plan_quantity, m.fact_quantity, m.percent_complete,
       coalesce(m.top_material_code, '') AS top_material_code, coalesce(p.txt, '') AS top_material_name
FROM {_LABELS} WHERE {_days('m.date', first, last)}""",
        "v_finance_daily": f"""
SELECT l.date, {month('l.date')} AS month, l.store_code, coalesce(s.store_name, '') AS store_name, checks_count, items_sold, revenue, tax_amount,
       CAST(coalesce(discount, 0) AS DECIMAL(17,2)) AS discount_amount,
       CAST(revenue - coalesce(discount, 0) AS DECIMAL(17,2)) AS revenue_after_discounts, coalesce(visitors, 0) AS traffic_count
FROM (SELECT day AS date, store AS store_code, count(DISTINCT billnum) AS checks_count, sum(qty) AS items_sold,
             CAST(sum(netval_with_vat) AS DECIMAL(17,2)) AS revenue, CAST(sum(tax) AS DECIMAL(17,2)) AS tax_amount
      FROM {{receipts}} WHERE month BETWEEN {first} AND {last} GROUP BY day, store) l
LEFT JOIN (SELECT coupon_date, store_code, sum(used * value) AS discount
           FROM (SELECT coupon_date, store_code, promo_id, count(*) AS used FROM {{coupons}} GROUP BY coupon_date, store_code, promo_id)
           JOIN (SELECT promo_id, sum(discount_value) AS value FROM {{promos}} GROUP BY promo_id) USING (promo_id)
           GROUP BY coupon_date, store_code) d ON d.coupon_date = l.date AND d.store_code = l.store_code
LEFT JOIN {_VISITS} t ON t.date = l.date AND t.plant = l.store_code
LEFT JOIN {_STORE_NAMES} s ON s.store_code = l.store_code""",
        "v_shop_daily": f"""
SELECT l.date, l.month, l.store_code, coalesce(s.store_name, '') AS store_name, checks_count, items_sold, revenue, coalesce(visitors, 0) AS traffic_count
FROM (SELECT day AS date, month, store AS store_code, count(DISTINCT billnum) AS checks_count, sum(qty) AS items_sold,
             CAST(sum(netval_with_vat) AS DECIMAL(17,2)) AS revenue
      FROM {{receipts}} WHERE month BETWEEN {first} AND {last} GROUP BY day, month, store) l
LEFT JOIN {_VISITS} t ON t.date = l.date AND t.plant = l.store_code
LEFT JOIN {_STORE_NAMES} s ON s.store_code = l.store_code""",
    }


def define_views(wh: Warehouse, plan_month: int, first: int, last: int, receipts: str = "receipts") -> None:
    """Defines the report views in the warehouse's database; the tables they name must exist, empty ones too."""
    tables = ("plan_fact", "coupons", "traffic", "promos", "stores", "region", "channel", "product", "price")
    names = {table: wh.name(table) for table in tables} | {"receipts": wh.name(receipts)}
    for view, sql in report_views(plan_month, first, last).items():
        wh.spark.sql(f"CREATE OR REPLACE VIEW {wh.name(view)} AS {sql.format(**names)}")
