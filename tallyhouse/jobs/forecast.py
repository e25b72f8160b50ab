"""Sales forecast jobs over a folder of raw feeds: ``job(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.config import checkpointed
from tallyhouse.functions import month_bounds
from tallyhouse.plans import forecast, planning
from tallyhouse.tables import Feeds

DEFAULT_MONTH = "2021-07"

log = logging.getLogger(__name__)


def _forecast(spark: SparkSession, source_dir: str, month: str) -> DataFrame:
    f = Feeds(spark, source_dir)
    sales = f.pos_sales.where(F.col("date") < F.lit(month_bounds(month)[1]))
    daily = checkpointed(planning.actual_daily(sales, f.products, None))
    return checkpointed(forecast.sales_forecast(daily, month))


def sales_forecast(spark: SparkSession, source_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Proposed daily quantities of a month, learned from the sales before it, beside the actual ones.

    Logs the forecast's errors next to those of a constant forecast.
    """
    rows = _forecast(spark, source_dir, month)
    for error in forecast.forecast_errors(rows).collect():
        log.info("%s error of %s: %.1f, of a constant forecast: %.1f", error.measure, month, error.forecast_error, error.constant_error)
    return rows.drop("constant_quantity")


def sales_forecast_errors(spark: SparkSession, source_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """How far the forecast of a month missed, next to a constant forecast."""
    return forecast.forecast_errors(_forecast(spark, source_dir, month))


# What the forecast is compared with: every series' days of 2021-07 and the quantities sold.
ACTUAL_QUANTITIES_SQL = """
WITH s AS (SELECT s.date, s.region, p.matdirec, s.distr_chan, s.quantity FROM pos_sales s
           LEFT JOIN (SELECT material, MIN(matdirec) AS matdirec FROM products GROUP BY ALL) p ON p.material = s.material),
k AS (SELECT DISTINCT region, matdirec, distr_chan FROM s WHERE date < DATE '2021-07-01'),
d AS (SELECT CAST(UNNEST(generate_series(DATE '2021-07-01', DATE '2021-07-31', INTERVAL 1 DAY)) AS DATE) AS date)
SELECT d.date, k.region, k.matdirec, k.distr_chan, CAST(COALESCE(SUM(s.quantity), 0) AS BIGINT) AS actual_quantity
FROM k CROSS JOIN d LEFT JOIN s ON s.date = d.date AND s.region IS NOT DISTINCT FROM k.region
  AND s.matdirec IS NOT DISTINCT FROM k.matdirec AND s.distr_chan IS NOT DISTINCT FROM k.distr_chan
GROUP BY ALL"""
