"""Exact numbers of receipts over any period, from a small daily summary.

A receipt with lines on several days counts once in a period that holds them all, so daily
numbers cannot be added up. The summary therefore also keeps, for the receipts of a store and
day, the day before on which the same receipts already had lines there. In any period each
receipt then counts on its first day: where that earlier day is missing or lies before the
period. The summary grows with stores and days, not with receipts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import day_as_date

PERIODS = ("week", "month", "quarter", "year")


def receipt_days(lines: DataFrame) -> DataFrame:
    """Receipts per store, day and the receipts' previous day in that store (NULL for their first).

    Lines without a day are left out; a NULL store is a value of its own. Lines meet by store
    and receipt number, so a store with many receipts is spread over many tasks.
    """
    days = lines.where(F.col("day").isNotNull()).select("store", "billnum", "day").distinct()
    earlier = F.lag("day").over(Window.partitionBy("store", "billnum").orderBy("day"))
    counted = days.withColumn("previous", earlier).groupBy("store", "day", "previous").agg(F.count(F.lit(1)).alias("receipts"))
    return counted.select(F.col("store").alias("store_code"), day_as_date(counted, "day").alias("date"),
                          day_as_date(counted, "previous").alias("previous_date"), "receipts")


def receipts_per_period(days: DataFrame, periods: tuple[str, ...] = PERIODS) -> DataFrame:
    """Different receipts per store and calendar period, from the stored :func:`receipt_days` alone."""
    starts = F.explode(F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("date", p).alias("period_start")) for p in periods)))
    placed = days.select("*", starts.alias("in"))
    first_day = F.col("previous_date").isNull() | (F.col("previous_date") < F.col("in.period_start"))
    return (placed.where(first_day).groupBy("store_code", "in.period", "in.period_start")
            .agg(F.sum("receipts").alias("receipts")))
