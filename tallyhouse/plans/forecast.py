"""Daily sales forecast per region, product direction and channel, learned from earlier days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import month_bounds

HALF_LIFE_DAYS = 90  # a sale this much older counts half
WEEKDAY_PRIOR = 200.0  # units sold as expected, added to every weekday so that few sales show no pattern
SERIES = ["region", "matdirec", "distr_chan"]


def _weight(days_back: int | Column) -> float | Column:
    return 0.5 ** (days_back / HALF_LIFE_DAYS) if isinstance(days_back, int) else F.pow(F.lit(0.5), days_back / F.lit(HALF_LIFE_DAYS))


def weekday_rates(past: DataFrame, start: dt.date) -> tuple[list[float], int]:
    """Factors from a series' weighted sales to its daily sales, Sunday first, and the days of history.

    Each is one day's share of the history's weight times the strength of the weekday over all series.
    """
    sold = F.sum(F.greatest(F.coalesce("fact_quantity", F.lit(0)), F.lit(0)) * _weight(F.datediff(F.lit(start), "date")))
    by_weekday = {r.weekday: r for r in past.groupBy(F.dayofweek("date").alias("weekday"))
                  .agg(sold.alias("sold"), F.min("date").alias("first")).collect()}  # seven rows at most
    if not by_weekday:
        return [0.0] * 7, 0
    days = (start - min(r.first for r in by_weekday.values())).days
    weights = [0.0] * 7
    for back in range(1, days + 1):
        weights[(start - dt.timedelta(back)).isoweekday() % 7] += _weight(back)
    total, weight = sum(r.sold for r in by_weekday.values()), sum(weights)
    strength = [((by_weekday[i].sold if i in by_weekday else 0.0) + WEEKDAY_PRIOR) / (total * w / weight + WEEKDAY_PRIOR)
                for i, w in enumerate(weights, 1)]
    return [s / weight for s in strength], days


def sales_forecast(daily: DataFrame, month: str) -> DataFrame:
    """Forecast and actual quantity of every day of ``month`` for each series sold before it.

    ``daily(date, region, matdirec, distr_chan, fact_quantity)`` has one row per series and
    day; NULL is a value of the series' keys. ``constant_quantity`` is the series' plain
    daily mean before the month, to compare the forecast with. One shuffle by series: the
    month's few days travel with it as a map.
    """
    start, end = month_bounds(month)
    earlier, quantity = F.col("date") < F.lit(start), F.coalesce("fact_quantity", F.lit(0))
    rates, days = weekday_rates(daily.where(earlier), start)
    in_month = ~earlier & (F.col("date") < F.lit(end))
    series = daily.groupBy(*SERIES).agg(
        F.count_if(earlier).alias("days_sold"),
        F.sum(F.when(earlier, quantity * _weight(F.datediff(F.lit(start), "date")))).alias("weighted"),
        F.sum(F.when(earlier, quantity)).alias("total"),
        F.map_from_entries(F.collect_list(F.when(in_month, F.struct("date", quantity)))).alias("sold")).where("days_sold > 0")
    day = F.explode(F.sequence(F.lit(start), F.lit(end - dt.timedelta(1)))).alias("date")
    rate = F.element_at(F.array(*map(F.lit, rates)), F.dayofweek("date"))
    return series.select("*", day).select(
        "date", *SERIES, F.round(F.col("weighted") * rate, 4).alias("forecast_quantity"),
        F.coalesce(F.try_element_at("sold", F.col("date")), F.lit(0)).cast("bigint").alias("actual_quantity"),
        (F.col("total") / F.lit(float(max(days, 1)))).alias("constant_quantity"))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Errors of the forecast beside those of the constant one, a row per measure.

    ``daily_squared`` sums the squared errors of all days, ``monthly_absolute`` the
    absolute errors of each series' month.
    """
    kinds = ("forecast", "constant")
    squared = [F.sum(F.pow(F.col(f"{k}_quantity") - F.col("actual_quantity"), F.lit(2))).alias(k) for k in kinds]
    missed = [F.sum(F.col(f"{k}_quantity") - F.col("actual_quantity")).alias(k) for k in kinds]
    by_series = forecast.groupBy(*SERIES).agg(*missed)
    daily = forecast.agg(*squared).select(F.lit("daily_squared").alias("measure"), *kinds)
    monthly = by_series.agg(*(F.sum(F.abs(k)).alias(k) for k in kinds)).select(F.lit("monthly_absolute").alias("measure"), *kinds)
    return daily.union(monthly).select("measure", *(F.coalesce(k, F.lit(0.0)).alias(f"{k}_error") for k in kinds))
