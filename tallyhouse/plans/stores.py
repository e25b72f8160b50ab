"""Stores star: receipts, coupon discounts and visitor counts per store and day.

Every report aggregates each fact on its own first and joins the small aggregates
afterwards (receipt lines never meet coupons or traffic row by row):

* receipts per (day, store): distinct receipts, items, gross revenue, tax. Spark
  plans the distinct count as a two-level aggregate keyed first by receipt number, so
  a store holding a large share of the lines is still spread over many tasks;
* coupon discounts per (day, store): coupons are counted per promotion before the
  promotion values are attached, so the join sees one row per (day, store, promo);
* visitors per (day, store).

Store names come from a fixed-size dictionary and are broadcast.

The reports read raw feeds (days as numbers or dotted text) and the warehouse's typed
facts alike; a period is always stated on the stored column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.config import checkpointed
from tallyhouse.functions import (
    cents,
    day_as_date,
    dotted_to_date,
    month_bounds,
    month_key,
    ratio_2dp,
    text_to_decimal,
    yyyymmdd_to_date,
    zero_fill,
)
from tallyhouse.operators.lookups import lookup

def _zero_money():
    return F.lit(0).cast("decimal(17,2)")


def _stored_month_between(lines: DataFrame, first: int | None, last: int | None) -> DataFrame:
    if first is None:
        return lines
    return lines.where(F.col("month").between(first, last))


def receipts_daily(lines: DataFrame, first: int | None = None, last: int | None = None,
                   by_stored_month: bool = False, with_tax: bool = True) -> DataFrame:
    """Receipts, items, gross revenue (and tax) per (date, [stored month,] store_code).

    ``first``/``last`` restrict the stored ``YYYYMM`` month. NULL day or store forms
    its own group; repeated lines count each time. Lines are grouped on the stored
    ``YYYYMMDD`` number, which is turned into a date once per group.
    """
    lines = _stored_month_between(lines, first, last)
    keys = ["day"] + (["month"] if by_stored_month else []) + [F.col("store").alias("store_code")]
    aggs = [
        F.count_distinct("billnum").alias("checks_count"),
        F.sum("qty").cast("bigint").alias("items_sold"),
        F.sum("netval_with_vat").cast("decimal(17,2)").alias("revenue"),
    ]
    if with_tax:
        aggs.append(F.sum(text_to_decimal("tax", 17, 2)).cast("decimal(17,2)").alias("tax_amount"))
    out = lines.groupBy(*keys).agg(*aggs)
    return out.select(day_as_date(out, "day").alias("date"), *[c for c in out.columns if c != "day"])


def approx_receipts_daily(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """As :func:`receipts_daily`, with the distinct receipts estimated by an HLL sketch.

    Exact items and revenue. The DataSketches HLL sketch keeps an exact list of hashed
    receipt numbers while a group is small, so small store-days are counted exactly;
    large ones are estimated (relative error about 0.8% at ``lg_config_k`` 14). One
    sketch per group is merged map-side, so receipt numbers are never shuffled; the
    estimate is rounded and never below 1.
    """
    return (lines.groupBy(yyyymmdd_to_date("day").alias("date"), F.col("store").alias("store_code"))
            .agg(F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("billnum", lg_config_k)), F.lit(1))
                 .cast("bigint").alias("checks_count"),
                 F.sum("qty").cast("bigint").alias("items_sold"),
                 F.sum("netval_with_vat").cast("decimal(17,2)").alias("revenue")))


def promo_values(promos: DataFrame) -> DataFrame:
    """Total discount per promotion id; a duplicated id adds all its values."""
    return (promos.groupBy("promo_id")
            .agg(F.sum(text_to_decimal("discount_value", 15, 2)).alias("promo_discount")))


def coupon_discounts(coupons: DataFrame, promos: DataFrame, keys: list,
                     date_from=None, date_to=None, with_items: bool = False) -> DataFrame:
    """Coupon discounts summed per ``keys`` (expressions over ``date`` and ``store_code``).

    A coupon adds the value of every promotion row with its exact id. With
    ``with_items`` unmatched coupons are kept (adding 0) and counted in
    ``promo_items_count``; otherwise only groups with a known discount remain.
    """
    if date_from is not None:
        # Stated on the stored column so that the scan skips other days.
        days = [date_from, date_to - dt.timedelta(days=1)]
        if not isinstance(coupons.schema["coupon_date"].dataType, T.DateType):
            days = [_yyyymmdd(day) for day in days]
        coupons = coupons.where(F.col("coupon_date").between(*days))
    c = coupons.select("store_code", "promo_id", day_as_date(coupons, "coupon_date").alias("date"))
    counted = c.groupBy(*keys, "promo_id").agg(F.count(F.lit(1)).alias("__n"))
    valued = counted.join(promo_values(promos), "promo_id", "left" if with_items else "inner")
    if not with_items:
        valued = valued.where(F.col("promo_discount").isNotNull())
    group_cols = [c for c in valued.columns if c not in ("promo_id", "__n", "promo_discount")]
    aggs = [F.sum(F.col("__n") * F.col("promo_discount")).cast("decimal(17,2)").alias("discount_amount")]
    if with_items:
        aggs.append(F.sum("__n").cast("bigint").alias("promo_items_count"))
    return valued.groupBy(*group_cols).agg(*aggs)


def _yyyymmdd(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def daily_discounts(coupons: DataFrame, promos: DataFrame) -> DataFrame:
    """Total coupon discount per (date, store_code); coupons without a value drop out."""
    d = coupon_discounts(coupons, promos, ["date", "store_code"])
    return d.select("date", "store_code", F.col("discount_amount").alias("daily_discounts"))


def _visits(traffic: DataFrame) -> DataFrame:
    typed = isinstance(traffic.schema["date"].dataType, T.DateType)
    date = F.col("date") if typed else dotted_to_date("date").alias("date")
    return traffic.select(F.col("plant").alias("store_code"), date, "quantity")


def daily_traffic(traffic: DataFrame, date_from=None, date_to=None) -> DataFrame:
    """Visitors per (store_code, date); NULL when every reading of the day is NULL."""
    t = _visits(traffic)
    if date_from is not None:
        t = t.where((F.col("date") >= F.lit(date_from)) & (F.col("date") < F.lit(date_to)))
    return t.groupBy("store_code", "date").agg(F.sum("quantity").cast("bigint").alias("traffic_count"))


def with_store_names(df: DataFrame, shops: DataFrame) -> DataFrame:
    """Adds ``store_name``: the smallest non-NULL name of the exact code, else ``''``."""
    return lookup(df, shops, {"store_code": "store_code"}, {"store_name": "store_name"},
                  default="", fixed_size=True)


def _period(first: int, last: int):
    start = month_bounds(f"{first // 100:04d}-{first % 100:02d}")[0]
    end = month_bounds(f"{last // 100:04d}-{last % 100:02d}")[1]
    return start, end


def _day_span(receipts: DataFrame) -> tuple[dt.date, dt.date]:
    """First day of the receipts and the day after their last one."""
    first, last = receipts.agg(F.min("date"), F.max("date")).first()
    last = last or dt.date(1970, 1, 1)
    return first or last, last + dt.timedelta(days=1)


def finance_daily(lines: DataFrame, coupons: DataFrame, promos: DataFrame, traffic: DataFrame,
                  shops: DataFrame, first: int, last: int) -> DataFrame:
    """Daily finance per store for stored months ``first``..``last`` (``YYYYMM``).

    Receipts drive the rows; discounts and visitors of the same store and day are
    added (0 when none), and revenue after discounts may be negative.
    """
    # The per-day receipts are small; computing them once gives the exact span of days
    # to read coupons and visitors for, so neither is scanned over its whole history.
    receipts = checkpointed(receipts_daily(lines, first, last))
    lo, end = _day_span(receipts)
    disc = coupon_discounts(coupons, promos, ["date", "store_code"], lo, end)
    visits = daily_traffic(traffic, lo, end)
    out = (receipts.join(disc, ["date", "store_code"], "left")
           .join(visits, ["store_code", "date"], "left"))
    out = with_store_names(out, shops)
    discount = zero_fill("discount_amount", _zero_money()).cast("decimal(17,2)")
    return out.select(
        "date",
        month_key("date").alias("month"),
        "store_code", "store_name", "checks_count", "items_sold", "revenue", "tax_amount",
        discount.alias("discount_amount"),
        (F.col("revenue") - discount).cast("decimal(17,2)").alias("revenue_after_discounts"),
        zero_fill("traffic_count").cast("bigint").alias("traffic_count"),
    )


def shop_daily(lines: DataFrame, traffic: DataFrame, shops: DataFrame, first: int, last: int) -> DataFrame:
    """Daily store activity grouped by the stored month, for stored months ``first``..``last``."""
    receipts = checkpointed(receipts_daily(lines, first, last, by_stored_month=True, with_tax=False))
    out = receipts.join(daily_traffic(traffic, *_day_span(receipts)), ["store_code", "date"], "left")
    out = with_store_names(out, shops)
    return out.select("date", "month", "store_code", "store_name", "checks_count", "items_sold",
                      "revenue", zero_fill("traffic_count").cast("bigint").alias("traffic_count"))


def sort_report(df: DataFrame, columns: list[str]) -> DataFrame:
    """Ascending order on the columns with NULLs after every value."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in columns])


METRIC_COLUMNS = ["store_code", "store_name", "revenue", "discount_amount", "revenue_after_discount",
                  "items_sold", "checks_count", "traffic_count", "promo_items_count",
                  "discount_share_pct", "avg_items_per_check", "conversion_rate_pct",
                  "avg_check_amount", "revenue_per_visitor"]


def _metrics(lines: DataFrame, coupons: DataFrame, promos: DataFrame, traffic: DataFrame,
             shops: DataFrame, per_month: bool, start=None, end=None) -> DataFrame:
    r_keys = ([F.col("month")] if per_month else []) + [F.col("store").alias("store_code")]
    receipts = lines.groupBy(*r_keys).agg(
        F.sum("netval_with_vat").cast("decimal(17,2)").alias("revenue"),
        F.sum("qty").cast("bigint").alias("items_sold"),
        F.count_distinct("billnum").alias("checks_count"),
    )
    keys = (["month"] if per_month else []) + ["store_code"]
    c_keys = ([month_key("date").alias("month")] if per_month else []) + ["store_code"]
    disc = coupon_discounts(coupons, promos, c_keys, start, end, with_items=True)
    t = _visits(traffic)
    if start is not None:
        t = t.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)))
    visits = t.groupBy(*c_keys).agg(F.sum("quantity").cast("bigint").alias("traffic_count"))
    out = receipts.join(disc, keys, "left").join(visits, keys, "left")
    out = with_store_names(out, shops)
    discount = zero_fill("discount_amount", _zero_money()).cast("decimal(17,2)")
    items, checks = F.col("items_sold"), F.col("checks_count")
    visitors = zero_fill("traffic_count").cast("bigint")
    promo_items = zero_fill("promo_items_count").cast("bigint")
    zero = F.lit(0).cast("decimal(17,2)")
    return out.select(
        *([F.col("month")] if per_month else []),
        "store_code", "store_name", "revenue",
        discount.alias("discount_amount"),
        (F.col("revenue") - discount).cast("decimal(17,2)").alias("revenue_after_discount"),
        "items_sold", "checks_count",
        visitors.alias("traffic_count"),
        promo_items.alias("promo_items_count"),
        F.coalesce(ratio_2dp(promo_items * 100, items), zero).alias("discount_share_pct"),
        F.coalesce(ratio_2dp(items, checks), zero).alias("avg_items_per_check"),
        F.coalesce(ratio_2dp(checks * 100, visitors), zero).alias("conversion_rate_pct"),
        F.coalesce(ratio_2dp(cents("revenue"), checks * 100), zero).alias("avg_check_amount"),
        F.coalesce(ratio_2dp(cents("revenue"), visitors * 100), zero).alias("revenue_per_visitor"),
    )


def shop_metrics(lines: DataFrame, coupons: DataFrame, promos: DataFrame, traffic: DataFrame,
                 shops: DataFrame, first: int, last: int) -> DataFrame:
    """Twelve measures per store over stored months ``first``..``last`` (``YYYYMM``).

    Receipts of those stored months, coupons and visitors dated in the calendar
    period are each summed per store before they meet; one row per store with
    receipts. Ratios are exact to two places and 0 when the divisor is 0.
    """
    start, end = _period(first, last)
    return _metrics(_stored_month_between(lines, first, last), coupons, promos, traffic, shops,
                    per_month=False, start=start, end=end)


def shop_metrics_monthly(lines: DataFrame, coupons: DataFrame, promos: DataFrame, traffic: DataFrame,
                         shops: DataFrame) -> DataFrame:
    """Store metrics for every stored receipt month, each month on its own.

    Coupons and visitors are bucketed by the calendar month of their date and meet
    the receipts of the same stored month.
    """
    return _metrics(lines.where(F.col("month").isNotNull()), coupons, promos, traffic, shops,
                    per_month=True)


def bill_reconciliation(lines: DataFrame, bill_items: DataFrame) -> DataFrame:
    """Compares the two till systems receipt by receipt.

    Per receipt number found in either system: lines and net amount in each, and a
    status — 'only_receipts', 'only_bills', 'lines_differ', 'amount_differs' or
    'matched'. Both sides are summed per receipt first; being hashed on the receipt
    number they meet in a co-partitioned full outer join.
    """
    a = lines.groupBy("billnum").agg(F.count(F.lit(1)).alias("receipt_lines"),
                                     F.sum(text_to_decimal("netval", 17, 2)).cast("decimal(17,2)")
                                     .alias("receipt_netval"))
    b = bill_items.groupBy("billnum").agg(F.count(F.lit(1)).alias("bill_lines"),
                                          F.sum("netval").cast("decimal(17,2)").alias("bill_netval"))
    j = a.join(b, "billnum", "full")
    status = (F.when(F.col("bill_lines").isNull(), "only_receipts")
              .when(F.col("receipt_lines").isNull(), "only_bills")
              .when(F.col("receipt_lines") != F.col("bill_lines"), "lines_differ")
              .when(~F.col("receipt_netval").eqNullSafe(F.col("bill_netval")), "amount_differs")
              .otherwise("matched"))
    return j.select("billnum",
                    zero_fill("receipt_lines").cast("bigint").alias("receipt_lines"),
                    zero_fill("bill_lines").cast("bigint").alias("bill_lines"),
                    "receipt_netval", "bill_netval", status.alias("status"))


def receipt_sketches_daily(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One HLL sketch of receipt numbers per (date, store_code).

    Sketches are small and mergeable: stored once per day, they give distinct
    receipts for any period by union, without reading receipt lines again.
    """
    return (lines.groupBy(yyyymmdd_to_date("day").alias("date"), F.col("store").alias("store_code"))
            .agg(F.hll_sketch_agg("billnum", lg_config_k).alias("receipts_sketch")))


def receipts_by_month_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimated distinct receipts per (month, store_code) from daily sketches."""
    return (sketches.groupBy(month_key("date").alias("month"), "store_code")
            .agg(F.greatest(F.hll_sketch_estimate(F.hll_union_agg("receipts_sketch")), F.lit(1))
                 .cast("bigint").alias("checks_count")))
