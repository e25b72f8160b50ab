"""Planning star: sales against plan per day, region, product direction and channel.

Plan of the mart (``plan_fact``) for a set of months:

1. Sales of the months are summed once per (date, region, material, channel). That
   single partial-then-final aggregate feeds both the actual quantities and the best
   sellers, so Spark shuffles the sales once and reuses the exchange.
2. Actual quantities take the product's direction by a lookup and are summed per
   (date, region, direction, channel); the plan is summed at the same grain.
3. Both sides, already aggregated and hashed on the same four keys, are fully
   outer-joined. A full outer join cannot be broadcast, so aggregating first keeps it
   small.
4. The best seller per (month, region) is a ``row_number`` over the pre-aggregate;
   Spark plans it with a group limit, so only the leaders are shuffled to the window.
   The result has one row per region and month and is broadcast into the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import in_months, month_key, ratio_2dp, text_to_decimal, zero_fill
from tallyhouse.operators.lookups import lookup

MART_KEYS = ["date", "region", "matdirec", "distr_chan"]

MART_COLUMNS = ["date", "region_code", "matdirec", "distr_chan", "plan_quantity", "fact_quantity",
                "percent_complete", "top_material_code"]


def sales_with_direction(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every sales line with ``matdirec`` of its product; NULL for an unknown product.

    The product dictionary has one row per code (its load rejects duplicates).
    """
    return lookup(sales, products, {"material": "material"}, {"matdirec": "matdirec"}, unique=True)


def _dated(df: DataFrame, months: list[str] | None) -> DataFrame:
    """Rows of the months, or every row with a date."""
    return df.where(in_months("date", months) if months else F.col("date").isNotNull())


def _sales_by_material(sales: DataFrame, months: list[str] | None) -> DataFrame:
    sales = _dated(sales, months) if months else sales
    return (sales.groupBy("date", "region", "material", "distr_chan")
            .agg(F.sum("quantity").alias("quantity")))


def actual_daily(sales: DataFrame, products: DataFrame, months: list[str] | None,
                 _by_material: DataFrame | None = None) -> DataFrame:
    """Sold quantity per (date, region, matdirec, distr_chan) in the months, or on all dates."""
    by_material = _by_material if _by_material is not None else _sales_by_material(sales, months)
    with_dir = sales_with_direction(by_material, products)
    return (with_dir.groupBy(*MART_KEYS)
            .agg(F.sum("quantity").cast("bigint").alias("fact_quantity")))


def plan_daily(plans: DataFrame, months: list[str]) -> DataFrame:
    """Planned quantity per (date, region, matdirec, distr_chan) in the months."""
    return (_dated(plans, months).groupBy(*MART_KEYS)
            .agg(F.sum("quantity").cast("bigint").alias("plan_quantity")))


def top_product_per_region(sales: DataFrame, months: list[str] | None = None,
                           _by_material: DataFrame | None = None) -> DataFrame:
    """Best-selling material per (month, region): ``month`` (YYYY-MM), region, material, quantity.

    A material whose quantities are all NULL ranks first, then the largest total;
    ties go to the smallest code, a NULL material after every code.
    """
    by_material = _by_material if _by_material is not None else _sales_by_material(sales, months)
    if not months:  # a month range already leaves out undated sales
        by_material = by_material.where(F.col("date").isNotNull())
    totals = (by_material
              .groupBy(F.date_format("date", "yyyy-MM").alias("month"), "region", "material")
              .agg(F.sum("quantity").cast("bigint").alias("quantity")))
    w = Window.partitionBy("month", "region").orderBy(
        F.col("quantity").desc_nulls_first(), F.col("material").asc_nulls_last())
    return (totals.withColumn("__rank", F.row_number().over(w))
            .where(F.col("__rank") == 1).drop("__rank"))


def plan_fact(sales: DataFrame, plans: DataFrame, products: DataFrame, months: list[str] | None = None) -> DataFrame:
    """The plan-fact mart for the months (default: all), each month with its own best sellers.

    One row per (date, region, direction, channel) found in sales or plan; a missing
    side counts 0; ``percent_complete`` is exact to two places and 0 when the plan is 0.
    """
    by_material = _sales_by_material(_dated(sales, months), None)
    actual = actual_daily(sales, products, months, _by_material=by_material)
    plan = plan_daily(plans, months)
    top = (top_product_per_region(sales, months, _by_material=by_material)
           .select("month", F.col("region").alias("__top_region"),
                   F.col("material").alias("top_material_code")))
    joined = actual.join(plan, MART_KEYS, "full")
    # One row per region and month: bounded by the number of regions. The keys are
    # compared null-safely so that no NULL filter is pushed into the best-seller side,
    # which keeps its sales aggregate identical to the one above and lets Spark reuse
    # that shuffle; a NULL region still gets no best seller.
    joined = joined.withColumn("__month", F.date_format("date", "yyyy-MM"))
    joined = joined.join(
        F.broadcast(top),
        joined["__month"].eqNullSafe(top["month"]) & joined["region"].eqNullSafe(top["__top_region"]),
        "left",
    ).withColumn("top_material_code",
                 F.when(F.col("region").isNotNull(), F.col("top_material_code")))
    plan_q = zero_fill("plan_quantity").cast("bigint")
    fact_q = zero_fill("fact_quantity").cast("bigint")
    return joined.select(
        "date",
        F.col("region").alias("region_code"),
        "matdirec",
        "distr_chan",
        plan_q.alias("plan_quantity"),
        fact_q.alias("fact_quantity"),
        zero_fill(ratio_2dp(fact_q * 100, plan_q), F.lit(0).cast("decimal(17,2)"))
        .cast("decimal(17,2)").alias("percent_complete"),
        "top_material_code",
    )


def _labelled(mart: DataFrame, region_names: DataFrame, channels: DataFrame, default: str | None) -> DataFrame:
    # Region and channel dictionaries have one row per code and a fixed size.
    out = lookup(mart, region_names, {"region_code": "region"}, {"txt": "region_name"},
                 default=default, fixed_size=True, unique=True)
    out = lookup(out, channels, {"distr_chan": "distr_chan"}, {"txtsh": "channel_name"},
                 default=default, fixed_size=True, unique=True)
    return out


def _with_best_seller_price(mart: DataFrame, prices: DataFrame, by_channel: bool) -> DataFrame:
    """Joins every price row of the best seller in the row's region (and channel)."""
    keys = ["top_material_code", "region_code"] + (["distr_chan"] if by_channel else [])
    wanted = mart.where(F.col("top_material_code").isNotNull()).select(*keys).distinct()
    price_rows = prices.select(
        F.col("material").alias("top_material_code"),
        F.col("region").alias("region_code"),
        *([F.col("distr_chan")] if by_channel else []),
        text_to_decimal("price", 10, 2).alias("top_material_price"),
    )
    # The best sellers are at most one per region and month, so the wanted keys are
    # tiny; the semi-join drops every other price row before the fan-out join.
    price_rows = price_rows.join(F.broadcast(wanted), keys, "left_semi")
    return mart.join(price_rows, keys, "left")


def _with_best_seller_labels(mart: DataFrame, products: DataFrame, default: str | None,
                             brand: bool = True) -> DataFrame:
    attrs = {"brand": "top_material_brand", "txt": "top_material_name"} if brand else \
        {"txt": "top_material_name"}
    return lookup(mart, products, {"top_material_code": "material"}, attrs, default=default, unique=True)


def plan_fact_daily(mart: DataFrame, region_names: DataFrame, channels: DataFrame,
                    products: DataFrame, prices: DataFrame) -> DataFrame:
    """Daily mart rows with labels and the best seller's price, once per price row."""
    out = _labelled(mart, region_names, channels, None)
    out = _with_best_seller_labels(out, products, None)
    out = _with_best_seller_price(out, prices, by_channel=False)
    return out.select("date", "region_code", "region_name", "matdirec", "distr_chan", "channel_name",
                      "plan_quantity", "fact_quantity", "percent_complete", "top_material_code",
                      "top_material_brand", "top_material_name", "top_material_price")


def plan_fact_monthly(mart: DataFrame, region_names: DataFrame, channels: DataFrame,
                      products: DataFrame, prices: DataFrame, by_channel: bool = False) -> DataFrame:
    """Monthly totals per region, direction and channel with labels and price.

    Grouping includes the price, so a best seller with several prices in a region
    gives one row per price, and k equal price rows multiply the totals by k.
    ``by_channel`` matches the price on the channel as well. The percentage is NULL
    when the plan total is 0.
    """
    out = _labelled(mart, region_names, channels, None)
    out = _with_best_seller_labels(out, products, None)
    out = _with_best_seller_price(out, prices, by_channel=by_channel)
    groups = ["region_code", "region_name", "matdirec", "distr_chan", "channel_name",
              "top_material_code", "top_material_brand", "top_material_name", "top_material_price"]
    agg = out.groupBy(*groups).agg(F.sum("plan_quantity").cast("bigint").alias("plan_quantity"),
                                   F.sum("fact_quantity").cast("bigint").alias("fact_quantity"))
    return agg.select(
        "region_code", "region_name", "matdirec", "distr_chan", "channel_name",
        "plan_quantity", "fact_quantity",
        ratio_2dp(F.col("fact_quantity") * 100, F.col("plan_quantity")).alias("percent_complete"),
        "top_material_code", "top_material_brand", "top_material_name", "top_material_price",
    )


def plan_fact_dashboard(mart: DataFrame, region_names: DataFrame, channels: DataFrame,
                        products: DataFrame) -> DataFrame:
    """Mart rows with month key and names; missing text is shown as ``''``."""
    out = _labelled(mart, region_names, channels, "")
    out = _with_best_seller_labels(out, products, "", brand=False)
    return out.select(
        "date",
        month_key("date").alias("month"),
        "region_code", "region_name",
        F.coalesce("matdirec", F.lit("")).alias("matdirec"),
        "distr_chan", "channel_name", "plan_quantity", "fact_quantity", "percent_complete",
        F.coalesce("top_material_code", F.lit("")).alias("top_material_code"),
        "top_material_name",
    )


def plan_fact_by_direction(mart: DataFrame) -> DataFrame:
    """Monthly plan against actual per region and product direction, all channels together.

    Plans are set per direction; this is the view at which they are reviewed. The
    percentage is exact to two places and NULL when the plan total is 0.
    """
    agg = mart.groupBy(month_key("date").alias("month"), "region_code", "matdirec").agg(
        F.sum("plan_quantity").cast("bigint").alias("plan_quantity"),
        F.sum("fact_quantity").cast("bigint").alias("fact_quantity"))
    return agg.select("month", "region_code", "matdirec", "plan_quantity", "fact_quantity",
                      ratio_2dp(F.col("fact_quantity") * 100, F.col("plan_quantity")).alias("percent_complete"))
