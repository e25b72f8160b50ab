"""Coupons against the receipts they were used on, and what promotions sell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import trim_spaces


def receipt_number(text: Column) -> Column:
    """Text to the receipt number that is written exactly so, else NULL."""
    number = text.try_cast("bigint")
    return F.when(number.cast("string") == text, number)


def coupon_audit(coupons: DataFrame, lines: DataFrame) -> DataFrame:
    """Every coupon with whether its receipt exists and has its store, day and product.

    ``lines`` may be stored by receipt number, which saves shuffling them. The claims of
    equal coupons are checked once; NULL equals nothing, so it is never confirmed.
    """
    claimed = coupons.select(
        "coupon_number", "promo_id", "receipt_id", receipt_number(F.col("receipt_id")).alias("receipt"),
        F.col("store_code").alias("claimed_store"), F.col("coupon_date").alias("claimed_day"), trim_spaces("product").alias("claimed_product"))
    claim = ["receipt", "claimed_store", "claimed_day", "claimed_product"]
    claims = claimed.where("receipt IS NOT NULL").select(*claim).distinct()
    matches = {
        "store_matches": F.col("store") == F.col("claimed_store"),
        "day_matches": F.col("day") == F.col("claimed_day"),
        "product_bought": F.col("material").cast("string") == F.col("claimed_product"),
    }
    found = (lines.select("billnum", "store", "day", "material").join(claims, F.col("billnum") == F.col("receipt"))
             .groupBy(*claim).agg(*(F.bool_or(F.coalesce(test, F.lit(False))).alias(name) for name, test in matches.items()))
             .select(*(F.col(c).alias(f"found_{c}") for c in claim), *matches))
    # Coupons without a receipt number match nothing and are not gathered in one task.
    same = F.col("receipt") == F.col("found_receipt")
    for c in claim[1:]:
        same = same & F.col(c).eqNullSafe(F.col(f"found_{c}"))
    used = coupons.groupBy("coupon_number").agg(F.count_distinct("receipt_id").alias("receipts_used"))
    return claimed.join(found, same, "left").join(used, "coupon_number").select(
        "coupon_number", "promo_id", "receipt_id", F.col("found_receipt").isNotNull().alias("receipt_found"),
        *(F.coalesce(name, F.lit(False)).alias(name) for name in matches), "receipts_used")


def promotion_uplift(promos: DataFrame, coupons: DataFrame, lines: DataFrame) -> DataFrame:
    """Quantity per receipt of a promotion's product on its days, against the same stores' other days.

    Receipts and quantities are added up per store and day first; promotions only meet these
    sums. Other days follow by subtraction from each store's total.
    """
    days = lines.where("store IS NOT NULL AND day IS NOT NULL")
    receipts = days.groupBy("store", "day").agg(F.count_distinct("billnum").alias("receipts"))
    sold = days.groupBy("store", "day", F.col("material").cast("string").alias("product")).agg(F.sum("qty").alias("quantity"))
    goods = promos.select("promo_id", trim_spaces("product").alias("product")).where("product IS NOT NULL").distinct()

    used = coupons.select("promo_id", F.col("store_code").alias("store"), F.col("coupon_date").alias("day")).distinct()
    promo_days = used.join(receipts, ["store", "day"])
    promo_stores = promo_days.groupBy("promo_id", "store").agg(F.sum("receipts").alias("promo_receipts"))
    all_receipts = receipts.groupBy("store").agg(F.sum("receipts").alias("all_receipts"))
    visits = promo_stores.join(all_receipts, "store").groupBy("promo_id").agg(
        F.sum("promo_receipts").alias("promo_receipts"), F.sum("all_receipts").alias("all_receipts"))

    on_days = (promo_days.select("promo_id", "store", "day").join(goods, "promo_id").join(sold, ["store", "day", "product"])
               .groupBy("promo_id", "product").agg(F.sum("quantity").alias("promo_quantity")))
    in_stores = (promo_stores.select("promo_id", "store").join(goods, "promo_id")
                 .join(sold.groupBy("store", "product").agg(F.sum("quantity").alias("quantity")), ["store", "product"])
                 .groupBy("promo_id", "product").agg(F.sum("quantity").alias("all_quantity")))

    amount = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    rows = (goods.join(visits, "promo_id", "left").join(on_days, ["promo_id", "product"], "left").join(in_stores, ["promo_id", "product"], "left")
            .select("promo_id", "product", amount("promo_receipts").alias("promo_receipts"),
                    (amount("all_receipts") - amount("promo_receipts")).alias("other_receipts"), amount("promo_quantity").alias("promo_quantity"),
                    (amount("all_quantity") - amount("promo_quantity")).alias("other_quantity")))
    per_receipt = lambda kind: F.try_divide(F.col(f"{kind}_quantity").cast("double"), F.col(f"{kind}_receipts"))
    return rows.withColumn("uplift", F.try_divide(per_receipt("promo"), per_receipt("other")))
