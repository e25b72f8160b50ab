"""Products and promotions: what sells together, what a group lives on, what a promotion brought."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import text_to_decimal

# Receipt lines that one task pairs.
LINES_PER_TASK = 250_000


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of products found on one receipt, with its lift over chance.

    Lines are shuffled once, by receipt: removing repeats and both sides of the pairing
    use that partitioning. A receipt holds a product however often it is listed. The number
    of tasks follows the number of lines, so that the memory of a task does not grow with it.
    """
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, lines.count() // LINES_PER_TASK + 1)
    baskets = (lines.where("material is not null").select("billnum", "material")
               .repartition(tasks, "billnum").distinct())
    pairs = (baskets.withColumnRenamed("material", "material_a")
             .join(baskets.withColumnRenamed("material", "material_b"), "billnum")
             .where("material_a < material_b").groupBy("material_a", "material_b")
             .agg(F.count(F.lit(1)).alias("receipts_both")))
    sold = baskets.groupBy("material").agg(F.count(F.lit(1)).alias("receipts"))
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("material").alias(f"material_{side}"),
                                       F.col("receipts").alias(f"receipts_{side}")), f"material_{side}")
    receipts = baskets.agg(F.countDistinct("billnum").cast("double")).scalar()
    by_chance = F.col("receipts_a").cast("double") * F.col("receipts_b")
    return pairs.select("material_a", "material_b", "receipts_both", "receipts_a", "receipts_b",
                        (F.col("receipts_both") * receipts / by_chance).alias("lift"))


def assortment_abc(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Products ranked by revenue within their assortment group and classed A, B or C.

    A product is ``A`` while the better ones of its group bring less than 80% of the
    group's revenue, ``B`` while they bring less than 95%, else ``C``. Products without
    revenue are ``C``. Returns count into the revenue; shares are of positive revenues.
    """
    sold = (lines.where("material is not null").groupBy("material").agg(F.sum("netval_with_vat").alias("revenue"))
            .select(F.col("material").cast("string").alias("material"), "revenue"))
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(17,2)")
    rows = (products.select("material", "asgrp").join(sold, "material", "full")
            .select("material", "asgrp", revenue.alias("revenue"), F.greatest(revenue, F.lit(0)).alias("gain")))
    group = Window.partitionBy("asgrp")
    ranked = group.orderBy(F.desc("revenue"), "material")
    better = F.coalesce(F.sum("gain").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.select("material", "asgrp", "revenue", F.row_number().over(ranked).cast("bigint").alias("position"),
                         better.alias("better"), F.sum("gain").over(group).alias("total"))
    abc = (F.when(F.col("revenue") <= 0, "C").when(F.col("better") * 100 < F.col("total") * 80, "A")
           .when(F.col("better") * 100 < F.col("total") * 95, "B").otherwise("C"))
    return placed.select("material", "asgrp", "revenue", "position", abc.alias("abc"))


def promotion_results(coupons: DataFrame, promos: DataFrame, lines: DataFrame) -> DataFrame:
    """Coupons, receipts, stores, discount and receipt revenue of every promotion.

    A receipt counts once per promotion, in full. Coupons without a promotion form a row
    of their own. A promotion listed twice grants both discounts.
    """
    used = coupons.groupBy("promo_id").agg(
        F.count(F.lit(1)).alias("coupons_used"), F.countDistinct("receipt_id").alias("receipts"),
        F.countDistinct("store_code").alias("stores"))
    listed = promos.groupBy("promo_id").agg(
        F.min("promo_name").alias("promo_name"), F.min("promo_type").alias("promo_type"),
        F.sum(text_to_decimal("discount_value", 15, 2)).alias("discount"))
    paid = lines.groupBy(F.col("billnum").cast("string").alias("receipt_id")).agg(F.sum("netval_with_vat").alias("paid"))
    revenue = (coupons.select("promo_id", "receipt_id").distinct().join(paid, "receipt_id")
               .groupBy(F.col("promo_id").alias("of_promo")).agg(F.sum("paid").alias("revenue")))
    rows = used.join(listed, "promo_id", "full").join(revenue, F.col("promo_id").eqNullSafe(F.col("of_promo")), "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    money = lambda amount: F.coalesce(amount, F.lit(0)).cast("decimal(17,2)")
    return rows.select("promo_id", "promo_name", "promo_type", *(count(n).alias(n) for n in ("coupons_used", "receipts", "stores")),
                       money(F.col("discount") * F.col("coupons_used")).alias("discount_amount"),
                       money(F.col("revenue")).alias("revenue"))


def unmatched_codes(uses: dict[str, tuple[DataFrame, dict[str, tuple[Column, str]]]],
                    dictionaries: dict[str, DataFrame]) -> DataFrame:
    """Codes that tables use but their dictionary lacks, with the rows that use them.

    ``uses`` names for every table its checked columns: the code as text and the name of
    its dictionary, a single column of codes. A table is read once for all its columns,
    and codes are counted before they meet the dictionaries.
    """
    def counted(name: str, table: DataFrame, columns: dict[str, tuple[Column, str]]) -> DataFrame:
        codes = F.array(*(F.struct(F.lit(column).alias("column_name"), F.lit(known).alias("dictionary"), code.alias("code"))
                          for column, (code, known) in columns.items()))
        return (table.select(F.inline(codes)).where("code is not null").groupBy("column_name", "dictionary", "code")
                .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "*"))

    found = reduce(DataFrame.union, [counted(name, *use) for name, use in uses.items()])
    known = reduce(DataFrame.union, [codes.toDF("code").select(F.lit(name).alias("dictionary"), "code") for name, codes in dictionaries.items()])
    return found.join(known, ["dictionary", "code"], "left_anti").select("table_name", "column_name", "code", "rows")
