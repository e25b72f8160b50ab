"""The plan-fact mart kept up by changes instead of rebuilds.

Two tables of sums stand between the facts and the mart: sales per day, region, product and
channel, and plans per day, region, direction and channel. Every portion of changes adds signed
sums to them: replaced and cancelled rows subtract, new rows add. A portion's sums lie in a
partition of their own, so applying it again puts the same rows in the same place, and portions
may come in any order. Then only the changed months of the mart are computed, from these sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import in_months
from tallyhouse.plans.planning import MART_KEYS, plan_fact
from tallyhouse.warehouse.loads import replace_partitions
from tallyhouse.warehouse.store import Warehouse, by_month

SALES_SUMS, PLAN_SUMS, MART = "sales_sums", "plan_sums", "plan_fact"
SALES_KEYS = ["date", "region", "material", "distr_chan"]


def signed_sums(keys: list[str], added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """Change of quantity, of rows and of rows with a quantity, per key; dated rows only."""
    sides = [(added, 1)] + ([(removed, -1)] if removed is not None else [])
    rows = reduce(DataFrame.union, (df.where("date IS NOT NULL").select(
        *keys, (F.coalesce("quantity", F.lit(0)) * sign).cast("bigint").alias("quantity"), F.lit(sign).alias("lines"),
        F.when(F.col("quantity").isNull(), 0).otherwise(sign).alias("known")) for df, sign in sides))
    return rows.groupBy(*keys).agg(*(F.sum(c).cast("bigint").alias(c) for c in ("quantity", "lines", "known")))


def current(wh: Warehouse, table: str, keys: list[str], months: list[str]) -> DataFrame:
    """All portions together: one row per key that still has rows, its quantity NULL if all of theirs are."""
    sums = wh.read(table).where(in_months("date", months)).groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("quantity", "lines", "known")))
    return sums.where("lines > 0").select(*keys, F.when(F.col("known") > 0, F.col("quantity")).alias("quantity"))


def apply_changes(wh: Warehouse, portion: int, products: DataFrame, months: list[str], sales: DataFrame, plans: DataFrame,
                  old_sales: DataFrame | None = None, old_plans: DataFrame | None = None) -> list[str]:
    """Applies one portion of changes and returns the months of the mart that it touched.

    ``sales`` and ``plans`` are new rows, ``old_sales`` and ``old_plans`` the rows that they
    replace or that are cancelled. Portion numbers start at 1 and belong to one portion each; a
    portion that was stopped half-way is applied again under its number. Only ``months`` are kept in the mart.
    """
    for table, sums in ((SALES_SUMS, signed_sums(SALES_KEYS, sales, old_sales)), (PLAN_SUMS, signed_sums(MART_KEYS, plans, old_plans))):
        wh.write(table, sums, lambda rows: F.lit(portion), sort_by=["date"])
    changed = [wh.read(table, parts=[portion]).select(F.date_format("date", "yyyy-MM").alias("month")) for table in (SALES_SUMS, PLAN_SUMS)]
    touched = sorted({r.month for r in changed[0].union(changed[1]).distinct().collect()} & set(months))
    if touched:
        mart = plan_fact(current(wh, SALES_SUMS, SALES_KEYS, touched), current(wh, PLAN_SUMS, MART_KEYS, touched), products, touched)
        replace_partitions(wh, MART, mart, [int(m.replace("-", "")) for m in touched], by_month("date"))
    return touched
