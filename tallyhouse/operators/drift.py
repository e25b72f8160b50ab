"""Shifts in numeric columns from month to month, seen in small summaries of their values.

A month's values are kept as a KLL quantile sketch, whose size does not depend on their
number. Two months are compared by the largest difference between their shares of values at or
below any number (the Kolmogorov-Smirnov distance).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import month_key

SKETCH_SIZE = 4096  # ranks are right to about 0.1%, and exact for fewer values
POINTS = 256  # compared quantiles of each month
LEAST_SHIFT, CONFIDENCE = 0.1, 1.63  # 1.63 / sqrt(n): the distance that chance exceeds once in 100


def monthly_values(df: DataFrame, date: Column, values: dict[str, Column]) -> DataFrame:
    """``(column_name, month_start, value_count, sketch)`` of whole-numbered ``values``, without NULLs and undated rows."""
    each = F.explode(F.array(*(F.struct(F.lit(name).alias("column_name"), value.cast("bigint").alias("value")) for name, value in values.items())))
    rows = df.select(F.trunc(date, "month").alias("month_start"), each.alias("of")).where("month_start IS NOT NULL AND of.value IS NOT NULL")
    return rows.groupBy("of.column_name", "month_start").agg(
        F.count(F.lit(1)).alias("value_count"), F.kll_sketch_agg_bigint("of.value", SKETCH_SIZE).alias("sketch"))


def distance(a: Column, b: Column) -> Column:
    """The largest difference between the shares of two months' values up to any number.

    ``a`` and ``b`` hold ``POINTS`` quantiles each, which stand for equal shares of the values.
    """
    share = lambda points, x: F.size(F.filter(points, lambda p: p <= x)) / POINTS
    return F.array_max(F.transform(F.array_distinct(F.concat(a, b)), lambda x: F.abs(share(a, x) - share(b, x))))


def value_drift(summaries: DataFrame) -> DataFrame:
    """Each month of ``summaries(table_name, column_name, month_start, value_count, sketch)`` against the month before."""
    middles = F.array(*(F.lit((i + 0.5) / POINTS) for i in range(POINTS)))
    summaries = summaries.withColumn("points", F.kll_sketch_get_quantile_bigint("sketch", middles))
    before = summaries.select("table_name", "column_name", F.add_months("month_start", 1).alias("month_start"),
                              F.col("value_count").alias("previous_count"), F.col("points").alias("previous"))
    both = summaries.join(before, ["table_name", "column_name", "month_start"])
    rows = both.select("table_name", "column_name", month_key("month_start").alias("month"), "value_count", "previous_count",
                       distance(F.col("points"), F.col("previous")).alias("distance"))
    chance = F.sqrt(1 / F.col("value_count") + 1 / F.col("previous_count"))
    return rows.withColumn("drifted", F.col("distance") > LEAST_SHIFT + CONFIDENCE * chance)
