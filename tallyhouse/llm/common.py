"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.config import fresh_location

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Everything but the space and the ASCII control blanks belongs to a word.
BLANKS = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Cuts the lineage like a checkpoint, but keeps column statistics and pruning, and
    lets later joins see the true size.
    """
    path = fresh_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character unchanged."""
    pure_ascii = F.length(text) == F.octet_length(text)
    return F.when(pure_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def blank_word_count(text: Column) -> Column:
    """Number of words separated by ASCII blanks; NULL and blank text have none."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), rf"^{BLANKS}|{BLANKS}$", "")
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, BLANKS))).cast("long")


def read_table(spark, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def with_running_total(df: DataFrame, order: list[Column], amount: Column, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``amount`` over all rows earlier in ``order``.

    Rows are dealt out by range and summed within their range; only one total per range
    meets in one place. Equal rows follow each other in any order.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.select("*", amount.alias(name), F.spark_partition_id().alias("range at hand")), "ranges")
    totals = ranged.groupBy("range at hand").agg(F.sum(name).alias("range total"))
    earlier = Window.orderBy("range at hand").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("range at hand", F.coalesce(F.sum("range total").over(earlier), F.lit(0)).alias("range start"))
    within = Window.partitionBy("range at hand").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("range start") + F.coalesce(F.sum(name).over(within), F.lit(0))
    return ranged.join(F.broadcast(starts), "range at hand").select(*(F.col(f"`{c}`") for c in df.columns), total.alias(name))


def first_rows(df: DataFrame, order: list[Column | str], count: int) -> DataFrame:
    """The first ``count`` rows in ``order``.

    A few tasks choose their own first rows, so what meets in the end has a fixed bound
    however many partitions ``df`` has. Store the result before collecting it: a collected
    limit brings every task's choice to the driver.
    """
    return df.repartition(16).orderBy(*order).limit(count)


def own_columns(df: DataFrame, *replaced: str) -> list[Column]:
    """The columns of ``df`` but those named in ``replaced``."""
    return [F.col(f"`{c}`") for c in df.columns if c not in replaced]
