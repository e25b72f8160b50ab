"""Receipt files loaded as they arrive, each exactly once, whatever days they hold.

The stream's checkpoint remembers files, not dates, so late lines are not skipped. Every
micro-batch fills a partition of its own; one that is repeated after a stop writes the same
partition again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.operators.cleansing import prep_receipts
from tallyhouse.schemas import FEEDS
from tallyhouse.warehouse.store import Warehouse

FACT = "delivered_receipts"
BATCH_BYTES = 8 << 30  # what a stopped run repeats at most
DELIVERED = T.StructType([*FEEDS["receipt_lines"], T.StructField("delivery", T.IntegerType())])


def load_deliveries(wh: Warehouse, source_path: str, checkpoint: str) -> None:
    """Adds the lines of all files under ``source_path/delivery=<number>/`` that are not loaded yet."""
    def add(batch: DataFrame, batch_id: int) -> None:
        wh.write(FACT, prep_receipts(batch), batch_id)

    stream = wh.spark.readStream.schema(DELIVERED).option("maxBytesPerTrigger", BATCH_BYTES).parquet(source_path)
    query = stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def delivered_receipts(wh: Warehouse) -> DataFrame:
    """All loaded lines, typed."""
    return wh.read(FACT).drop("delivery")


def delivery_report(wh: Warehouse) -> DataFrame:
    """Lines per delivery, and how many of them a load by date would have missed.

    A line is late when its day is not after the latest day of all earlier deliveries.
    """
    days = wh.read(FACT).groupBy("delivery", "day").agg(F.count(F.lit(1)).alias("rows"))
    latest = days.groupBy("delivery").agg(F.max("day").alias("latest"))  # one row per delivery
    earlier = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    marks = latest.select("delivery", F.max("latest").over(earlier).alias("mark"))
    return days.join(marks, "delivery").groupBy("delivery").agg(
        F.sum("rows").alias("rows"), F.coalesce(F.sum(F.when(F.col("day") <= F.col("mark"), F.col("rows"))), F.lit(0)).alias("late_rows"))
