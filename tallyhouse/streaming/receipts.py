"""Receipts, items, revenue and tax per store and day from a stream of receipt lines.

A distinct count cannot be a streaming aggregate, so each micro-batch is reduced to
one row per (day, store, receipt) and stored under its batch id. The daily figures
are read from those partials: receipts are counted once however many batches they
span, and sums add up. Replaying a batch replaces its partial, so nothing is counted
twice after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import text_to_decimal, yyyymmdd_to_date
from tallyhouse.schemas import FEEDS
from tallyhouse.warehouse.loads import replace_partitions
from tallyhouse.warehouse.store import Warehouse

PARTIALS = "stream_receipt_partials"


def _partial(lines: DataFrame) -> DataFrame:
    return lines.groupBy(yyyymmdd_to_date("day").alias("date"), F.col("store").alias("store_code"),
                         "billnum").agg(
        F.sum("qty").cast("bigint").alias("items_sold"),
        F.sum("netval_with_vat").cast("decimal(17,2)").alias("revenue"),
        F.sum(text_to_decimal("tax", 17, 2)).cast("decimal(17,2)").alias("tax_amount"),
    )


def start_receipts_stream(wh: Warehouse, source_path: str, checkpoint: str,
                          schema: T.StructType = FEEDS["receipt_lines"],
                          max_files_per_trigger: int = 1) -> StreamingQuery:
    """Starts the stream over the files now in ``source_path`` and stops when they are done."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(wh, PARTIALS, _partial(batch), [batch_id], lambda df: F.lit(batch_id))

    stream = (wh.spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(source_path))
    return (stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def receipts_daily_from_stream(wh: Warehouse) -> DataFrame:
    """Daily receipts, items, revenue and tax from all committed micro-batches."""
    partials = wh.read(PARTIALS)
    per_receipt = partials.groupBy("date", "store_code", "billnum").agg(
        F.sum("items_sold").alias("items_sold"), F.sum("revenue").alias("revenue"),
        F.sum("tax_amount").alias("tax_amount"))
    return per_receipt.groupBy("date", "store_code").agg(
        F.count("billnum").alias("checks_count"),
        F.sum("items_sold").cast("bigint").alias("items_sold"),
        F.sum("revenue").cast("decimal(17,2)").alias("revenue"),
        F.sum("tax_amount").cast("decimal(17,2)").alias("tax_amount"),
    )


def run_receipts_stream(spark: SparkSession, wh: Warehouse, source_path: str, checkpoint: str,
                        max_files_per_trigger: int = 1) -> DataFrame:
    """Processes every file not yet committed, then returns the daily figures."""
    start_receipts_stream(wh, source_path, checkpoint, max_files_per_trigger=max_files_per_trigger) \
        .awaitTermination()
    return receipts_daily_from_stream(wh)
