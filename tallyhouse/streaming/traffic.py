"""Visitors per store and day from a stream of counter readings.

A stateful streaming aggregation keeps one running sum per (store, day) in the
checkpoint's state store. In complete mode each micro-batch emits the whole (small)
result, which replaces the stored table, so a replayed batch writes the same table
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions import dotted_to_date
from tallyhouse.schemas import FEEDS
from tallyhouse.warehouse.loads import full_load
from tallyhouse.warehouse.store import Warehouse

RESULT = "stream_traffic_daily"


def start_traffic_stream(wh: Warehouse, source_path: str, checkpoint: str,
                         schema: T.StructType = FEEDS["traffic_frames"],
                         max_files_per_trigger: int = 1) -> StreamingQuery:
    """Starts the stream over the files now in ``source_path`` and stops when they are done."""
    readings = (wh.spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
                .parquet(source_path))
    daily = (readings.select(F.col("plant").alias("store_code"), dotted_to_date("date").alias("date"), "quantity")
             .groupBy("store_code", "date").agg(F.sum("quantity").cast("bigint").alias("traffic_count")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        full_load(wh, RESULT, batch)

    return (daily.writeStream.outputMode("complete").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_traffic_stream(wh: Warehouse, source_path: str, checkpoint: str,
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Processes every file not yet committed, then returns the visitors per store and day."""
    start_traffic_stream(wh, source_path, checkpoint, max_files_per_trigger=max_files_per_trigger) \
        .awaitTermination()
    return wh.read(RESULT)
