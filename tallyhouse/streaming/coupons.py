"""Coupons labelled with store and promotion type names while they stream in.

The dictionaries are warehouse tables that every micro-batch reads afresh, so a renamed store
shows in the next batch. Coupons labelled before keep their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.lookups import lookup
from tallyhouse.schemas import FEEDS
from tallyhouse.warehouse.store import Warehouse

LABELLED = "labelled_coupons"


def label_coupons(coupons: DataFrame, stores: DataFrame, promos: DataFrame, promo_types: DataFrame) -> DataFrame:
    """Adds store name, promotion type and its name; ``''`` where nothing is found. No row is multiplied."""
    out = lookup(coupons, stores, {"store_code": "store_code"}, {"store_name": "store_name"}, default="", fixed_size=True)
    out = lookup(out, promos, {"promo_id": "promo_id"}, {"promo_type": "promo_type"}, default="")
    out = lookup(out, promo_types, {"promo_type": "promo_type"}, {"type_name": "promo_type_name"}, default="", fixed_size=True)
    return out.select("coupon_number", "coupon_date", "store_code", "store_name", "promo_id", "promo_type", "promo_type_name")


def start_labelling(wh: Warehouse, source_path: str, checkpoint: str) -> StreamingQuery:
    """Starts the stream over ``source_path``; it runs until stopped.

    Labels come from the tables ``stores``, ``promos`` and ``promo_types``. The labelled
    coupons lie in the table ``labelled_coupons``, one partition per micro-batch.
    """
    def label(batch: DataFrame, batch_id: int) -> None:
        dictionaries = (wh.read(name) for name in ("stores", "promos", "promo_types"))
        wh.write(LABELLED, label_coupons(batch, *dictionaries), batch_id)

    stream = wh.spark.readStream.schema(FEEDS["coupons"]).parquet(source_path)
    return stream.writeStream.foreachBatch(label).option("checkpointLocation", checkpoint).start()
