"""Reading the raw feed tables of a folder by name, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import FEEDS


def read_feed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw feed table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.schema(FEEDS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Feeds:
    """Lazy access to every raw feed of one folder: ``Feeds(spark, d).pos_sales``."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in FEEDS:
            raise AttributeError(name)
        return read_feed(self.spark, self.source_dir, name)
