"""Remote-database feeds read over JDBC with a declared schema, in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tallyhouse.operators.cleansing import conform_by_position


def read_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType,
              partition_column: str | None = None, lower_bound: str | None = None,
              upper_bound: str | None = None, num_partitions: int | None = None,
              properties: dict[str, str] | None = None, predicates: list[str] | None = None) -> DataFrame:
    """Reads ``table`` and binds its columns by position to ``schema``.

    With a partition column (a number, date or timestamp) and bounds, Spark issues
    ``num_partitions`` range queries in parallel; the bounds only shape the ranges,
    every row is read. A table without such a column can be split by ``predicates``
    instead: one query per WHERE condition, which together must cover every row once.
    Filters on the result are pushed into the remote queries. Connection settings
    (user, password, driver) come from ``properties``.
    """
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
        return conform_by_position(df, schema)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or 8))
    return conform_by_position(reader.load(), schema)
