"""tallyhouse: a retail data warehouse on Spark.

Raw feeds of a retail chain (point-of-sale lines, sales plans, receipts, coupons,
store visitor counters and their dictionaries) are staged, cleansed, checked and
loaded into month-partitioned Parquet tables, from which plan-versus-actual marts
and daily store reports are built. Everything runs as DataFrame plans; Spark's driver
only ever sees counts, cursor values and small lists of partitions.
"""

__version__ = "0.1.0"
