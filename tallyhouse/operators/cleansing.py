"""Cleansing: staged text feeds to typed tables.

Each function keeps one output row per input row (repeats included) and the input's
column order. Bad text fails the job rather than becoming NULL, as a typed insert
into the warehouse would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions import dotted_to_date, hhmmss_to_text, text_to_decimal, trim_spaces, yyyymmdd_to_date


def conform_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Renames and casts columns by position to ``schema``, whatever their names."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"feed has {len(df.columns)} columns, target has {len(schema.fields)}")
    return df.select(*[F.col(f"`{src}`").cast(f.dataType).alias(f.name)
                       for src, f in zip(df.columns, schema.fields)])


def prep_receipts(lines: DataFrame) -> DataFrame:
    """Receipt lines: integer day to a date, net amount and tax text to decimal(17,2)."""
    return lines.withColumns({
        "day": yyyymmdd_to_date("day"),
        "netval": text_to_decimal("netval", 17, 2),
        "tax": text_to_decimal("tax", 17, 2),
    })


def prep_coupons(coupons: DataFrame) -> DataFrame:
    """Coupons: integer coupon date to a date; product code trimmed of spaces."""
    return coupons.withColumns({
        "coupon_date": yyyymmdd_to_date("coupon_date"),
        "product": trim_spaces("product"),
    })


def prep_promos(promos: DataFrame) -> DataFrame:
    """Promotions: product code trimmed of spaces; discount text to decimal(15,2)."""
    return promos.withColumns({
        "product": trim_spaces("product"),
        "discount_value": text_to_decimal("discount_value", 15, 2),
    })


def prep_prices(prices: DataFrame) -> DataFrame:
    """Price list: price text to decimal(15,2)."""
    return prices.withColumn("price", text_to_decimal("price", 15, 2))


def prep_traffic(traffic: DataFrame) -> DataFrame:
    """Visitor readings: ``D.M.YYYY`` text to a date, ``HHMMSS`` to ``HH:mm:ss``.

    Accepts the staged column names (``date_str``, ``time_str``) or the feed's.
    """
    date_col = "date_str" if "date_str" in traffic.columns else "date"
    time_col = "time_str" if "time_str" in traffic.columns else "time"
    return traffic.select(
        "plant",
        dotted_to_date(date_col).alias("date"),
        hhmmss_to_text(time_col).alias("time"),
        "frame_id",
        "quantity",
    )


def bill_heads(receipts: DataFrame) -> DataFrame:
    """Receipt headers from cleansed receipt lines: distinct (billnum, plant, calday).

    A receipt whose lines disagree on store or day keeps one header per combination.
    """
    return receipts.select("billnum", F.col("store").alias("plant"), F.col("day").alias("calday")).distinct()
