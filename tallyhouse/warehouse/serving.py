"""Serving copies: whole tables without NULLs, sorted by a key for range skipping."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.config import checkpointed
from tallyhouse.warehouse.loads import full_load, replace_table
from tallyhouse.warehouse.store import Warehouse


def serving_defaults(df: DataFrame) -> DataFrame:
    """Replaces NULL by the serving default of each type: '' for text, 0 for numbers,
    1970-01-01 for dates, false for booleans."""
    out = []
    for f in df.schema.fields:
        t = f.dataType
        if isinstance(t, T.StringType):
            zero = F.lit("")
        elif isinstance(t, T.DateType):
            zero = F.lit(dt.date(1970, 1, 1))
        elif isinstance(t, T.BooleanType):
            zero = F.lit(False)
        elif isinstance(t, T.NumericType):
            zero = F.lit(0).cast(t)
        else:
            out.append(F.col(f.name))
            continue
        out.append(F.coalesce(F.col(f.name), zero).alias(f.name))
    return df.select(*out)


def publish(wh: Warehouse, name: str, source: DataFrame, sort_by: list[str], defaults: bool = True) -> int:
    """Rebuilds serving copy ``name`` in full, range-partitioned and sorted by ``sort_by``.

    With ``defaults`` NULLs become the serving defaults. The copy is written to new
    files and takes effect only when complete; returns its rows.
    """
    return full_load(wh, name, serving_defaults(source) if defaults else source, sort_by=sort_by).rows


CELLS = 64  # an even power of two: as many pieces on either side of the square


def _shares(rows: DataFrame, column: str, steps: int) -> DataFrame:
    """Each value of ``column`` with its step, 0 to ``steps - 1``, by the share of rows before it."""
    counts = rows.groupBy(column).count()
    before = F.sum("count").over(Window.orderBy(column)) - F.col("count") / 2
    return counts.select(column, F.least(F.floor(before * steps / F.sum("count").over(Window.partitionBy())), F.lit(steps - 1)).cast("int").alias(f"step {column}"))


def publish_for_two(wh: Warehouse, name: str, source: DataFrame, first: str, second: str, pieces: int = CELLS) -> int:
    """Rebuilds serving copy ``name`` so that a value of either column lies in few files.

    Rows are laid out along a Z-curve: the bits of their steps in ``first`` and in ``second``
    alternate. Each file then covers a small range of both columns, and the ranges in its footer
    let queries skip it. Both columns must have few values (stores, days); their steps are
    broadcast. ``pieces`` is the number of files; give large copies more. The previous copy is
    replaced when the new one is complete. Returns the rows.
    """
    rows = serving_defaults(source)
    bits = (CELLS.bit_length() - 1) // 2
    for column in (first, second):
        rows = rows.join(F.broadcast(_shares(rows, column, 2**bits)), column)
    a, b = F.col(f"step {first}"), F.col(f"step {second}")
    curve = F.lit(0)
    for bit in range(bits):
        curve = curve + F.shiftleft(F.shiftright(a, bit) % 2, 2 * bit + 1) + F.shiftleft(F.shiftright(b, bit) % 2, 2 * bit)
    laid = rows.withColumn("place", curve).repartitionByRange(pieces, "place", first, second).sortWithinPartitions("place", first, second)
    return replace_table(wh, name, laid.select(*source.columns)).rows


def rows_read(copy: DataFrame, columns: dict[str, str]) -> DataFrame:
    """For every value of the columns (stored name to shown name): its rows, and those of all files a query for it reads.

    A file is read when the value lies between its smallest and largest one. Files and values
    are few, so they are compared with each other.
    """
    files = copy.withColumn("file", F.input_file_name()).groupBy("file").agg(
        F.count(F.lit(1)).alias("held"), *(f(c).alias(f"{label} {c}") for c in columns for label, f in (("low", F.min), ("high", F.max))))
    files = F.broadcast(checkpointed(files))
    reports = []
    for column, shown in columns.items():
        values = copy.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        read = values.join(files, F.col(column).between(F.col(f"low {column}"), F.col(f"high {column}")))
        reports.append(read.groupBy(F.lit(shown).alias("filter_column"), F.col(column).cast("string").alias("filter_value"), "rows")
                       .agg(F.sum("held").alias("rows_read")))
    return reduce(DataFrame.union, reports)
