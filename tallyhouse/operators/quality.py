"""Data-quality checks: row-count gates, required columns, value fits and unique keys.

Each check is one aggregate per table (``count_if`` over the columns it covers), so
it costs a single scan that Spark can prune to the checked columns. The reports are
small DataFrames; the ``require_*`` helpers raise when a report shows a violation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T


class QualityError(RuntimeError):
    """A table broke a row-count gate, a required column, a length or a unique key."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def row_counts(tables: dict[str, DataFrame], minimum: dict[str, int] | int = 1) -> DataFrame:
    """One row per table: table_name, rows, minimum and whether rows >= minimum."""
    frames = []
    for name, df in tables.items():
        need = minimum.get(name, 1) if isinstance(minimum, dict) else minimum
        frames.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(need).cast("bigint").alias("minimum"),
            (F.col("rows") >= need).alias("passed")))
    return _union(frames)


def require_passed(report: list[Row], what: str = "row-count gate") -> list[Row]:
    failed = [r["table_name"] for r in report if not r["passed"]]
    if failed:
        raise QualityError(f"{what} failed for {failed}")
    return report


def require_filled(report: list[Row]) -> None:
    """Raises when a required column of the NULL report holds NULLs."""
    broken = [f"{r['table_name']}.{r['column_name']}" for r in report if r["nulls"]]
    if broken:
        raise QualityError(f"NULL in required columns {broken}")


def require_unique(duplicates: DataFrame, tables: tuple[str, ...]) -> None:
    """Raises when the duplicate report names a key of one of the tables."""
    found = duplicates.where(F.col("table_name").isin(*tables)).first()
    if found:
        raise QualityError(f"{found['table_name']}: key {found['key_value']!r} occurs {found['occurrences']} times")


def null_counts(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """One row per (table_name, column_name): rows where the required column is NULL."""
    frames = []
    for name, (df, cols) in tables.items():
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(agg.unpivot([], cols, "column_name", "nulls")
                      .select(F.lit(name).alias("table_name"), "column_name", "nulls"))
    return _union(frames)


def length_violation(column: str, limit: int) -> Column:
    """Text longer than ``limit`` characters (NULL fits)."""
    return F.length(column) > limit


def decimal_violation(column: str, precision: int, scale: int) -> Column:
    """Decimal text (trimmed of spaces) that does not fit ``decimal(precision, scale)`` after
    rounding to ``scale`` places (NULL fits)."""
    trimmed = F.trim(column)
    return trimmed.isNotNull() & trimmed.try_cast(T.DecimalType(precision, scale)).isNull()


def violation_counts(tables: dict[str, tuple[DataFrame, dict[str, Column]]]) -> DataFrame:
    """One row per (table_name, column_name): rows for which the column's rule is broken."""
    frames = []
    for name, (df, rules) in tables.items():
        agg = df.agg(*[F.count_if(rule).alias(col) for col, rule in rules.items()])
        frames.append(agg.unpivot([], list(rules), "column_name", "violations")
                      .select(F.lit(name).alias("table_name"), "column_name", "violations"))
    return _union(frames)


def duplicate_keys(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Key values occurring in two or more rows: table_name, key_value (joined by '|'), occurrences."""
    frames = []
    for name, (df, keys) in tables.items():
        counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
        frames.append(counted.select(F.lit(name).alias("table_name"),
                                     F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
                                     "occurrences"))
    return _union(frames)


def cursor_extent(tables: dict[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Row count and largest cursor value (as text, NULLs ignored) of each table."""
    return _union([df.agg(F.count(F.lit(1)).alias("rows"), F.max(cursor).cast("string").alias("max_value"))
                   .select(F.lit(name).alias("table_name"), "rows", "max_value")
                   for name, (df, cursor) in tables.items()])


def monthly_match(source: DataFrame, stored: DataFrame, month: Column, quantity: Column) -> DataFrame:
    """Rows and total quantity per month of a source and its stored copy, side by side.

    ``matches`` is true where both agree. Rows without a month are compared as well.
    """
    def totals(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("rows"), F.sum(quantity).alias("quantity")).withColumn("side", F.lit(name))

    both = totals(source, "source").union(totals(stored, "loaded"))
    sides = [F.coalesce(F.sum(F.when(F.col("side") == side, F.col(value))), F.lit(0)).cast("bigint").alias(f"{side}_{value}")
             for value in ("rows", "quantity") for side in ("source", "loaded")]
    equal = (F.col("source_rows") == F.col("loaded_rows")) & (F.col("source_quantity") == F.col("loaded_quantity"))
    return both.groupBy("month").agg(*sides).withColumn("matches", equal)
