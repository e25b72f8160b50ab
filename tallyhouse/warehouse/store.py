"""Warehouse tables: month-partitioned Parquet in Spark's catalog.

A warehouse is a folder and a catalog database of the same tables. Each table is an ordinary
partitioned table, ``<root>/<table>/part_month=<YYYYMM>/``; rows without a month, and tables
that have none, lie in month 0. Months are replaced by Spark's own dynamic partition overwrite:
it writes to a staging folder and moves whole months into place when all tasks are done. A load
that fails leaves the old rows, and loads of different months may run at the same time. Two
loads of the same month must follow each other.

The state of incremental loads (high-water mark, inserted rows, status) is kept the same way,
one row per table. A load notes there that it runs before it changes data, and its new mark
afterwards, so the mark never runs ahead of the data and an interrupted load is recognised.

In a session whose catalog does not outlive it, an opened warehouse finds its tables by their
folders.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.config import fresh_location
from tallyhouse.schemas import LOAD_CURSORS

PART_COLUMN = "part_month"
NO_MONTH = 0

# A partitioning maps a table's rows to their partition value (an integer month key).
Partitioning = Callable[[DataFrame], Column]

LOADS_SCHEMA = T.StructType([
    T.StructField("last_load_value", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("status", T.StringType()),            # 'RUNNING' or 'SUCCESS'
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("table_name", T.StringType()),
])


@dataclass(frozen=True)
class Cursor:
    """The load state of a table: high-water mark, cumulative inserted rows, status."""

    last_load_value: str | None
    rows_loaded: int
    status: str
    updated_at: dt.datetime
    table_name: str


@dataclass(frozen=True)
class Written:
    """Rows that a load wrote, the months they went to, and the metrics asked for."""

    rows: int
    parts: set[int]
    metrics: dict


class Warehouse:
    """Tables kept under one root folder (``spark.checkpoint.dir`` or any shared path).

    ``database`` is their name in the catalog; by default it is derived from the folder.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "tallyhouse_" + hashlib.sha256(self.root.encode()).hexdigest()[:12]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> Warehouse:
        """An empty warehouse in a new folder under the session's shared root."""
        return cls(spark, fresh_location(spark, label))

    # -- tables -------------------------------------------------------------------

    def name(self, table: str) -> str:
        """The table's name in SQL."""
        return f"`{self.database}`.`{table}`"

    def folder(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        if self.spark.catalog.tableExists(self.name(table)):
            return True
        try:  # written by another application, and this catalog is new
            stored = self.spark.read.parquet(self.folder(table))
        except AnalysisException as exc:
            if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise
        self.create(table, stored.drop(PART_COLUMN).schema)
        self._follow(table)
        return True

    def create(self, table: str, schema: T.StructType) -> None:
        """Defines an empty table unless there is one."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema if f.name != PART_COLUMN)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}, {PART_COLUMN} int) "
                       f"USING parquet PARTITIONED BY ({PART_COLUMN}) LOCATION '{self.folder(table)}'")

    def _follow(self, table: str) -> None:
        """Shows the catalog the months that were written."""
        self.spark.catalog.recoverPartitions(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))

    def months(self, table: str) -> set[int]:
        """Months that the table has rows in, from its folders alone."""
        rows = self.with_months(table).select(PART_COLUMN).distinct().collect()
        return {r[PART_COLUMN] for r in rows}

    def with_months(self, table: str, parts: list | None = None) -> DataFrame:
        """The table's rows with their month key."""
        if not self.exists(table):
            raise LookupError(f"table {table!r} does not exist in {self.root}")
        self.spark.catalog.refreshTable(self.name(table))  # another job may have loaded it
        rows = self.spark.table(self.name(table))
        return rows if parts is None else rows.where(F.col(PART_COLUMN).isin([p or NO_MONTH for p in parts]))

    def read(self, table: str, parts: list | None = None) -> DataFrame:
        """The table's rows; ``parts`` limits the read to the folders of those months."""
        return self.with_months(table, parts).drop(PART_COLUMN)

    def count(self, table: str) -> int:
        return self.read(table).count() if self.exists(table) else 0

    def write(self, table: str, rows: DataFrame, partitioning: Partitioning | int | None = None, append: bool = False,
              sort_by: list[str] | None = None, metrics: dict[str, Column] | None = None) -> Written:
        """Replaces the months that ``rows`` falls in, or with ``append`` adds to them.

        Other months stay. The number of files follows the size of a month, not the number
        of tasks: rows are rebalanced by month, or dealt out by ranges of ``sort_by``, and
        adaptive execution splits a large month. Where all rows belong to one month, given as its
        number, every task writes the rows it has. ``metrics`` are aggregates taken on the way.
        """
        whole = not callable(partitioning)
        month = partitioning or NO_MONTH
        out = rows if whole else rows.withColumn(PART_COLUMN, month_of(rows, partitioning))
        if sort_by:
            order = [*([] if whole else [F.col(PART_COLUMN)]), *(F.col(c).asc_nulls_last() for c in sort_by)]
            out = out.repartitionByRange(*order).sortWithinPartitions(*order)
        elif not whole:
            out = out.hint("rebalance", PART_COLUMN)
        # Metrics are observed in the writing stage itself, so a retried task counts once.
        taken = Observation()
        more = [metric.alias(label) for label, metric in (metrics or {}).items()]
        parts = [] if whole else [F.collect_set(PART_COLUMN).alias("parts")]
        out = out.observe(taken, F.count(F.lit(1)).alias("rows"), *parts, *more)
        if whole:  # a constant that is added last spares the writer a sort by month
            out = out.withColumn(PART_COLUMN, F.lit(month))
        writer = out.write.partitionBy(PART_COLUMN).option("partitionOverwriteMode", "dynamic")
        writer.mode("append" if append else "overwrite").parquet(self.folder(table))
        self.create(table, rows.schema)
        self._follow(table)
        found = taken.get
        filled = {month} if found["rows"] else set()
        return Written(found["rows"], filled if whole else set(found["parts"]), {label: found[label] for label in metrics or {}})

    def write_by_key(self, table: str, rows: DataFrame, key: str, buckets: int | None = None) -> DataFrame:
        """Stores rows distributed and sorted by ``key``, so that joins on it do not shuffle them; returns them.

        ``buckets`` is the number of files, by default that of shuffle partitions. An earlier
        table of that name is replaced.
        """
        count = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        writer = rows.repartition(count, key).write.mode("overwrite").format("parquet").bucketBy(count, key).sortBy(key)
        writer.option("path", f"{self.folder(table)}-{uuid.uuid4().hex}").saveAsTable(self.name(table))
        return self.spark.table(self.name(table))

    def empty(self, table: str, parts: set[int]) -> None:
        """Removes all rows of the months."""
        columns = self.spark.table(self.name(table)).drop(PART_COLUMN).schema
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in columns)
        for part in sorted(parts):
            self.spark.sql(f"INSERT OVERWRITE {self.name(table)} PARTITION ({PART_COLUMN} = {part}) SELECT {nothing} WHERE false")

    def _files(self, path: str) -> tuple:
        """A path and its file system."""
        there = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return there, there.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    @contextmanager
    def _aside(self) -> Iterator[str]:
        """A new folder where no table reads; what still lies there at the end of the block is removed."""
        folder = f"{self.root}/_staged/{uuid.uuid4().hex}"
        path, files = self._files(folder)
        try:
            yield folder
        finally:
            files.delete(path, True)

    def _copy(self, folder: str, rows: DataFrame, metrics: dict[str, Column], keep=lambda rows: rows) -> tuple[DataFrame, dict]:
        """What ``keep`` makes of ``rows``, written to ``folder``, and the metrics of all rows."""
        taken = Observation()
        more = [metric.alias(label) for label, metric in metrics.items()]
        kept = keep(rows.observe(taken, F.count(F.lit(1)).alias("rows"), *more))
        kept.write.parquet(folder)
        return self.spark.read.schema(kept.schema).parquet(folder), taken.get

    @contextmanager
    def staged(self, rows: DataFrame, metrics: dict[str, Column]) -> Iterator[tuple[DataFrame, dict]]:
        """``rows`` written aside once, with metrics to check before they enter a table.

        The copy is removed at the end of the block.
        """
        with self._aside() as folder:
            yield self._copy(folder, rows, metrics)

    @contextmanager
    def checked(self, table: str, rows: DataFrame, metrics: dict[str, Column],
                keep: Callable[[DataFrame], DataFrame]) -> Iterator[tuple[dict, Callable[[], DataFrame | None]]]:
        """What ``keep`` makes of ``rows``, written aside for a table without months; yields the metrics of all rows and a function.

        The function makes the copy the table's rows when there is no such table yet, by moving
        its folder, and returns None. Otherwise it returns the copy, to replace the old rows with.
        """
        with self._aside() as folder:
            copy, found = self._copy(folder, rows, metrics, keep)

            def settle() -> DataFrame | None:
                place, files = self._files(self.folder(table))
                if self.exists(table) or files.exists(place):
                    return copy
                files.mkdirs(place)
                if not files.rename(self._files(folder)[0], self._files(f"{self.folder(table)}/{PART_COLUMN}={NO_MONTH}")[0]):
                    raise OSError(f"{folder} could not be moved to {table}")
                self.create(table, copy.schema)
                self._follow(table)
                return None
            yield found, settle

    # -- load state ---------------------------------------------------------------

    def _states(self, table: str | None = None) -> list[Cursor]:
        try:
            states = self.spark.read.schema(LOADS_SCHEMA).parquet(f"{self.root}/_loads/states")
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        return [Cursor(*r) for r in (states if table is None else states.where(F.col("table_name") == table)).collect()]

    def load_state(self, table: str) -> Cursor | None:
        """How far the loads of a table have come; status RUNNING when the last one did not finish."""
        return next(iter(self._states(table)), None)

    def cursor(self, table: str) -> Cursor | None:
        """The state that the last finished load of a table left, or None."""
        state = self.load_state(table)
        return state if state and (state.status == "SUCCESS" or state.last_load_value) else None

    def save_cursor(self, table: str, value: str | None, rows_loaded: int, status: str = "SUCCESS") -> None:
        """Stores a load state in place of the table's previous one."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(value, rows_loaded, status, now, table)], LOADS_SCHEMA).coalesce(1)
        writer = row.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("table_name").parquet(f"{self.root}/_loads/states")

    def cursors(self) -> DataFrame:
        """Current load state: one row per loaded table."""
        rows = [(c.table_name, c.updated_at, c.last_load_value, c.rows_loaded, c.status, c.updated_at) for c in self._states()]
        return self.spark.createDataFrame(rows, LOAD_CURSORS)


def month_of(rows: DataFrame, partitioning: Partitioning | None) -> Column:
    """The month key that each row is stored under."""
    return F.lit(NO_MONTH) if partitioning is None else F.coalesce(partitioning(rows).cast("int"), F.lit(NO_MONTH))


def by_month(column: str) -> Partitioning:
    """Partition by the ``YYYYMM`` of a date column (NULL dates in month 0)."""
    return lambda df: F.year(df[column]) * 100 + F.month(df[column])


def by_value(column: str) -> Partitioning:
    """Partition by an integer column as stored (for example a ``YYYYMM`` month)."""
    return lambda df: df[column]


def by_month_within(column: str, first: int, last: int, default: int = NO_MONTH) -> Partitioning:
    """Months ``first``..``last`` get their own partition; every other row, NULL dates
    included, goes to the ``default`` partition."""
    def part(df: DataFrame) -> Column:
        key = F.year(df[column]) * 100 + F.month(df[column])
        return F.when(key.between(first, last), key).otherwise(F.lit(default))
    return part
