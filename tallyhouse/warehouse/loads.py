"""Table loads: full reloads, month replacement and key upserts with a load cursor.

Each load returns a :class:`LoadResult` and raises on error; a load that fails leaves the old
rows (see :mod:`tallyhouse.warehouse.store`). An empty input is not an error but a ``'no data'``
result that leaves the table untouched.

Upsert semantics (delete, then insert; not a merge):

* every target row whose key equals a key of the batch is deleted, in any month;
* the whole batch is inserted, duplicate keys included;
* keys compare with plain equality, so a row with a NULL key is never replaced;
* with a cursor column only source rows strictly after the stored cursor load, and the new
  cursor (the batch maximum, as text) is stored after the data.

Only months that hold a matched key or rows of the batch are written, each as a whole, so many
small loads leave no more files than one large load. A load stopped half-way is loaded again
from the old cursor: keys replace their rows, and rows with a NULL key that lie after the cursor
can only come from the stopped load, so they are replaced as well.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions import in_months, month_keys
from tallyhouse.warehouse.store import NO_MONTH, PART_COLUMN, Partitioning, Warehouse, Written, month_of

# Starting cursor for date columns; other types start with every non-NULL value.
INITIAL_DATE_CURSOR = "1900-01-01"


@dataclass(frozen=True)
class LoadResult:
    table: str
    status: str
    inserted: int = 0
    deleted: int = 0
    rows: int = 0  # that a table replaced as a whole now holds
    cursor: str | None = None
    rows_outside: int = 0


class LoadError(RuntimeError):
    """A load that must not be applied (constraint broken, missing table, bad input)."""


def _any_null(columns: list[str]) -> Column:
    return reduce(Column.__or__, (F.col(c).isNull() for c in columns))


def _require(table: str, rows: DataFrame, columns: list[str] | None) -> None:
    """Raises when a required column holds NULL; Parquet statistics answer most of it."""
    if columns and not rows.where(_any_null(columns)).isEmpty():
        raise LoadError(f"{table}: rows with NULL in {columns}")


def replace_table(wh: Warehouse, table: str, source: DataFrame, partitioning: Partitioning | None = None,
                  sort_by: list[str] | None = None, metrics: dict[str, Column] | None = None) -> Written:
    """Puts the source's rows in place of all rows of the table."""
    old = wh.months(table) if wh.exists(table) else set()
    written = wh.write(table, source, partitioning, sort_by=sort_by, metrics=metrics)
    wh.empty(table, old - written.parts)
    return written


def replace_checked(wh: Warehouse, table: str, source: DataFrame, checks: dict[str, Column], passed: Callable[[dict], bool],
                    keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> tuple[bool, dict]:
    """Replaces a table without months with what ``keep`` makes of the source, if its checks have ``passed``.

    The source is read once, into a copy. A new table takes the copy over as it is; returns
    whether the table was replaced, and the checks with the source's rows.
    """
    with wh.checked(table, source, checks, keep) as (found, settle):
        if not passed(found):
            return False, found
        copy = settle()
        if copy is not None:
            replace_table(wh, table, copy)
    return True, found


def full_load(wh: Warehouse, table: str, source: DataFrame, truncate: bool = True,
              partitioning: Partitioning | None = None, required: list[str] | None = None,
              sort_by: list[str] | None = None) -> LoadResult:
    """Replaces (``truncate``) or appends to a table; creates it with the source's columns.

    Replacing with an empty source empties the table, as a truncate-and-insert does.
    """
    _require(table, source, required)
    written = replace_table(wh, table, source, partitioning, sort_by) if truncate else \
        wh.write(table, source, partitioning, append=True, sort_by=sort_by)
    return LoadResult(table, "loaded", inserted=written.rows, rows=written.rows if truncate else wh.count(table))


def partition_load(wh: Warehouse, table: str, source: DataFrame, year_month: str,
                   partitioning: Partitioning, date_col: str = "date", validate: bool = True) -> LoadResult:
    """Replaces (or adds) one month of a table partitioned by the month of ``date_col``.

    Other months stay as they are. Source rows of other months are ignored; with
    ``validate`` their number is reported. An empty month changes nothing.
    """
    if not wh.exists(table):
        raise LoadError(f"{table}: target table does not exist")
    inside = in_months(date_col, [year_month])
    old = wh.read(table, parts=month_keys([year_month])).count()
    # The month's filter reaches the scan; rows outside are counted on the date alone.
    outside = source.where(~inside | F.col(date_col).isNull()).count() if validate else 0
    written = wh.write(table, source.where(inside), partitioning)
    if not written.rows:
        return LoadResult(table, "no data", rows_outside=outside)
    return LoadResult(table, "loaded", inserted=written.rows, deleted=old, rows_outside=outside)


def _after(column: str, dtype: T.DataType, mark: str | None) -> Column:
    """Rows after the mark; without one all dated rows, or all non-NULL values."""
    if mark is None and isinstance(dtype, T.DateType):
        mark = INITIAL_DATE_CURSOR
    return F.col(column).isNotNull() if mark is None else F.col(column) > F.lit(mark).cast(dtype)


def upsert(wh: Warehouse, table: str, source: DataFrame, keys: list[str],
           partitioning: Partitioning | None = None, cursor_col: str | None = None,
           truncate_first: bool = False, required: list[str] | None = None,
           store_cursor: bool = False, cursor_value=None, after_data=None) -> LoadResult:
    """Delete-then-insert upsert of ``source`` into ``table`` by ``keys``.

    With ``cursor_col`` only rows after the stored cursor load; with ``store_cursor`` the new
    cursor (``cursor_value``, a function giving it once the source has been read, or else the
    batch maximum of ``cursor_col``) and the cumulative inserted rows are stored after the
    data. ``after_data`` is called between the two (for progress reporting).
    ``truncate_first`` replaces the whole table with the batch (unless the batch is empty)
    and neither reads nor moves the cursor.
    """
    use_cursor = bool(cursor_col) and cursor_col in source.columns and not truncate_first
    store_cursor = store_cursor and not truncate_first
    state = wh.load_state(table) if use_cursor or store_cursor else None
    mark, loaded_before = (state.last_load_value, state.rows_loaded) if state else (None, 0)
    batch, new, metrics = source, None, {}
    if use_cursor:
        new = _after(cursor_col, source.schema[cursor_col].dataType, mark)
        batch, metrics = source.where(new), {"cursor": F.max(cursor_col).cast("string")}

    def begin() -> bool:
        """Notes that the load runs; True when the one before it did not finish."""
        stopped = store_cursor and state is not None and state.status == "RUNNING"
        if store_cursor and not stopped:
            wh.save_cursor(table, mark, loaded_before, status="RUNNING")
        return stopped

    deleted = 0
    if not wh.exists(table):
        _require(table, batch, required)
        begin()
        written = wh.write(table, batch, partitioning, metrics=metrics)
        inserted, found = written.rows, written.metrics
    else:
        metrics |= {"parts": F.collect_set(PART_COLUMN), "incomplete": F.count_if(_any_null(required) if required else F.lit(False))}
        with wh.staged(batch.withColumn(PART_COLUMN, month_of(batch, partitioning)), metrics) as (rows, found):
            if found["incomplete"]:
                raise LoadError(f"{table}: {found['incomplete']} rows with NULL in {required}")
            inserted = found["rows"]
            if not inserted:
                return LoadResult(table, "no data")
            stopped = begin()
            if truncate_first:
                replace_table(wh, table, rows.drop(PART_COLUMN), partitioning)
            else:
                deleted = _merge(wh, table, rows, set(found["parts"]), keys, new if stopped else None)
    if after_data is not None:
        after_data()
    cursor = found.get("cursor")
    if store_cursor:
        cursor = (cursor_value() if cursor_value else cursor) or mark
        wh.save_cursor(table, cursor, loaded_before + inserted)
    return LoadResult(table, "loaded" if inserted else "no data", inserted=inserted, deleted=deleted, cursor=cursor)


def _merge(wh: Warehouse, table: str, batch: DataFrame, parts: set[int], keys: list[str], left_over: Column | None) -> int:
    """Writes the touched months anew, with the batch in place of the rows with its keys; returns how many went.

    ``left_over`` marks rows that only a stopped load can have left.
    """
    batch_keys = batch.where(~_any_null(keys)).select(*keys).distinct()
    target = wh.with_months(table)
    matched = target.select(*keys, PART_COLUMN).join(batch_keys, keys, "left_semi").groupBy(PART_COLUMN).count().collect()
    touched = parts | {r[PART_COLUMN] for r in matched}
    kept = target.where(F.col(PART_COLUMN).isin(sorted(touched))).join(batch_keys, keys, "left_anti").select(*target.columns)
    if left_over is not None:
        kept = kept.where(~(_any_null(keys) & F.coalesce(left_over, F.lit(False))))
    written = wh.write(table, kept.unionByName(batch), lambda rows: rows[PART_COLUMN])
    wh.empty(table, touched - written.parts)
    return sum(r["count"] for r in matched)


def incremental_load(wh: Warehouse, table: str, source: DataFrame, keys: list[str], cursor_col: str,
                     partitioning: Partitioning | None = None, required: list[str] | None = None,
                     after_data=None) -> LoadResult:
    """Upsert of the rows after the stored cursor, storing the new cursor after the data."""
    return upsert(wh, table, source, keys, partitioning, cursor_col, required=required,
                  store_cursor=cursor_col in source.columns, after_data=after_data)


def require_rows(wh: Warehouse, table: str, minimum: int = 1) -> int:
    """Row-count gate on a stored table: raises below ``minimum``."""
    rows = wh.count(table)
    if rows < minimum:
        raise LoadError(f"{table}: {rows} rows, fewer than the required {minimum}")
    return rows


def replace_partitions(wh: Warehouse, table: str, source: DataFrame, parts: list,
                       partitioning: Partitioning, minimum_rows: int = 0) -> dict:
    """Replaces the listed months with the source's rows (a month may become empty).

    Returns rows per replaced month. The rows are written aside and counted first: one
    outside the listed months, or a month below ``minimum_rows``, leaves the table as it was.
    """
    wanted = {p or NO_MONTH for p in parts}
    month = month_of(source, partitioning)
    metrics = {f"in {p}": F.count_if(month == p) for p in wanted} | {"stray": F.count_if(~month.isin(*wanted))}
    with wh.staged(source, metrics) as (rows, found):
        counts = {p: found[f"in {p}"] for p in wanted}
        if found["stray"]:
            raise LoadError(f"{table}: {found['stray']} rows outside {sorted(wanted)}")
        short = {p: n for p, n in counts.items() if n < minimum_rows}
        if short:
            raise LoadError(f"{table}: partitions below {minimum_rows} rows: {short}")
        written = wh.write(table, rows, partitioning)
    wh.empty(table, wanted - written.parts)
    return counts


def backfill(wh: Warehouse, table: str, source: DataFrame, keys: list[str], cursor_col: str,
             partitioning: Partitioning | None = None) -> LoadResult:
    """Upserts the whole source without a cursor (recovering rows a cursor load skipped)
    and stores the source's largest cursor value as the new mark."""
    largest = Observation()
    counted = source.observe(largest, F.max(cursor_col).cast("string").alias("cursor"))
    return upsert(wh, table, counted, keys, partitioning, store_cursor=True, cursor_value=lambda: largest.get["cursor"])


def merge_files(wh: Warehouse, table: str, most_files: int = 8) -> int:
    """Writes months that lie in more than ``most_files`` files anew; returns how many.

    Only appends leave small files: every other load writes its months whole.
    """
    rows = wh.with_months(table)
    files = rows.select(PART_COLUMN, F.input_file_name().alias("file")).groupBy(PART_COLUMN).agg(F.count_distinct("file").alias("files"))
    split = [r[PART_COLUMN] for r in files.where(F.col("files") > most_files).collect()]
    if split:
        wh.write(table, rows.where(F.col(PART_COLUMN).isin(split)), lambda r: r[PART_COLUMN])
    return len(split)
