"""Incremental staging of the two receipt feeds after their stored day cursors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import FEEDS
from tallyhouse.sources.staging import StageResult, stage_best_effort
from tallyhouse.tables import Feeds
from tallyhouse.warehouse.loads import incremental_load, require_rows
from tallyhouse.warehouse.store import Warehouse

# Staging table, feed, key and cursor of each incrementally staged receipt feed.
INCREMENTAL_FEEDS = {
    "receipt_lines": ("stg_receipt_lines_delta", ["billnum", "billitem"], "day"),
    "bill_items": ("stg_bill_items_delta", ["billnum", "billitem"], "calday"),
}


def stage_incremental_into(wh: Warehouse, feeds: dict[str, DataFrame]) -> list[tuple[str, int, str]]:
    """Upserts each receipt feed into its staging table after the stored cursor.

    Returns (feed, staged rows, stored cursor) per feed.
    """
    out = []
    for feed, (table, keys, cursor) in INCREMENTAL_FEEDS.items():
        incremental_load(wh, table, feeds[feed], keys, cursor)
        state = wh.cursor(table)
        out.append((feed, wh.count(table), state.last_load_value if state else None))
    return out


def stage_receipts_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stages receipt lines and bill items incrementally into a new warehouse."""
    f = Feeds(spark, source_dir)
    wh = Warehouse.fresh(spark, "stage-receipts")
    rows = stage_incremental_into(wh, {"receipt_lines": f.receipt_lines, "bill_items": f.bill_items})
    return spark.createDataFrame(rows, "table_name string, rows bigint, last_load_value string")


STAGE_RECEIPTS_INCREMENTAL_SQL = """
SELECT 'receipt_lines' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows, CAST(MAX(day) AS VARCHAR) AS last_load_value
FROM receipt_lines WHERE day IS NOT NULL
UNION ALL
SELECT 'bill_items', COUNT(*), CAST(MAX(calday) AS VARCHAR) FROM bill_items WHERE calday > DATE '1900-01-01'"""


def stage_csv_feeds_into(wh: Warehouse, paths: dict[str, str]) -> list:
    """Stages each CSV feed best effort into ``stg_<feed>``; a staged feed must hold rows.

    A feed that cannot be read or has too many malformed lines is skipped and keeps
    its previous staged rows; the others go on.
    """
    results = []
    for feed, path in paths.items():
        r = stage_best_effort(wh, f"stg_{feed}", path=path, schema=FEEDS[feed])
        require_rows(wh, f"stg_{feed}")
        results.append(StageResult(feed, r.status, r.rows, r.malformed, r.accepted, r.error))
    return results
