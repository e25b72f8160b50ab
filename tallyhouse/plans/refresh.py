"""The whole warehouse run as one Spark application.

Order: stage the CSV feeds (best effort), stage the remote feeds (strict), stage the
receipt feeds incrementally, cleanse, reload the dimensions, load the facts
incrementally, build the monthly marts and publish the serving copies. A row-count
gate follows each group and the first failure stops the run.

Every step is safe to repeat: staging, cleansing, dimensions, marts and serving
copies are rebuilt whole and replaced on success; facts load only rows after their
stored cursors, which move after the data. A run stopped at any point
and started again therefore ends with the tables of one uninterrupted run, and a
second run on unchanged feeds changes no data. A run may also go on where a stopped
one ended (``resume``) instead of repeating its finished steps.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import month_keys
from tallyhouse.jobs.cleansing import cleanse_into
from tallyhouse.jobs.marts import MIN_MART_ROWS, load_dimensions_into, publish_copies, store_plan_fact
from tallyhouse.jobs.staging import stage_incremental_into
from tallyhouse.operators import cleansing
from tallyhouse.schemas import FEEDS, STG_TRAFFIC
from tallyhouse.sources.staging import Feed, StageError, stage_best_effort, stage_strict
from tallyhouse.warehouse.catalog import FACTS
from tallyhouse.warehouse.loads import LoadError, incremental_load, require_rows
from tallyhouse.warehouse.store import NO_MONTH, Warehouse

CSV_FEEDS = ("receipt_lines", "coupons", "prices", "products", "promos", "region_names", "shops")
REMOTE_FEEDS = ("channels", "plans", "pos_sales", "traffic_frames")
# Staged shapes of the remote feeds: as the feed, except that traffic keeps its day and
# time as text under their own names.
REMOTE_STAGING = {**{name: FEEDS[name] for name in REMOTE_FEEDS}, "traffic_frames": STG_TRAFFIC}


@dataclass
class RefreshSources:
    """Where the feeds come from: CSV paths and remote-database readers.

    ``incremental`` holds the readers of the receipt feeds staged after their cursors
    ('receipt_lines', 'bill_items').
    """

    csv_paths: dict[str, str]
    remote: dict[str, Feed]
    incremental: dict[str, Feed]
    months: list[str] = field(default_factory=lambda: ["2021-01", "2021-02"])


def _staged(wh: Warehouse, feed: str) -> DataFrame:
    return wh.read(f"stg_{feed}")


def _after_mark(wh: Warehouse, fact: str, lines: DataFrame) -> DataFrame:
    """Staged lines after the fact's cursor, compared as stored so that the scan skips the rest."""
    mark = wh.cursor(FACTS[fact].name)
    if mark is None or mark.last_load_value is None:
        return lines
    return lines.where(F.col("day") > int(mark.last_load_value.replace("-", "")))


STEPS = "refresh_steps"  # the tables that a stopped run has finished, by step


class _Progress:
    """Rows of the tables written so far; with ``resume`` also kept in the warehouse until the run ends."""

    def __init__(self, wh: Warehouse, resume: bool):
        self.wh, self.resume = wh, resume
        known = wh.exists(STEPS)
        self.rows = [tuple(r) for r in wh.read(STEPS).collect()] if resume and known else []
        if known and not resume:
            self.end()

    def has(self, step: str) -> bool:
        return any(name == step for name, _, _ in self.rows)

    def finish(self, step: str, written: dict[str, int]) -> None:
        self.rows += [(step, table, rows) for table, rows in written.items()]
        if self.resume:
            steps = self.wh.spark.createDataFrame(self.rows, "step string, table_name string, rows bigint")
            self.wh.write(STEPS, steps.coalesce(1))

    def end(self) -> None:
        self.wh.empty(STEPS, {NO_MONTH})


def warehouse_refresh(spark: SparkSession, wh: Warehouse, sources: RefreshSources,
                      min_mart_rows: int = MIN_MART_ROWS,
                      on_step: Callable[[str], None] | None = None, resume: bool = False) -> DataFrame:
    """Runs every step in order; returns one row per table written: table_name, rows.

    With ``resume`` finished steps are noted, and a run that was stopped goes on after them
    with the feeds it had staged. Start without it to read the feeds anew, for example after
    a gate has refused them.
    """
    step = on_step or (lambda name: None)
    progress = _Progress(wh, resume)

    # 1. CSV feeds, best effort: a skipped feed keeps its previous staged rows.
    for feed in CSV_FEEDS:
        if progress.has(f"stage:{feed}"):
            continue
        result = stage_best_effort(wh, f"stg_{feed}", path=sources.csv_paths[feed], schema=FEEDS[feed])
        progress.finish(f"stage:{feed}", {f"stg_{feed}": require_rows(wh, f"stg_{feed}")})
        step(f"stage:{feed}:{result.status}")

    # 2. Remote feeds, strict: the first failure stops the run.
    for feed in REMOTE_FEEDS:
        if progress.has(f"stage:{feed}"):
            continue
        result = stage_strict(wh, f"stg_{feed}", sources.remote[feed], REMOTE_STAGING[feed])
        if result.rows < 1:
            raise StageError(f"stg_{feed} is empty")
        progress.finish(f"stage:{feed}", {f"stg_{feed}": result.rows})
        step(f"stage:{feed}")

    # 3. Receipt feeds after their stored cursors.
    if not progress.has("stage:incremental"):
        feeds = {name: read(spark) for name, read in sources.incremental.items()}
        progress.finish("stage:incremental", {f"stg_{feed}_delta": rows for feed, rows, _ in stage_incremental_into(wh, feeds)})
        step("stage:incremental")

    # 4. Cleansing, with a gate on each cleansed table.
    if not progress.has("cleanse"):
        progress.finish("cleanse", dict(cleanse_into(wh, {
            "coupons": _staged(wh, "coupons"), "promos": _staged(wh, "promos"),
            "prices": _staged(wh, "prices"), "traffic": _staged(wh, "traffic_frames")})))
        step("cleanse")

    # 5. Dimensions, reloaded whole with type, key and length checks.
    if not progress.has("dimensions"):
        dims = {n: _staged(wh, n) for n in ("channels", "prices", "products", "promos", "region_names", "shops")}
        loaded = load_dimensions_into(wh, dims)
        for name, status, _ in loaded:
            if status != "loaded":
                raise LoadError(f"dimension {name} failed its checks")
        progress.finish("dimensions", {name: rows for name, _, rows in loaded})
        step("dimensions")

    # 6. Facts, incrementally after their cursors.
    receipts = cleansing.prep_receipts(_after_mark(wh, "receipts", wh.read("stg_receipt_lines_delta")))
    fact_inputs = {
        "sales": _staged(wh, "pos_sales"),
        "plan": _staged(wh, "plans"),
        "receipts": receipts,
        "coupons": wh.read("prep_coupons"),
        "traffic": wh.read("prep_traffic"),
        "bills_item": wh.read("stg_bill_items_delta"),
    }
    for fact, source in fact_inputs.items():
        if progress.has(f"fact:{fact}"):
            continue
        spec = FACTS[fact]
        incremental_load(wh, spec.name, source, spec.keys, spec.cursor, spec.partitioning,
                         required=spec.required, after_data=lambda f=fact: step(f"fact:{f}:data"))
        progress.finish(f"fact:{fact}", {fact: require_rows(wh, spec.name)})
        step(f"fact:{fact}")

    # 7. Monthly marts, gated on their minimum size.
    # Only the folders of the mart months are read from the month-partitioned facts.
    keys = month_keys(sources.months)
    if not progress.has("marts"):
        counts = store_plan_fact(wh, wh.read("sales", parts=keys), wh.read("plan", parts=keys), wh.read("product"),
                                 sources.months, min_mart_rows)
        progress.finish("marts", {f"plan_fact_{key}": counts[key] for key in keys})
        step("marts")

    # 8. Serving copies, each switched only when complete.
    tables = {
        "receipts": wh.read("receipts"),
        "traffic": wh.read("traffic"),
        "coupons": wh.read("coupons"),
        "promos": wh.read("promos"),
        "plan_fact": wh.read("plan_fact", parts=keys),
    }
    if not progress.has("serving"):
        progress.finish("serving", {f"serving_{name}": rows for name, rows in publish_copies(wh, tables)})
        step("serving")

    if resume:
        progress.end()
    return spark.createDataFrame(sorted((table, rows) for _, table, rows in progress.rows), "table_name string, rows bigint")
