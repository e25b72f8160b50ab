"""Streams stopped and restarted between arrivals count every row once."""

from pyspark.sql import functions as F

from tallyhouse.config import fresh_location
from tallyhouse.functions import dotted_to_date, yyyymmdd_to_date
from tallyhouse.jobs.stores import agg_daily_traffic, agg_receipts_daily
from tallyhouse.schemas import FEEDS
from tallyhouse.streaming import deliveries
from tallyhouse.streaming.coupons import LABELLED, start_labelling
from tallyhouse.streaming.receipts import run_receipts_stream
from tallyhouse.streaming.traffic import run_traffic_stream
from tallyhouse.tables import read_feed
from tallyhouse.warehouse.loads import full_load
from tallyhouse.warehouse.store import Warehouse


def _two_rounds(spark, small_dir, name, day, run):
    """Earlier days arrive first; the stream stops, the rest arrives, the stream restarts."""
    inbox = fresh_location(spark, f"inbox-{name}")
    table = read_feed(spark, small_dir, name)
    early = F.coalesce(day < F.lit("2021-01-15").cast("date"), F.lit(False))
    wh = Warehouse.fresh(spark, f"stream-{name}")
    checkpoint = wh.root + "/_checkpoint"
    table.where(early).repartition(3).write.parquet(inbox + "/round=1")
    run(wh, inbox, checkpoint)
    table.where(~early).repartition(3).write.parquet(inbox + "/round=2")
    run(wh, inbox, checkpoint)
    return run(wh, inbox, checkpoint)  # a third start finds nothing new


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_receipts_stream_equals_batch(spark, small_dir):
    got = _two_rounds(spark, small_dir, "receipt_lines", yyyymmdd_to_date("day"),
                      lambda wh, src, ck: run_receipts_stream(spark, wh, src, ck, max_files_per_trigger=2))
    assert bag(got) == bag(agg_receipts_daily(spark, small_dir))


def test_traffic_stream_equals_batch(spark, small_dir):
    got = _two_rounds(spark, small_dir, "traffic_frames", dotted_to_date("date"), lambda wh, src, ck: run_traffic_stream(wh, src, ck))
    assert bag(got.select("store_code", "date", "traffic_count")) == bag(agg_daily_traffic(spark, small_dir))


def test_deliveries_load_each_file_once(spark, tmp_path):
    """Made-up receipt lines; the second delivery brings a line from before the first one's last day."""
    line = lambda bill, day: (f"{bill}-1", bill, 1, 5, "K1", day, 202101, None, 1, "1.00", None, 1)
    deliver = lambda number, *lines: spark.createDataFrame(lines, FEEDS["receipt_lines"]).coalesce(1).write.parquet(f"{tmp_path}/in/delivery={number}")
    wh = Warehouse.fresh(spark, "deliveries-test")
    load = lambda: deliveries.load_deliveries(wh, f"{tmp_path}/in", wh.root + "/_checkpoint")
    deliver(1, line(1, 20210110), line(1, 20210110), line(2, None))
    load()
    deliver(2, line(3, 20210105), line(4, 20210111))
    for _ in range(2):
        load()
        assert sorted(tuple(r) for r in deliveries.delivery_report(wh).collect()) == [(1, 3, 0), (2, 2, 1)]
    assert sorted(r.billnum for r in deliveries.delivered_receipts(wh).collect()) == [1, 1, 2, 3, 4]


def test_delivered_lines_are_written_by_the_tasks_that_read_them(spark, tmp_path):
    """Made-up receipt lines in three files, each read by a task of its own: none are moved to another task."""
    lines = spark.range(300).selectExpr("id AS billnum", "20210105 AS day", "'1.00' AS netval")
    lines.repartition(3).write.parquet(f"{tmp_path}/in/delivery=1")
    wh = Warehouse.fresh(spark, "deliveries-test")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    try:
        deliveries.load_deliveries(wh, f"{tmp_path}/in", wh.root + "/_checkpoint")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    loaded = deliveries.delivered_receipts(wh)
    assert len(loaded.inputFiles()) == 3
    assert sorted(r.billnum for r in loaded.collect()) == list(range(300))


def test_labels_follow_a_renamed_store(spark, tmp_path):
    wh = Warehouse.fresh(spark, "labels-test")
    stores = lambda name: spark.createDataFrame([("K1", name), ("K1", None), ("K1", "z")], FEEDS["shops"])
    full_load(wh, "stores", stores("Old"))
    full_load(wh, "promos", spark.createDataFrame([("P", None, "002", None, None), ("P", None, "001", None, None)], FEEDS["promos"]))
    full_load(wh, "promo_types", spark.createDataFrame([("001", "Sale")], "promo_type string, type_name string"))
    arrive = lambda *rows: spark.createDataFrame(rows, FEEDS["coupons"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    arrive(("K1", 20210101, "1", "P", None, None), ("K9", None, "2", None, None, None))
    query = start_labelling(wh, f"{tmp_path}/in", wh.root + "/_checkpoint")
    try:
        query.processAllAvailable()
        full_load(wh, "stores", stores("New"))
        arrive(("K1", 20210102, "3", "P", None, None))
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r.coupon_number: (r.store_name, r.promo_type, r.promo_type_name) for r in wh.read(LABELLED).collect()}
    assert got == {"1": ("Old", "001", "Sale"), "2": ("", "", ""), "3": ("New", "001", "Sale")}
