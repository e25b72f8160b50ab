"""Loads on a small month-partitioned table of (key, date, value) rows.

Each case starts from (1, 01-10, a), (2, 02-10, b), (NULL, 02-10, n) with the cursor
at 02-10; the values identify the rows.
"""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tallyhouse.warehouse.loads import (
    LoadError,
    full_load,
    incremental_load,
    merge_files,
    partition_load,
    replace_partitions,
    require_rows,
    upsert,
)
from tallyhouse.warehouse.store import Warehouse, by_month

SCHEMA = "key int, date date, value string"
MONTHLY = by_month("date")


def d(mmdd):
    return dt.date(2021, int(mmdd[:2]), int(mmdd[3:]))


@pytest.fixture
def wh(spark):
    w = Warehouse.fresh(spark, "test-loads")
    start = spark.createDataFrame([(1, d("01-10"), "a"), (2, d("02-10"), "b"), (None, d("02-10"), "n")], SCHEMA)
    full_load(w, "t", start, partitioning=MONTHLY)
    w.save_cursor("t", "2021-02-10", 3)
    return w


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def values(wh):
    return sorted(r["value"] for r in wh.read("t").collect())


def test_replace_with_empty_source_empties_the_table(wh, spark):
    full_load(wh, "t", rows(spark, []), partitioning=MONTHLY)
    assert values(wh) == []
    with pytest.raises(LoadError):
        require_rows(wh, "t")


def test_append_keeps_duplicates(wh, spark):
    full_load(wh, "t", rows(spark, [(1, d("01-10"), "a")]), truncate=False, partitioning=MONTHLY)
    assert values(wh) == ["a", "a", "b", "n"]


def test_partition_replace_touches_one_month(wh, spark):
    january = wh.read("t", parts=[202101]).inputFiles()
    result = partition_load(wh, "t", rows(spark, [(5, d("02-28"), "c"), (6, d("03-01"), "d")]), "2021-02", MONTHLY)
    assert values(wh) == ["a", "c"]
    assert result.rows_outside == 1
    assert january == wh.read("t", parts=[202101]).inputFiles()


def test_partition_replace_with_empty_month_changes_nothing(wh, spark):
    result = partition_load(wh, "t", rows(spark, [(6, d("03-01"), "d")]), "2021-02", MONTHLY)
    assert result.status == "no data"
    assert values(wh) == ["a", "b", "n"]


def test_partition_add(wh, spark):
    partition_load(wh, "t", rows(spark, [(6, d("03-01"), "d")]), "2021-03", MONTHLY)
    assert values(wh) == ["a", "b", "d", "n"]


def test_upsert_duplicate_batch_keys_all_survive(wh, spark):
    r = upsert(wh, "t", rows(spark, [(2, d("02-11"), "c"), (2, d("02-11"), "d")]), ["key"], MONTHLY)
    assert values(wh) == ["a", "c", "d", "n"]
    assert (r.deleted, r.inserted) == (1, 2)


def test_upsert_null_key_never_replaces(wh, spark):
    r = upsert(wh, "t", rows(spark, [(None, d("02-11"), "m")]), ["key"], MONTHLY)
    assert values(wh) == ["a", "b", "m", "n"]
    assert r.deleted == 0


def test_upsert_key_changing_month_leaves_old_month_empty(wh, spark):
    upsert(wh, "t", rows(spark, [(1, d("02-12"), "c")]), ["key"], MONTHLY)
    assert values(wh) == ["b", "c", "n"]
    assert wh.months("t") == {202102}


def test_truncate_first_replaces_and_keeps_cursor(wh, spark):
    upsert(wh, "t", rows(spark, [(9, d("01-01"), "z")]), ["key"], MONTHLY, truncate_first=True)
    assert values(wh) == ["z"]
    assert wh.cursor("t").last_load_value == "2021-02-10"


def test_truncate_first_with_empty_batch_keeps_rows(wh, spark):
    r = upsert(wh, "t", rows(spark, []), ["key"], MONTHLY, truncate_first=True)
    assert r.status == "no data" and values(wh) == ["a", "b", "n"]


def test_incremental_load_after_cursor_and_rerun(wh, spark):
    source = rows(spark, [(3, d("02-10"), "late"), (4, None, "x"), (2, d("02-11"), "c")])
    r = incremental_load(wh, "t", source, ["key"], "date", MONTHLY)
    assert values(wh) == ["a", "c", "n"]
    assert wh.cursor("t").last_load_value == "2021-02-11"
    assert wh.cursor("t").rows_loaded == 4 and r.inserted == 1
    again = incremental_load(wh, "t", source, ["key"], "date", MONTHLY)
    assert again.status == "no data" and values(wh) == ["a", "c", "n"]


def test_cursor_state_survives_a_new_session_view(wh, spark):
    incremental_load(wh, "t", rows(spark, [(2, d("02-11"), "c")]), ["key"], "date", MONTHLY)
    reopened = Warehouse(spark, wh.root)
    assert reopened.cursor("t").last_load_value == "2021-02-11"
    assert sorted(r["value"] for r in reopened.read("t").collect()) == ["a", "c", "n"]


def test_failed_load_keeps_old_rows_and_cursor(wh, spark):
    bad = spark.createDataFrame([(7, "2021-02-20", "q")], "key int, date string, value string") \
        .withColumn("date", F.to_date("date", "yyyyMMdd"))  # does not parse: the write fails
    with pytest.raises(Exception):
        incremental_load(wh, "t", bad, ["key"], "date", MONTHLY)
    assert values(wh) == ["a", "b", "n"]
    assert wh.cursor("t").last_load_value == "2021-02-10"


def test_required_columns_reject_the_load(wh, spark):
    with pytest.raises(LoadError):
        upsert(wh, "t", rows(spark, [(None, d("02-11"), "m")]), ["key"], MONTHLY, required=["key"])
    assert values(wh) == ["a", "b", "n"]


def test_replace_partitions_drops_a_month_that_became_empty(wh, spark):
    replace_partitions(wh, "t", rows(spark, [(1, d("01-11"), "j")]), [202101, 202102], MONTHLY)
    assert values(wh) == ["j"]
    with pytest.raises(LoadError):
        replace_partitions(wh, "t", rows(spark, [(1, d("03-11"), "m")]), [202101], MONTHLY)


def test_sorted_copy_splits_a_hot_store_over_several_files(spark):
    from tallyhouse.warehouse.serving import publish

    # Made-up receipts where one store holds 40% of the rows.
    df = spark.range(20000).select(
        F.when(F.col("id") % 5 < 2, F.lit("K101")).otherwise(F.format_string("K%03d", F.col("id") % 50 + 102))
        .alias("store"), F.col("id").alias("billnum"))
    w = Warehouse.fresh(spark, "serving-test")
    # Small data would be merged back into one partition; large data keeps its ranges.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        publish(w, "copy", df, ["store", "billnum"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = (w.read("copy").withColumn("file", F.input_file_name()).groupBy("file")
             .agg(F.min("store").alias("lo"), F.max("store").alias("hi"), F.count_if(F.col("store") == "K101")
                  .alias("hot")).orderBy("lo", "hi").collect())
    assert sum(1 for f in files if f["hot"]) >= 2
    for a, b in zip(files, files[1:]):
        assert a["hi"] <= b["lo"]


def test_upsert_with_non_null_keys_is_idempotent(wh, spark):
    batch = rows(spark, [(2, d("02-11"), "c"), (7, d("03-02"), "e"), (7, d("03-02"), "e")])
    upsert(wh, "t", batch, ["key"], MONTHLY)
    once = sorted(tuple(r) for r in wh.read("t").collect() if r["key"] is not None)
    upsert(wh, "t", batch, ["key"], MONTHLY)
    assert sorted(tuple(r) for r in wh.read("t").collect() if r["key"] is not None) == once


@pytest.mark.parametrize("table_exists", [True, False])
def test_load_stopped_before_its_cursor_is_repeated_once(wh, spark, table_exists):
    table = "t" if table_exists else "new"
    batch = rows(spark, [(None, d("02-11"), "p"), (2, d("02-11"), "c"), (None, d("03-01"), "q")])

    def stop():
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        incremental_load(wh, table, batch, ["key"], "date", MONTHLY, after_data=stop)
    assert (wh.cursor(table).last_load_value if table_exists else wh.cursor(table)) == ("2021-02-10" if table_exists else None)
    for _ in range(2):
        incremental_load(wh, table, batch, ["key"], "date", MONTHLY)
        assert sorted(r["value"] for r in wh.read(table).collect()) == (["a", "c", "n", "p", "q"] if table_exists else ["c", "p", "q"])
    assert wh.cursor(table).last_load_value == "2021-03-01"


def test_writers_that_opened_early_lose_no_load(wh, spark):
    writers = [Warehouse(spark, wh.root) for _ in range(6)]
    with ThreadPoolExecutor(6) as pool:  # each loads a month of its own
        list(pool.map(lambda i: replace_partitions(writers[i], "t", rows(spark, [(i + 10, d(f"{i + 3:02d}-01"), str(i))] * 2), [202103 + i], MONTHLY), range(6)))
    upsert(writers[0], "t", rows(spark, [(2, d("02-11"), "c")]), ["key"], MONTHLY)
    upsert(writers[1], "t", rows(spark, [(1, d("02-11"), "d")]), ["key"], MONTHLY)
    for reader in (wh, writers[5], Warehouse(spark, wh.root)):
        assert sorted(r["value"] for r in reader.read("t").collect()) == sorted([*"001122334455", "c", "d", "n"])


def test_tables_are_found_by_a_catalog_that_forgot_them(wh, spark):
    reopened = Warehouse(spark, wh.root, database=f"{wh.database}_again")
    assert reopened.exists("t") and not reopened.exists("other")
    assert sorted(r["value"] for r in reopened.read("t").collect()) == ["a", "b", "n"]


def test_small_loads_leave_few_files(wh, spark):
    for i in range(5):
        upsert(wh, "t", rows(spark, [(i, d("02-11"), str(i))]), ["key"], MONTHLY)
    assert len(wh.read("t", parts=[202102]).inputFiles()) == 1
    for _ in range(3):
        full_load(wh, "t", rows(spark, [(9, d("02-12"), "z")]), truncate=False, partitioning=MONTHLY)
    before = values(wh)
    assert merge_files(wh, "t", most_files=2) == 1 and merge_files(wh, "t", most_files=2) == 0
    assert values(wh) == before
