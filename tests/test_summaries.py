import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import summaries
from tallyhouse.operators import drift
from tallyhouse.plans import periods
from tallyhouse.warehouse.store import Warehouse
from tests.helpers import assert_same_bag, duck_rows


@pytest.mark.parametrize("job", ["receipts_any_period", "coupon_audit", "promotion_uplift"])
def test_job_matches_reference(spark, any_dir, job):
    result = getattr(summaries, job)(spark, any_dir)
    assert assert_same_bag(result, any_dir, getattr(summaries, f"{job.upper()}_SQL")) > 100


def test_receipts_count_once_in_each_period(spark):
    days = [20210131, 20210201, 20210201, 20210415, None]
    lines = spark.createDataFrame([("K", 1, d) for d in days] + [(None, 1, 20210131)], "store string, billnum long, day int")
    got = {(r.store_code, r.period, str(r.period_start)): r.receipts for r in periods.receipts_per_period(periods.receipt_days(lines)).collect()}
    assert got["K", "year", "2021-01-01"] == got["K", "quarter", "2021-01-01"] == got["K", "quarter", "2021-04-01"] == 1
    assert got["K", "week", "2021-01-25"] == got["K", "week", "2021-02-01"] == got[None, "month", "2021-01-01"] == 1


def test_either_filter_reads_a_small_part(spark, any_dir):
    report = summaries.receipts_by_store_or_day(spark, any_dir).toPandas()
    total = len(duck_rows(any_dir, "SELECT 1 FROM receipt_lines WHERE day IS NOT NULL")[1])
    for _, values in report.groupby("filter_column"):
        assert values.rows.sum() == total and (values.rows_read >= values.rows).all()
        assert (values.rows_read.mean() - values.rows.mean()) / total <= 0.25


def test_drift_matches_exact_distances(spark, any_dir):
    shown = {(r.table_name, r.column_name, r.month): r for r in summaries.value_drift(spark, any_dir).collect()}
    con = duckdb.connect()
    values = con.execute(f"""SELECT year(d) * 100 + month(d) AS m, list(v) FROM (SELECT CAST(strptime(CAST(day AS VARCHAR), '%Y%m%d') AS DATE) AS d,
        netval_with_vat AS v FROM '{any_dir}/receipt_lines.parquet') WHERE d IS NOT NULL AND v IS NOT NULL GROUP BY 1 ORDER BY 1""").fetchall()
    assert len(values) > 3
    for (before, old), (month, new) in zip(values, values[1:]):
        if (month // 100 * 12 + month % 100) - (before // 100 * 12 + before % 100) == 1:
            exact = max(abs(sum(v <= x for v in old) / len(old) - sum(v <= x for v in new) / len(new)) for x in sorted({*old, *new})[::max(1, len(old) // 300)])
            row = shown["receipt_lines", "netval_with_vat", month]
            assert (row.value_count, row.previous_count) == (len(new), len(old)) and abs(row.distance - exact) < 0.02


def test_a_shifted_column_is_reported(spark):
    day = lambda month: F.lit(dt.date(2021, month, 5))
    rows = spark.range(3000).select((F.col("id") % 100).alias("same"), (F.col("id") % 100 + 30).alias("moved"))
    months = [drift.monthly_values(rows, day(m), {"same": F.col("same"), "price": F.col("moved" if m == 3 else "same")}) for m in (1, 2, 3, 5)]
    summed = months[0].union(months[1]).union(months[2]).union(months[3]).withColumn("table_name", F.lit("t"))
    got = {(r.column_name, r.month): (round(r.distance, 2), r.drifted) for r in drift.value_drift(summed).collect()}
    assert got == {("same", 202102): (0.0, False), ("same", 202103): (0.0, False), ("price", 202102): (0.0, False), ("price", 202103): (0.3, True)}


def test_joins_on_the_key_leave_stored_rows_in_place(spark):
    wh = Warehouse.fresh(spark, "by-key")
    stored = wh.write_by_key("t", spark.range(1000).withColumn("v", F.col("id") % 7), "id", buckets=8)
    plan = stored.join(spark.range(0, 1000, 3).hint("merge"), "id")._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 8 out of 8" in plan and plan.count("Exchange") == 1, plan
