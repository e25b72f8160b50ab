"""Physical plans: filters reach the scans, no Python evaluation, bounded broadcasts."""

import contextlib
import io
import re

import pytest

from tallyhouse.functions import in_months
from tallyhouse.jobs import cleansing, planning, quality, stores
from tallyhouse.plans.stores import receipts_daily
from tallyhouse.tables import read_feed


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PURE_JOBS = [
    planning.plan_fact_rows, planning.plan_fact_monthly, planning.plan_fact_daily,
    planning.plan_fact_dashboard_rows, planning.top_product_per_region, planning.dictionary_lookup_composite,
    stores.finance_daily, stores.shop_daily, stores.shop_metrics_rows, stores.shop_metrics_monthly,
    stores.agg_receipts_daily, stores.approx_receipts_per_store_day, stores.bill_reconciliation,
    cleansing.prep_receipts, cleansing.prep_traffic, quality.check_value_fits,
]


@pytest.mark.parametrize("job", PURE_JOBS, ids=[j.__name__ for j in PURE_JOBS])
def test_no_python_evaluation(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_month_filters_reach_the_sales_and_plan_scans(spark, sf_dir):
    text = plan_text(planning.plan_fact_rows(spark, sf_dir))
    assert "GreaterThanOrEqual(date,2021-01-01)" in text and "LessThan(date,2021-03-01)" in text
    # The plan feed is read with the same bounds and only with the columns it needs.
    assert "ReadSchema: struct<date:date,region:string,matdirec:string,quantity:int,distr_chan:string>" in text


def test_best_seller_window_is_limited_before_the_shuffle(spark, sf_dir):
    assert "WindowGroupLimit" in plan_text(planning.top_product_per_region(spark, sf_dir))


def test_store_reports_push_stored_month_and_coupon_days(spark, sf_dir):
    # Store activity sums its receipts first, then reads visitors only over their days.
    daily = plan_text(receipts_daily(read_feed(spark, sf_dir, "receipt_lines"), 202101, 202102, by_stored_month=True))
    assert "GreaterThanOrEqual(month,202101)" in daily and "LessThanOrEqual(month,202102)" in daily
    # Finance reads coupons only over the days its receipts span.
    assert "GreaterThanOrEqual(coupon_date," in plan_text(stores.finance_daily(spark, sf_dir))
    assert re.search(r"Condition : .*>= 20\d\d-", plan_text(stores.shop_daily(spark, sf_dir)))
    metrics = plan_text(stores.shop_metrics_rows(spark, sf_dir))
    assert "GreaterThanOrEqual(coupon_date,20210101)" in metrics and "LessThanOrEqual(coupon_date,20210228)" in metrics


def test_fixed_size_dictionaries_are_broadcast(spark, sf_dir):
    text = plan_text(stores.shop_daily(spark, sf_dir))
    assert "BroadcastExchange" in text and "BroadcastHashJoin" in text


def test_scans_read_only_needed_columns(spark, sf_dir):
    text = plan_text(stores.agg_daily_traffic(spark, sf_dir))
    assert "ReadSchema: struct<plant:string,date:string,quantity:int>" in text


def test_sales_of_the_mart_are_shuffled_once(spark, sf_dir):
    df = planning.plan_fact_rows(spark, sf_dir)
    df.collect()  # the final adaptive plan shows reused stages
    assert "ReusedExchange" in plan_text(df)


def test_labelled_reports_read_the_sales_once(spark, sf_dir):
    for job in (planning.plan_fact_daily, planning.plan_fact_monthly):
        text = plan_text(job(spark, sf_dir))
        assert "pos_sales" not in text  # the mart behind it was computed once, before


def test_month_replacement_pushes_its_filter(spark, sf_dir):
    month = read_feed(spark, sf_dir, "pos_sales").where(in_months("date", ["2021-03"]))
    assert "GreaterThanOrEqual(date,2021-03-01)" in plan_text(month)
