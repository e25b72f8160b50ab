"""Store reports: worked example and reference-query comparisons."""

from decimal import Decimal

from pyspark.sql import functions as F

import pytest

from tallyhouse.jobs import stores as jobs
from tallyhouse.plans import stores
from tallyhouse.schemas import FEEDS
from tests.helpers import assert_same_bag


def line(billnum, store, day, qty, gross, tax, month=None):
    month = month if month is not None else day // 100
    return (f"{billnum}-x", billnum, 1, 1, store, day, month, Decimal(gross), qty, gross, tax, 1)


@pytest.fixture(scope="module")
def example(spark):
    """Store M001 is 'North'; M009 is unknown. Promotion PA is worth 15.00, PX is unknown."""
    lines = spark.createDataFrame([
        line(1, "M001", 20210105, 2, "120.00", "20.00"),
        line(1, "M001", 20210105, 1, "60.00", " 10.00 "),
        line(2, "M001", 20210105, 3, "240.00", "40.00"),
        line(3, "M009", 20210106, 1, "12.00", "2.00"),
        line(4, "M001", 20210301, 1, "6.00", "1.00"),
    ], FEEDS["receipt_lines"])
    coupons = spark.createDataFrame([
        ("M001", 20210105, "k1", "PA", "p", "1"),
        ("M001", 20210105, "k2", "PA", "p", "1"),
        ("M001", 20210105, "k3", "PX", "p", "1"),
        ("M001", 20210107, "k4", "PA", "p", "2"),
    ], FEEDS["coupons"])
    promos = spark.createDataFrame([("PA", "a", "001", "p", "15.00")], FEEDS["promos"])
    traffic = spark.createDataFrame([
        ("M001", "05.01.2021", "100000", "f1", 30),
        ("M001", "5.1.2021", "110000", "f2", 10),
        ("M001", "07.01.2021", "100000", "f3", 10),
    ], FEEDS["traffic_frames"])
    shops = spark.createDataFrame([("M001", "North"), ("M001", None)], FEEDS["shops"])
    return lines, coupons, promos, traffic, shops


def test_finance_daily_example(example):
    lines, coupons, promos, traffic, shops = example
    rows = {r["store_code"]: tuple(r)[2:] for r in
            stores.finance_daily(lines, coupons, promos, traffic, shops, 202101, 202102).collect()}
    assert rows == {
        "M001": ("M001", "North", 2, 6, Decimal("420.00"), Decimal("70.00"), Decimal("30.00"),
                 Decimal("390.00"), 40),
        "M009": ("M009", "", 1, 1, Decimal("12.00"), Decimal("2.00"), Decimal("0.00"), Decimal("12.00"), 0),
    }


def test_shop_metrics_example(example):
    lines, coupons, promos, traffic, shops = example
    r = {x["store_code"]: x for x in
         stores.shop_metrics(lines, coupons, promos, traffic, shops, 202101, 202102).collect()}["M001"]
    assert (r["discount_amount"], r["revenue_after_discount"], r["traffic_count"], r["promo_items_count"]) == (
        Decimal("45.00"), Decimal("375.00"), 50, 4)
    assert (r["discount_share_pct"], r["avg_items_per_check"], r["conversion_rate_pct"],
            r["avg_check_amount"], r["revenue_per_visitor"]) == (
        Decimal("66.67"), Decimal("3.00"), Decimal("4.00"), Decimal("210.00"), Decimal("8.40"))


def test_lookup_never_multiplies_rows(example, spark):
    lines, _, _, _, shops = example
    from tallyhouse.operators.lookups import lookup

    out = lookup(lines, shops, {"store": "store_code"}, {"store_name": "store_name"}, default="")
    assert out.count() == lines.count()


def test_approximate_receipts_stay_within_five_percent(spark, sf_dir):
    approx = {(r["date"], r["store_code"]): r for r in jobs.approx_receipts_per_store_day(spark, sf_dir).collect()}
    exact = {(r["date"], r["store_code"]): r for r in jobs.agg_receipts_daily(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    for key, r in exact.items():
        a = approx[key]
        assert abs(a["checks_count"] - r["checks_count"]) <= 0.05 * r["checks_count"] + 0.5
        assert a["checks_count"] >= 1
        assert (a["items_sold"], a["revenue"]) == (r["items_sold"], r["revenue"])


REPORTS = [
    (jobs.agg_receipts_daily, jobs.AGG_RECEIPTS_DAILY_SQL),
    (jobs.agg_daily_discounts, jobs.AGG_DAILY_DISCOUNTS_SQL),
    (jobs.agg_daily_traffic, jobs.AGG_DAILY_TRAFFIC_SQL),
    (jobs.join_coupon_promo, jobs.JOIN_COUPON_PROMO_SQL),
    (jobs.dictionary_lookup, jobs.DICTIONARY_LOOKUP_SQL),
    (jobs.join_key_match, jobs.JOIN_KEY_MATCH_SQL),
    (jobs.finance_daily, jobs.FINANCE_DAILY_SQL),
    (jobs.shop_daily, jobs.SHOP_DAILY_SQL),
    (jobs.shop_metrics_rows, jobs.SHOP_METRICS_SQL),
    (jobs.shop_metrics_monthly, jobs.SHOP_METRICS_MONTHLY_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_reports_match_reference_queries(spark, any_dir, job, sql):
    assert assert_same_bag(job(spark, any_dir), any_dir, sql) > 0


def test_sort_report_order(spark, sf_dir):
    assert_same_bag(jobs.sort_report(spark, sf_dir), sf_dir, jobs.SORT_REPORT_SQL, order_by=["date", "store_code"])


def test_bill_reconciliation_matches_reference(spark, sf_dir):
    assert assert_same_bag(jobs.bill_reconciliation(spark, sf_dir), sf_dir, jobs.BILL_RECONCILIATION_SQL) > 0


def test_reconciliation_statuses(spark):
    lines = spark.createDataFrame([
        line(1, "M1", 20210105, 1, "10.00", "1.00"), line(2, "M1", 20210105, 1, "10.00", "1.00"),
        line(3, "M1", 20210105, 1, "10.00", "1.00"), line(4, "M1", 20210105, 1, "10.00", "1.00"),
    ], FEEDS["receipt_lines"]).withColumn("netval", F.lit(" 10.00"))
    bills = spark.createDataFrame([
        (1, 1, 1, 1, Decimal("10.00"), None, None, None),
        (2, 1, 1, 1, Decimal("9.99"), None, None, None),
        (3, 1, 1, 1, Decimal("5.00"), None, None, None), (3, 2, 1, 1, Decimal("5.00"), None, None, None),
        (5, 1, 1, 1, Decimal("1.00"), None, None, None),
    ], FEEDS["bill_items"])
    got = {r["billnum"]: r["status"] for r in stores.bill_reconciliation(lines, bills).collect()}
    assert got == {1: "matched", 2: "amount_differs", 3: "lines_differ", 4: "only_receipts", 5: "only_bills"}


def test_monthly_receipts_from_daily_sketches(spark, sf_dir):
    approx = {(r["month"], r["store_code"]): r["checks_count"]
              for r in jobs.approx_receipts_per_store_month(spark, sf_dir).collect()}
    from pyspark.sql import functions as F2

    from tallyhouse.functions import month_key, yyyymmdd_to_date
    from tallyhouse.tables import read_feed

    lines = read_feed(spark, sf_dir, "receipt_lines")
    exact = {(r["month"], r["store"]): r["n"] for r in lines.groupBy(
        month_key(yyyymmdd_to_date("day")).alias("month"), "store").agg(
        F2.count_distinct("billnum").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - n) <= 0.05 * n + 0.5 for k, n in exact.items())


def test_finance_and_shop_daily_agree_where_months_match(spark, sf_dir):
    keys = ["date", "store_code"]
    shared = ["store_name", "checks_count", "items_sold", "revenue", "traffic_count"]
    fin = jobs.finance_daily(spark, sf_dir).select(*keys, "month", *shared)
    shop = jobs.shop_daily(spark, sf_dir).select(*keys, "month", *shared)
    # A store-day whose lines all carry the stored month of their day is the same row in both.
    mixed = shop.groupBy(*keys).count().where("count > 1").select(*keys)
    fin_same = fin.join(mixed, keys, "left_anti")
    shop_same = shop.join(mixed, keys, "left_anti").join(fin_same.select(*keys, "month"), keys + ["month"], "left_semi")
    assert shop_same.count() > 0
    assert shop_same.exceptAll(fin_same).count() == 0
