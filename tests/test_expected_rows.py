"""Small feeds, made up for the tests, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from tallyhouse.jobs import loads, planning, stores
from tests.helpers import feeds


def line(item, receipt, store, day, amount, qty):
    return (item, receipt, 1, 7, store, day, day // 100, Decimal(amount), qty, amount, "1.00", 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    day = dt.date(2021, 1, 5)
    return feeds(
        spark, tmp_path_factory.mktemp("feeds") / "small",
        receipt_lines=[line("a", 1, "S1", 20210105, "10.00", 1), line("b", 1, "S1", 20210105, "5.00", 2),
                       line("c", 2, "S1", 20210105, "1.00", 1), line("d", 3, "S2", 20210203, "8.00", 4),
                       line("e", 4, "S1", 20210301, "9.00", 1)],
        bill_items=[(1, 1, 7, 1, Decimal(1), Decimal(0), Decimal(1), day), (1, 2, 7, 1, Decimal(1), Decimal(0), Decimal(1), day),
                    (9, 1, 7, 1, Decimal(1), Decimal(0), Decimal(1), day)],
        coupons=[("S1", 20210105, "k1", "P", "7", "1"), ("S1", 20210105, "k2", "Q", "7", "2"), ("S1", 20210105, "k3", None, "7", "2"),
                 ("S2", 20210203, "k4", "missing", "7", "3"), ("S2", 20210301, "k5", "Q", "7", "3")],
        promos=[("P", "twice", "1", "7", "2.00"), ("P", "twice", "1", "7", "3.00"), ("Q", "once", "1", "7", "1.50")],
        shops=[("S1", "First")],
        traffic_frames=[("S1", "05.01.2021", "100000", "f", 20), ("S1", "05.01.2021", "110000", "f", 5), ("S2", "04.02.2021", "100000", "f", 9)],
        pos_sales=[(day, "R", "m", "10", 1, "1", "1"), (day, "R", "m", "20", 1, "1", "2"), (day, None, "m", "10", 1, "1", "3")],
        prices=[("m", "R", "10", "4.50"), (None, "R", "10", "9.00")])


def rows(df):
    return sorted((tuple(str(v) if isinstance(v, (Decimal, dt.date)) else v for v in row) for row in df.collect()), key=str)


def test_shop_daily(spark, folder):
    assert rows(stores.shop_daily(spark, folder)) == [
        ("2021-01-05", 202101, "S1", "First", 2, 4, "16.00", 25), ("2021-02-03", 202102, "S2", "", 1, 4, "8.00", 0)]


def test_shop_metrics_monthly(spark, folder):
    # revenue, discount, revenue after it, items, receipts, visitors, coupons, then the ratios; the first is coupons by items
    assert rows(stores.shop_metrics_monthly(spark, folder)) == [
        (202101, "S1", "First", "16.00", "6.50", "9.50", 4, 2, 25, 3, "75.00", "2.00", "8.00", "8.00", "0.64"),
        (202102, "S2", "", "8.00", "0.00", "8.00", 4, 1, 9, 1, "25.00", "4.00", "11.11", "8.00", "0.89"),
        (202103, "S1", "First", "9.00", "0.00", "9.00", 1, 1, 0, 0, "0.00", "1.00", "0.00", "9.00", "0.00")]


def test_a_doubled_promotion_counts_both_values(spark, folder):
    assert rows(stores.agg_daily_discounts(spark, folder)) == [("2021-01-05", "S1", "6.50"), ("2021-03-01", "S2", "1.50")]


def test_receipts_found_in_the_other_system(spark, folder):
    assert rows(stores.join_key_match(spark, folder)) == [("a", 1, True), ("b", 1, True), ("c", 2, False), ("d", 3, False), ("e", 4, False)]


def test_price_by_all_three_codes(spark, folder):
    assert rows(planning.dictionary_lookup_composite(spark, folder)) == [("1", "1", "4.50"), ("1", "2", "0.00"), ("1", "3", "0.00")]


def test_rows_outside_the_months_share_one_partition(spark, folder):
    assert rows(loads.default_partition_write(spark, folder)) == [(0, 1), (202101, 3), (202102, 1)]
