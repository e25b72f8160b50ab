"""Cleansing and data-quality jobs."""

import pytest

from tallyhouse.jobs import cleansing as cjobs
from tallyhouse.jobs import quality as qjobs
from tallyhouse.operators import quality
from tallyhouse.operators.cleansing import conform_by_position, prep_promos
from tallyhouse.schemas import FEEDS, STG_TRAFFIC
from tests.helpers import assert_same_bag

JOBS = [
    (cjobs.prep_receipts, cjobs.PREP_RECEIPTS_SQL),
    (cjobs.prep_coupons, cjobs.PREP_COUPONS_SQL),
    (cjobs.prep_promos, cjobs.PREP_PROMOS_SQL),
    (cjobs.prep_prices, cjobs.PREP_PRICES_SQL),
    (cjobs.prep_traffic, cjobs.PREP_TRAFFIC_SQL),
    (cjobs.conform_by_position, cjobs.CONFORM_BY_POSITION_SQL),
    (cjobs.cleanse_feeds, cjobs.CLEANSE_FEEDS_SQL),
    (qjobs.check_min_rows, qjobs.CHECK_MIN_ROWS_SQL),
    (qjobs.check_not_null, qjobs.CHECK_NOT_NULL_SQL),
    (qjobs.check_unique_key, qjobs.CHECK_UNIQUE_KEY_SQL),
    (qjobs.check_value_fits, qjobs.CHECK_VALUE_FITS_SQL),
    (qjobs.agg_count_max, qjobs.AGG_COUNT_MAX_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_jobs_match_reference_queries(spark, any_dir, job, sql):
    assert assert_same_bag(job(spark, any_dir), any_dir, sql) > 0


def test_promo_product_keeps_tabs_and_loses_spaces(spark):
    df = spark.createDataFrame([("P1", "n", "001", "  12 ", " 1.5"), ("P2", "n", "002", "\t12 ", None)],
                               FEEDS["promos"])
    rows = prep_promos(df).collect()
    assert [(r["product"], r["discount_value"]) for r in rows] == [("12", 1.5), ("\t12", None)]


def test_conform_by_position_ignores_names(spark):
    df = spark.createDataFrame([("K1", "1.1.2021", "000000", "f", 1)], "a string, b string, c string, d string, e int")
    assert conform_by_position(df, STG_TRAFFIC).columns == STG_TRAFFIC.fieldNames()
    with pytest.raises(ValueError):
        conform_by_position(df.drop("e"), STG_TRAFFIC)


def test_row_count_gate_raises_below_minimum(spark):
    report = quality.row_counts({"empty": spark.createDataFrame([], "a int"),
                                 "one": spark.range(1)}, 1).collect()
    assert {r["table_name"]: r["passed"] for r in report} == {"empty": False, "one": True}
    with pytest.raises(quality.QualityError):
        quality.require_passed(report)


def test_price_overflow_counts_as_a_violation(spark):
    df = spark.createDataFrame([("123456789.00",), ("99999999.994",), ("99999999.995",), (None,)], "price string")
    got = quality.violation_counts({"prices": (df, {"price": quality.decimal_violation("price", 10, 2)})}).first()
    assert got["violations"] == 2


def test_cleansing_fails_on_text_that_does_not_parse(spark):
    from tallyhouse.jobs.cleansing import cleanse_into
    from tallyhouse.warehouse.store import Warehouse

    wh = Warehouse.fresh(spark, "cleanse-bad")
    staged = {
        "coupons": spark.createDataFrame([("K1", 20210105, "c", "P", " 1 ", "9")], FEEDS["coupons"]),
        "promos": spark.createDataFrame([("P", "n", "001", "1", "1.00")], FEEDS["promos"]),
        "prices": spark.createDataFrame([("1", "R1", "10", "1,5")], FEEDS["prices"]),  # comma: not a number
        "traffic": spark.createDataFrame([("K1", "5.1.2021", "093005", "f", 1)], FEEDS["traffic_frames"]),
    }
    with pytest.raises(Exception):
        cleanse_into(wh, staged)
    assert not wh.exists("prep_prices")


def test_receipt_staging_rerun_adds_nothing(spark, small_dir):
    from tallyhouse.jobs.staging import stage_incremental_into
    from tallyhouse.tables import read_feed
    from tallyhouse.warehouse.store import Warehouse

    wh = Warehouse.fresh(spark, "stage-twice")
    feeds = {n: read_feed(spark, small_dir, n) for n in ("receipt_lines", "bill_items")}
    first = stage_incremental_into(wh, feeds)
    assert stage_incremental_into(wh, feeds) == first
