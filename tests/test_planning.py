"""Plan-fact mart and reports: worked examples and reference-query comparisons."""

import datetime as dt
from decimal import Decimal

import pytest

from tallyhouse.jobs import planning as jobs
from tallyhouse.plans import planning
from tallyhouse.schemas import FEEDS
from tests.helpers import assert_same_bag


def d(mmdd: str) -> dt.date:
    return dt.date(2021, int(mmdd[:2]), int(mmdd[3:]))


@pytest.fixture(scope="module")
def example(spark):
    """Small star: products A, B (direction D1), C (D2); X is an unknown product."""
    sales = spark.createDataFrame([
        (d("01-05"), "R1", "A", "1", 10, "c1", "1"),
        (d("01-05"), "R1", "B", "1", 13, "c2", "1"),
        (d("01-06"), "R1", "X", "1", 4, "c3", "1"),
        (d("01-31"), "R2", "B", "1", 5, "c4", "1"),
        (d("01-31"), "R2", "C", "1", 5, "c5", "1"),
        (d("02-01"), "R1", "A", "1", 99, "c6", "1"),
    ], FEEDS["pos_sales"])
    plans = spark.createDataFrame([
        (d("01-05"), "R1", "D1", 160, "1"),
        (d("01-07"), "R1", "D1", 40, "1"),
        (d("01-08"), "R3", "D1", 7, "1"),
        (d("01-31"), "R2", "D2", 0, "1"),
    ], FEEDS["plans"])
    products = spark.createDataFrame([
        ("A", None, "brandA", "x", "D1", "name A"),
        ("B", None, "brandB", "x", "D1", "name B"),
        ("C", None, "brandC", "x", "D2", "name C"),
    ], FEEDS["products"])
    return sales, plans, products


def test_plan_fact_worked_example(example):
    sales, plans, products = example
    mart = planning.plan_fact(sales, plans, products, ["2021-01"])
    got = sorted((tuple(r) for r in mart.collect()), key=lambda r: (r[0], r[1], r[2] or ""))
    assert got == [
        (d("01-05"), "R1", "D1", "1", 160, 23, Decimal("14.38"), "B"),
        (d("01-06"), "R1", None, "1", 0, 4, Decimal("0.00"), "B"),
        (d("01-07"), "R1", "D1", "1", 40, 0, Decimal("0.00"), "B"),
        (d("01-08"), "R3", "D1", "1", 7, 0, Decimal("0.00"), None),
        (d("01-31"), "R2", "D1", "1", 0, 5, Decimal("0.00"), "B"),
        (d("01-31"), "R2", "D2", "1", 0, 5, Decimal("0.00"), "B"),
    ]
    assert mart.columns == planning.MART_COLUMNS


def test_all_null_total_ranks_first_and_null_material_is_a_candidate(spark):
    sales = spark.createDataFrame([
        (d("01-05"), "R1", "A", "1", 100, "c1", "1"),
        (d("01-05"), "R1", "Z", "1", None, "c2", "1"),
        (d("01-05"), "R2", None, "1", 7, "c3", "1"),
        (d("01-05"), "R2", "B", "1", 3, "c4", "1"),
    ], FEEDS["pos_sales"])
    top = {r["region"]: (r["material"], r["quantity"]) for r in planning.top_product_per_region(sales).collect()}
    assert top == {"R1": ("Z", None), "R2": (None, 7)}


def test_price_fan_out(spark, example):
    sales, plans, products = example
    mart = planning.plan_fact(sales, plans, products, ["2021-01"])
    prices = spark.createDataFrame([
        ("B", "R1", "1", "10.00"), ("B", "R1", "2", " 10.00 "),
        ("B", "R2", "1", "10.00"), ("B", "R2", "2", "12.00"),
    ], FEEDS["prices"])
    names = spark.createDataFrame([], FEEDS["region_names"])
    channels = spark.createDataFrame([], FEEDS["channels"])
    daily = planning.plan_fact_daily(mart, names, channels, products, prices)
    assert daily.count() == 11
    monthly = planning.plan_fact_monthly(mart, names, channels, products, prices)
    got = sorted((r["region_code"], r["matdirec"] or "", r["plan_quantity"], r["fact_quantity"],
                  r["percent_complete"], r["top_material_price"]) for r in monthly.collect())
    assert got == [
        ("R1", "", 0, 8, None, Decimal("10.00")),
        ("R1", "D1", 400, 46, Decimal("11.50"), Decimal("10.00")),
        ("R2", "D1", 0, 5, None, Decimal("10.00")),
        ("R2", "D1", 0, 5, None, Decimal("12.00")),
        ("R2", "D2", 0, 5, None, Decimal("10.00")),
        ("R2", "D2", 0, 5, None, Decimal("12.00")),
        ("R3", "D1", 7, 0, Decimal("0.00"), None),
    ]
    by_channel = planning.plan_fact_monthly(mart, names, channels, products, prices, by_channel=True)
    rows = sorted((r["region_code"], r["matdirec"] or "", r["plan_quantity"], r["fact_quantity"])
                  for r in by_channel.collect())
    assert len(rows) == 5 and rows[1] == ("R1", "D1", 200, 23)


def test_dashboard_shows_missing_text_as_empty(example, spark):
    sales, plans, products = example
    mart = planning.plan_fact(sales, plans, products, ["2021-01"])
    names = spark.createDataFrame([("R1", "North ")], FEEDS["region_names"])
    channels = spark.createDataFrame([("1", "Shop")], FEEDS["channels"])
    rows = planning.plan_fact_dashboard(mart, names, channels, products).collect()
    by_key = {(r["date"], r["region_code"], r["matdirec"]): r for r in rows}
    assert by_key[(d("01-06"), "R1", "")]["region_name"] == "North "
    assert by_key[(d("01-08"), "R3", "D1")]["top_material_code"] == ""
    assert by_key[(d("01-08"), "R3", "D1")]["region_name"] == ""
    assert {r["month"] for r in rows} == {202101}


REPORTS = [
    (jobs.agg_actual_daily, jobs.AGG_ACTUAL_DAILY_SQL),
    (jobs.agg_plan_daily, jobs.AGG_PLAN_DAILY_SQL),
    (jobs.top_product_per_region, jobs.TOP_PRODUCT_PER_REGION_SQL),
    (jobs.join_sales_product, jobs.JOIN_SALES_PRODUCT_SQL),
    (jobs.union_monthly_marts, jobs.PLAN_FACT_SQL),
    (jobs.plan_fact_daily, jobs.PLAN_FACT_DAILY_SQL),
    (jobs.plan_fact_monthly, jobs.PLAN_FACT_MONTHLY_SQL),
    (jobs.plan_fact_monthly_by_channel, jobs.PLAN_FACT_MONTHLY_BY_CHANNEL_SQL),
    (jobs.plan_fact_dashboard_rows, jobs.PLAN_FACT_DASHBOARD_SQL),
    (jobs.dictionary_lookup_composite, jobs.DICTIONARY_LOOKUP_COMPOSITE_SQL),
    (jobs.check_partition_bounds, jobs.CHECK_PARTITION_BOUNDS_SQL),
    (jobs.plan_fact_region_month, jobs.PLAN_FACT_REGION_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_reports_match_reference_queries(spark, any_dir, job, sql):
    assert assert_same_bag(job(spark, any_dir), any_dir, sql) > 0


def test_mart_totals_equal_input_totals(spark, sf_dir):
    from pyspark.sql import functions as F

    from tallyhouse.tables import Feeds

    f = Feeds(spark, sf_dir)
    mart = jobs.plan_fact_rows(spark, sf_dir, ["2021-01"])
    totals = mart.agg(F.sum("fact_quantity"), F.sum("plan_quantity")).first()
    jan = (F.col("date") >= F.lit("2021-01-01").cast("date")) & (F.col("date") < F.lit("2021-02-01").cast("date"))
    assert totals[0] == f.pos_sales.where(jan).agg(F.sum("quantity")).first()[0]
    assert totals[1] == f.plans.where(jan).agg(F.sum("quantity")).first()[0]


def test_region_without_code_gets_no_best_seller(spark, example):
    _, plans, products = example
    sales = spark.createDataFrame([
        (d("01-05"), None, "A", "1", 10, "c1", "1"),
        (d("01-05"), "R1", "B", "1", 3, "c2", "1"),
    ], FEEDS["pos_sales"])
    rows = {r["region_code"]: r["top_material_code"]
            for r in planning.plan_fact(sales, plans, products, ["2021-01"]).collect()}
    assert rows[None] is None and rows["R1"] == "B"
