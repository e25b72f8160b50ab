import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import (
    dotted_to_date,
    hhmmss_to_text,
    in_months,
    month_bounds,
    months_between,
    ratio_2dp,
    text_to_decimal,
    yyyymmdd_to_date,
)


def test_ratio_is_exact_and_rounds_half_away_from_zero(spark):
    rows = [(23 * 100, 160), (201 * 100, 20000), (-23 * 100, 160), (1, 0), (None, 5), (5, None), (1, 8), (-1, 8)]
    df = spark.createDataFrame(rows, "a bigint, b bigint")
    got = [r[0] for r in df.select(ratio_2dp(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("14.38"), Decimal("1.01"), Decimal("-14.38"), None, None, None,
                   Decimal("0.13"), Decimal("-0.13")]


def test_decimal_text_rounds_and_trims_spaces(spark):
    df = spark.createDataFrame([(" 1.005 ",), ("-1.005",), ("1494.165",), (None,)], "s string")
    got = [r[0] for r in df.select(text_to_decimal("s", 15, 2)).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("1494.17"), None]


@pytest.mark.parametrize("bad", ["1,5", "abc"])
def test_decimal_text_that_is_no_number_fails(spark, bad):
    with pytest.raises(Exception):
        spark.createDataFrame([(bad,)], "s string").select(text_to_decimal("s")).collect()


def test_dates_and_times(spark):
    df = spark.createDataFrame([("01.02.2021", "1.2.2021", 20210105, "093005")], "a string, b string, c int, t string")
    r = df.select(dotted_to_date("a"), dotted_to_date("b"), yyyymmdd_to_date("c"), hhmmss_to_text("t")).first()
    assert tuple(r) == (dt.date(2021, 2, 1), dt.date(2021, 2, 1), dt.date(2021, 1, 5), "09:30:05")


@pytest.mark.parametrize("expr", [
    lambda: yyyymmdd_to_date(F.lit(20210230)),
    lambda: hhmmss_to_text(F.lit("240000")),
    lambda: dotted_to_date(F.lit("31.02.2021")),
])
def test_impossible_days_and_times_fail(spark, expr):
    with pytest.raises(Exception):
        spark.range(1).select(expr()).collect()


def test_month_helpers(spark):
    assert month_bounds("2021-12") == (dt.date(2021, 12, 1), dt.date(2022, 1, 1))
    assert months_between("2021-11", "2022-02") == ["2021-11", "2021-12", "2022-01", "2022-02"]
    days = [dt.date(2021, 1, 31), dt.date(2021, 2, 1), dt.date(2021, 3, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.where(in_months("d", ["2021-01", "2021-03"])).collect()] == [
        dt.date(2021, 1, 31), dt.date(2021, 3, 1)]


def test_day_as_date_accepts_dates_and_numbers(spark):
    from tallyhouse.functions import day_as_date

    df = spark.createDataFrame([(20210105, dt.date(2021, 1, 5))], "n int, d date")
    assert tuple(df.select(day_as_date(df, "n"), day_as_date(df, "d")).first()) == (dt.date(2021, 1, 5),) * 2


def test_ratio_matches_decimal_rounding_on_random_integers(spark):
    from decimal import ROUND_HALF_UP, Decimal as D

    from hypothesis import given, settings
    from hypothesis import strategies as st

    pairs = st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6)), min_size=50, max_size=50)

    @settings(max_examples=5, deadline=None)
    @given(pairs)
    def check(rows):
        df = spark.createDataFrame(rows, "a bigint, b bigint")
        got = [r[0] for r in df.select(ratio_2dp(F.col("a"), F.col("b"))).collect()]
        want = [None if b == 0 else (D(a) / D(b)).quantize(D("0.01"), rounding=ROUND_HALF_UP) for a, b in rows]
        assert got == want

    check()
