import datetime as dt

import pytest

from tallyhouse.jobs import forecast as jobs
from tallyhouse.plans.forecast import forecast_errors, sales_forecast
from tests.helpers import assert_same_bag

DAILY = "date date, region string, matdirec string, distr_chan string, fact_quantity long"


def test_every_series_has_every_day_with_what_it_sold(spark, any_dir):
    rows = jobs.sales_forecast(spark, any_dir)
    assert rows.where("forecast_quantity is null or isnan(forecast_quantity)").isEmpty()
    assert assert_same_bag(rows.drop("forecast_quantity"), any_dir, jobs.ACTUAL_QUANTITIES_SQL) > 0


def test_is_about_as_good_as_a_constant_forecast_or_better(spark, any_dir):
    errors = {r.measure: r.forecast_error / r.constant_error for r in jobs.sales_forecast_errors(spark, any_dir).collect()}
    assert errors["daily_squared"] <= 1.1 and errors["monthly_absolute"] <= 1.2


@pytest.fixture
def sundays(spark):
    """One series that sells on Sundays only, one of unknown keys that sold once."""
    days = [dt.date(2021, 5, 2) + dt.timedelta(7 * week) for week in range(9)]
    return [(day, "R", "d", "1", 700) for day in days] + [(dt.date(2021, 6, 30), None, None, None, None)]


def test_weekdays_differ_and_unknown_keys_form_a_series(spark, sundays):
    rows = sales_forecast(spark.createDataFrame(sundays, DAILY), "2021-07").collect()
    by_day = {r.date.day: r.forecast_quantity for r in rows if r.region}
    assert len(rows) == 62 and by_day[4] > 300 and by_day[5] < 30
    assert {r.forecast_quantity for r in rows if r.region is None} == {0.0}


def test_later_sales_change_no_forecast(spark, sundays):
    later = [(dt.date(2021, 7, 4), "R", "d", "1", 9), (dt.date(2021, 8, 1), "R", "d", "1", 5), (dt.date(2021, 7, 1), "new", "d", "1", 5)]
    before, after = (sales_forecast(spark.createDataFrame(rows, DAILY), "2021-07") for rows in (sundays, sundays + later))
    assert before.drop("actual_quantity").exceptAll(after.drop("actual_quantity")).isEmpty() and after.count() == 62
    assert [(r.date.day, r.actual_quantity) for r in after.where("actual_quantity > 0").collect()] == [(4, 9)]


def test_no_history_gives_no_forecast(spark):
    rows = sales_forecast(spark.createDataFrame([(dt.date(2021, 7, 1), "R", "d", "1", 5)], DAILY), "2021-07")
    assert rows.isEmpty()
    assert [tuple(r) for r in forecast_errors(rows).collect()] == [("daily_squared", 0.0, 0.0), ("monthly_absolute", 0.0, 0.0)]
