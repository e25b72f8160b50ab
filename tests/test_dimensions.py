"""Dimension reloads: checks that reject a load keep the previous rows."""

import pytest

from tallyhouse.jobs.marts import load_dimensions_into
from tallyhouse.schemas import DIMENSIONS, FEEDS
from tallyhouse.warehouse.dimensions import load_dimension
from tallyhouse.warehouse.loads import LoadError
from tallyhouse.warehouse.store import Warehouse


@pytest.fixture
def wh(spark):
    w = Warehouse.fresh(spark, "dims")
    first = spark.createDataFrame([("10", "Shop"), ("20", "Online")], FEEDS["channels"])
    assert load_dimension(w, "channel", first, DIMENSIONS["channel"]).status == "loaded"
    return w


def names(wh):
    return sorted(r["txtsh"] for r in wh.read("channel").collect())


@pytest.mark.parametrize("rows", [
    [("10", "Shop"), ("10", "Again")],          # duplicate key
    [("30", "Wholesale-x")],                     # short name over 10 characters
    [(None, "Lost")],                            # required key missing
])
def test_rejected_channel_load_keeps_old_rows(wh, spark, rows):
    result = load_dimension(wh, "channel", spark.createDataFrame(rows, FEEDS["channels"]), DIMENSIONS["channel"])
    assert result.status == "failed" and result.rows == 2
    assert names(wh) == ["Online", "Shop"]


def test_price_overflow_rejects_the_price_load(spark):
    from tallyhouse.operators.cleansing import prep_prices

    w = Warehouse.fresh(spark, "dims-price")
    ok = prep_prices(spark.createDataFrame([("1", "R1", "10", " 1.005 ")], FEEDS["prices"]))
    assert load_dimension(w, "price", ok, DIMENSIONS["price"]).status == "loaded"
    big = prep_prices(spark.createDataFrame([("1", "R1", "10", "123456789.00")], FEEDS["prices"]))
    assert load_dimension(w, "price", big, DIMENSIONS["price"]).status == "failed"
    assert [str(r["price"]) for r in w.read("price").collect()] == ["1.01"]


def test_a_dimension_without_rows_stops_the_reload(spark):
    empty = {n: spark.createDataFrame([], FEEDS[n])
             for n in ("channels", "prices", "products", "promos", "region_names", "shops")}
    with pytest.raises(LoadError):
        load_dimensions_into(Warehouse.fresh(spark, "dims-empty"), empty)
