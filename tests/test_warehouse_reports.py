import datetime as dt

import pytest
from pyspark.sql import functions as F
from tallyhouse.jobs import planning, quality
from tallyhouse.operators import lookups
from tallyhouse.operators.quality import QualityError
from tallyhouse.warehouse import store
from tallyhouse.warehouse.loads import full_load
from tallyhouse.warehouse.store import Warehouse
from tests.helpers import feeds


def test_every_month_is_reported(spark, tmp_path):
    day = lambda m, y=2021: dt.date(y, m, 3)
    sold = [(day(12, 2020), "R", "m", "10", 4, "1", "1"), (day(8), "R", "m", "10", 6, "2", "1"), (None, "R", "m", "10", 1, "3", "1")]
    folder = feeds(spark, tmp_path, pos_sales=sold, plans=[(day(9), "R", "D", 5, "10")], products=[("m", None, None, None, "D", None)])
    rows = [tuple(r)[:5] for r in planning.plan_fact_region_month(spark, folder).orderBy("month").collect()]
    assert rows == [(202012, "R", "D", 0, 4), (202108, "R", "D", 0, 6), (202109, "R", "D", 5, 0)]


def test_broken_dictionaries_fail(spark, tmp_path):
    twice = feeds(spark, tmp_path / "a", products=[("m", None, None, None, "D", None)] * 2)
    with pytest.raises(QualityError):
        quality.check_unique_key(spark, twice)
    with pytest.raises(QualityError):
        quality.check_not_null(spark, feeds(spark, tmp_path / "b", products=[(None, None, None, None, "D", None)]))


def test_files_follow_the_size_of_a_month(spark):
    wh = Warehouse.fresh(spark, "files")
    rows = spark.range(0, 3000, 1, 24).select((F.col("id") % 3 + 202101).cast("int").alias("month"))
    full_load(wh, "t", rows, partitioning=store.by_value("month"))
    assert len(wh.read("t").inputFiles()) <= 6


def test_a_reduced_dictionary_joins_from_its_shuffle(spark):
    many = spark.range(100).select(F.lit(None).cast("string").alias("k"))
    prices = spark.createDataFrame([("a", 1), ("a", 2)], "code string, price int")
    found = lookups.lookup(many.union(prices.select("code")), prices, {"k": "code"}, {"price": "price"}, default=0)
    assert sorted(r.price for r in found.collect()) == [0] * 100 + [1, 1]
