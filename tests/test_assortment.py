from decimal import Decimal

import pytest

from tallyhouse.jobs import assortment as jobs
from tallyhouse.plans import assortment
from tests.helpers import assert_same_bag


@pytest.mark.parametrize("name", ["products_bought_together", "assortment_abc", "promotion_results", "unmatched_codes"])
def test_job_matches_its_reference_query(spark, any_dir, name):
    assert assert_same_bag(getattr(jobs, name)(spark, any_dir), any_dir, getattr(jobs, f"{name.upper()}_SQL")) > 0


def test_classes_by_share_of_the_group(spark):
    products = spark.createDataFrame([("1", "g"), ("2", "g"), ("3", "g"), ("4", "g"), ("5", None)], "material string, asgrp string")
    lines = spark.createDataFrame([(1, Decimal(80)), (2, Decimal(15)), (3, Decimal(5)), (4, Decimal(-3)), (None, Decimal(9))],
                                  "material long, netval_with_vat decimal(17,2)")
    rows = {r.material: (r.position, r.abc) for r in assortment.assortment_abc(products, lines).collect()}
    assert rows == {"1": (1, "A"), "2": (2, "B"), "3": (3, "C"), "4": (4, "C"), "5": (1, "C")}


def test_pairs_count_receipts_not_lines(spark):
    lines = spark.createDataFrame([(1, 7), (1, 7), (1, 5), (2, 5), (3, None)], "billnum long, material long")
    assert [tuple(r) for r in assortment.products_bought_together(lines).collect()] == [(5, 7, 1, 2, 1, 1.0)]


def test_pairing_tasks_follow_the_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(assortment, "LINES_PER_TASK", 10)
    lines = spark.range(1000).selectExpr("id div 2 AS billnum", "id % 2 AS material")
    pairs = assortment.products_bought_together(lines)
    assert ", 101), REPARTITION_BY_NUM" in pairs._jdf.queryExecution().toString()
    assert [tuple(r) for r in pairs.collect()] == [(0, 1, 500, 500, 500, 1.0)]
