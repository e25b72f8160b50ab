import datetime as dt
import random

from tallyhouse.plans.corrections import MART, SALES_SUMS, apply_changes
from tallyhouse.plans.planning import plan_fact
from tallyhouse.schemas import FEEDS
from tallyhouse.warehouse.store import Warehouse

MONTHS = ["2021-01", "2021-02", "2021-03"]


def bag(df):
    return sorted(map(str, df.collect()))


def test_mart_equals_a_rebuild_after_random_changes(spark):
    """Made-up sales and plans are added, changed and cancelled in portions that come in any order."""
    rng = random.Random(11)
    day = lambda: rng.choice([dt.date(2021, rng.randrange(1, 5), rng.randrange(1, 4)), None] if rng.random() < 0.1 else [dt.date(2021, rng.randrange(1, 5), 2)])
    sale = lambda i: (day(), rng.choice(["R1", "R2", None]), rng.choice(["a", "b", "c", None]), "10", rng.choice([None, -1, 2, 5]), str(i), "1")
    plan = lambda: (day(), rng.choice(["R1", "R2"]), rng.choice(["D", "E"]), rng.choice([None, 0, 7]), "10")
    frame = lambda name, rows: spark.createDataFrame(rows, FEEDS[name])
    products = frame("products", [("a", None, None, None, "D", None), ("b", None, None, None, "E", None)])
    sales, plans = [sale(i) for i in range(60)], [plan() for _ in range(25)]

    wh = Warehouse.fresh(spark, "random-changes")
    apply_changes(wh, 1, products, MONTHS, frame("pos_sales", sales), frame("plans", plans))
    portions = []
    for portion in (2, 3, 4):
        gone, sales = sales[:8], sales[8:]
        dropped, plans = plans[:3], plans[3:]
        new, planned = [sale(portion * 100 + i) for i in range(5)], [plan() for _ in range(2)]
        portions.append((portion, new, planned, gone, dropped))
        sales, plans = sales + new, plans + planned
    rng.shuffle(portions)
    for portion, new, planned, gone, dropped in [*portions, portions[0]]:  # the first one again, as after a stop
        apply_changes(wh, portion, products, MONTHS, frame("pos_sales", new), frame("plans", planned), frame("pos_sales", gone), frame("plans", dropped))
    assert bag(wh.read(MART)) == bag(plan_fact(frame("pos_sales", sales), frame("plans", plans), products, MONTHS))


def test_only_changed_months_are_written(spark):
    wh = Warehouse.fresh(spark, "one-month")
    rows = spark.createDataFrame([(dt.date(2021, m, 1), "R", "a", "10", 1, str(m), "1") for m in (1, 2)], FEEDS["pos_sales"])
    products, no_plans = spark.createDataFrame([], FEEDS["products"]), spark.createDataFrame([], FEEDS["plans"])
    assert apply_changes(wh, 1, products, MONTHS, rows, no_plans) == ["2021-01", "2021-02"]
    january = wh.read(MART, parts=[202101]).inputFiles()
    cancelled = rows.where("date >= '2021-02-01'")
    assert apply_changes(wh, 2, products, MONTHS, rows.where("false"), no_plans, old_sales=cancelled) == ["2021-02"]
    assert wh.read(MART).inputFiles() == january  # the cancelled month has no row left
    assert wh.read(SALES_SUMS, parts=[2]).count() == 1
    assert apply_changes(wh, 3, products, MONTHS, rows.where("false"), no_plans) == []
