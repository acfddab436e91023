"""Point-in-time lines and products bought together, on rows made up for the tests."""

import datetime as dt
import itertools
import random

from storeledger.operators.as_of import as_of
from storeledger.plans import baskets as basket_plans
from storeledger.plans.baskets import basket_pairs, products_bought_together

DAY = dt.datetime(2024, 1, 1)


def test_as_of_equals_a_plain_search(spark):
    r = random.Random(2)
    history = {(k, DAY + dt.timedelta(days=r.randint(0, 400), hours=r.choice([0, 0, 7]))) for k in range(20) for _ in range(r.randint(1, 12))}
    history = sorted(history) + [(None, DAY)]
    rows = [(r.choice([None, *range(25)]), r.choice([None, DAY + dt.timedelta(days=r.randint(-100, 500), hours=r.choice([0, 7]))])) for _ in range(900)]
    rows += rows[:50] + [(3, t) for _, t in history] * 2

    def version(key, at):
        mine = sorted(t for k, t in history if k == key and k is not None)
        return None if at is None or not mine else max([t for t in mine if t <= at], default=mine[0])

    versions = spark.createDataFrame([(k, t, str(t)) for k, t in history], "k long, valid_from timestamp_ntz, name string")
    got = as_of(spark.createDataFrame(rows, "k long, at timestamp_ntz"), versions, "k", "at", ["name"]).collect()
    want = [(k, at, str(version(k, at)) if version(k, at) else None) for k, at in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_keys_with_many_versions_are_looked_up_alike(spark, monkeypatch):
    for most in (0, 6):
        monkeypatch.setattr("storeledger.operators.as_of.PAIRED_VERSIONS", most)
        test_as_of_equals_a_plain_search(spark)


def test_rows_and_versions_are_read_once(spark):
    rows = spark.createDataFrame([(1, DAY)], "k long, at timestamp_ntz")
    history = spark.createDataFrame([(1, DAY, "a")], "k long, valid_from timestamp_ntz, name string")
    plan = as_of(rows, history, "k", "at", ["name"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") == 2


def test_later_versions_change_no_earlier_row(spark):
    rows = spark.createDataFrame([(1, DAY), (1, DAY + dt.timedelta(days=40))], "k long, at timestamp_ntz")
    versions = [(1, DAY - dt.timedelta(days=9), "a"), (1, DAY + dt.timedelta(days=40, seconds=1), "b"), (1, DAY + dt.timedelta(days=90), "c")]
    for n in (1, 2, 3):
        history = spark.createDataFrame(versions[:n], "k long, valid_from timestamp_ntz, name string")
        assert {r.name for r in as_of(rows, history, "k", "at", ["name"]).collect()} == {"a"}


def test_pairs_of_large_orders_equal_a_plain_count(spark):
    r = random.Random(3)
    orders = {o: r.sample(range(1500), size) for o, size in enumerate([1, 2, 3, 199, 201, 450, 900] + [5] * 40)}
    want = {}
    for products in orders.values():
        for pair in itertools.combinations(sorted(products), 2):
            want[pair] = want.get(pair, 0) + 1
    baskets = spark.createDataFrame([(o, p) for o, products in orders.items() for p in products], "order_id long, product_id long")
    got = {(x.product_id, x.companion_id): x.pair_orders for x in basket_pairs(baskets).collect()}
    assert got == want


def test_more_pairs_are_counted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(basket_plans, "PAIRS_PER_TASK", 100)
    lines = spark.range(4000).selectExpr("id DIV 4 AS order_id", "id % 997 AS product_id")
    pairs = basket_pairs(lines)
    assert pairs.rdd.getNumPartitions() >= 60  # 1,000 orders of 4 products make 6,000 pairs
    assert pairs.agg({"pair_orders": "sum"}).first()[0] == 6000


def test_an_order_of_ten_thousand_products(spark):
    lines = spark.range(10_000).selectExpr("7 AS order_id", "id AS product_id").union(spark.sql("SELECT 8, 9999 UNION ALL SELECT 8, 1"))
    got = products_bought_together(lines).where("product_id IN (1, 9999)").collect()
    assert {(x.product_id, x.companion_id, x.position, x.pair_orders) for x in got} == {
        (1, 9999, 1, 2), (1, 0, 2, 1), (1, 2, 3, 1), (1, 3, 4, 1), (1, 4, 5, 1),
        (9999, 1, 1, 2), (9999, 0, 2, 1), (9999, 2, 3, 1), (9999, 3, 4, 1), (9999, 4, 5, 1),
    }
